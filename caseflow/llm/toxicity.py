"""Toxic documents, learnt from confirmed examples and unlabelled text.

Reviewers confirm toxic documents but rarely the harmless ones, so the classifier
learns from positives and unlabelled documents only. The unlabelled ones hold
about ``prior`` toxic documents; their share is taken out of the risk of calling
unlabelled text harmless, and where an update would push that corrected risk below
zero, it is stepped back instead, which keeps the model from memorising.

Features are the words of a text and the beginnings of longer words. Those that
stand out in confirmed examples are chosen by grouped counts in Spark; a logistic
model over them is fitted with numpy on a bounded sample and scores every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import read, staged
from caseflow.llm.decontaminate import normal_words

THRESHOLD = 0.3
# Bounds of the training sample and of the model; both stay as they are for any corpus.
MOST_POSITIVE = 5_000
MOST_UNLABELLED = 10_000
MOST_FEATURES = 2_000
# A feature must occur in so many positives, and so many deviations above expectation.
LEAST_COUNT = 4
LEAST_DEVIATIONS = 5.0
STEM_LETTERS = 5


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = text_features(text) & self.weights.keys()
        return float(_sigmoid(self.bias + sum(self.weights[f] for f in sorted(found))))


def text_features(text: str | None) -> set[str]:
    """Distinct words, and the first letters of longer ones after a ``^``."""
    words = {w.decode("utf-8", "replace") for w in set(normal_words(text))}
    return words | {f"^{w[:STEM_LETTERS]}" for w in words if len(w) > STEM_LETTERS}


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Examples:
    """0/1 features of a set of documents, each given as an array of feature numbers."""

    def __init__(self, found: list, width: int):
        self.n, self.width = len(found), width
        self.row = np.repeat(np.arange(self.n), [len(f) for f in found])
        self.column = np.concatenate([np.empty(0), *found]).astype(np.int64)

    def logits(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.column], self.n) + w[-1]

    def slope(self, per_row: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(self.column, per_row[self.row], self.width), per_row.sum())


def fit_weights(
    positive: Examples, unlabelled: Examples, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-3
) -> np.ndarray:
    """Logistic weights, the bias last, that minimise the non-negative positive-unlabelled risk.

    The bias is then set so that the unlabelled documents' mean score is ``prior``.
    """
    w = np.zeros(positive.width + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z_p, z_u = positive.logits(w), unlabelled.logits(w)
        # Risk of "harmless" on unlabelled text, less what its toxic share adds to it.
        harmless = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
        if harmless >= 0:
            g_p, g_u = np.full(positive.n, -prior / positive.n), _sigmoid(z_u) / unlabelled.n
        else:
            g_p, g_u = prior * _sigmoid(z_p) / positive.n, -_sigmoid(z_u) / unlabelled.n
        slope = positive.slope(g_p) + unlabelled.slope(g_u) + decay * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    low, high = -30.0, 30.0
    for _ in range(50):
        w[-1] = (low + high) / 2
        low, high = (low, w[-1]) if _sigmoid(unlabelled.logits(w)).mean() > prior else (w[-1], high)
    return w


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _share(count: int, most: int) -> Column:
    """True for about ``most`` of ``count`` documents, chosen by a hash of their id."""
    return F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(1e6 * min(1.0, most / max(count, 1)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), held-out rows aside.

    At most about 5,000 confirmed and 10,000 unlabelled documents are used. With no
    confirmed example every score is that of a rare class. Rows without an id are
    not learnt from; a document labelled both ways counts as confirmed.
    """
    learnt = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known, toxic = learnt.where("doc_id is not null and toxic is not null").agg(F.count("*"), F.sum("toxic")).first()
    prior = min(max((toxic or 0) / max(known, 1), 1e-3), 0.5)
    if not toxic:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    open_docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    confirmed = learnt.where((F.col("toxic") == 1) & _share(toxic, MOST_POSITIVE)).select("doc_id", F.lit(1).alias("p"))
    sample = staged(
        open_docs.join(F.broadcast(confirmed), "doc_id", "left")
        .select("text", F.coalesce("p", F.lit(0)).alias("p"), _share(open_docs.count(), MOST_UNLABELLED).cast("int").alias("u"))
        .where("p + u > 0"),
        "toxicity",
    )

    @F.pandas_udf("array<string>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([list(text_features(t)) for t in texts])

    n_p, n_u = sample.agg(F.sum("p"), F.sum("u")).first()
    if not n_p or not n_u:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    expected = n_p * (F.col("u") + 1) / (n_u + 2)
    counts = sample.select("p", "u", F.explode(features("text")).alias("feature")).groupBy("feature")
    chosen = (
        counts.agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
        .where(F.col("p") >= LEAST_COUNT)
        .withColumn("deviations", (F.col("p") - expected) / F.sqrt(expected * (1 - expected / n_p)))
        .where(F.col("deviations") >= LEAST_DEVIATIONS)
        .orderBy(F.desc("deviations"), "feature")
        .limit(MOST_FEATURES)
    )
    number = {r["feature"]: i for i, r in enumerate(chosen.collect())}

    @F.pandas_udf("array<int>")
    def numbered(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(number[f] for f in text_features(t) & number.keys()) for t in texts])

    rows = sample.select("p", "u", numbered("text").alias("features")).toPandas()
    examples = [Examples(list(rows["features"][rows[c] == 1]), len(number)) for c in ("p", "u")]
    weights = fit_weights(*examples, prior)
    return ToxicityModel({f: float(weights[i]) for f, i in number.items()}, float(weights[-1]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1, higher for likelier toxic text; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return run(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    return docs.where(toxicity_score(F.col("text"), model) < threshold)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Score and verdict of every document, and whether its label was held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read(spark, root, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
