"""Allow or block web addresses: explicit rules first, a learnt verdict for the rest.

The addresses that a rule decides are the labelled ones. Gradient-boosted trees
learn from them how blocked addresses look (length, depth, share of digits,
entropy, parameters, and how often other addresses with the same host ending or the
same first path segment were blocked) and judge those no rule covers. An ending or
segment that the rules always decide alike would only repeat the rules, so an ending's
share is withheld then. Everything is column expressions and MLlib; no Python runs per row.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import read, staged

#: (verdict, host, start of the path); the longest fitting rule wins.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Labelled addresses of each verdict that the trees are fitted on, at most (about).
MOST_LABELLED = 10_000
# Endings and segments of fewer labelled addresses say nothing.
LEAST_SHARED = 5
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "dashes", "ending_blocked", "section_blocked"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null address or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule for this host or one above it whose path begins this path, or null."""
    longest = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    return F.coalesce(
        *[
            F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in longest
        ]
    )


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: size - F.length(F.replace(text, c, F.lit(""))))
    shares = F.transform(F.filter(counts, lambda n: n > 0), lambda n: n / size)
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def _lexical(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return pages.withColumns(
        {
            "length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda s: s != "")).cast("double"),
            "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
            "entropy": _entropy(url),
            "parameters": F.size(F.filter(F.split(query, "&"), lambda s: s != "")).cast("double"),
            "dashes": F.length(F.regexp_replace("host", "[^-]", "")).cast("double"),
            "ending": F.substring_index("host", ".", -1),
            "section": F.regexp_extract("path", "^/([^/]*)", 1),
        }
    )


def _with_blocked_share(pages: DataFrame, part: str, withhold_settled: bool) -> DataFrame:
    """``pages`` with the share of blocked ones among other labelled addresses with the same ``part``.

    A labelled address is compared with the other half of them, so the share says nothing
    of its own label. One half where little is known, or where all were decided alike if
    ``withhold_settled``.
    """
    half = F.pmod(F.xxhash64("url"), F.lit(2))
    of_half = lambda h, value: F.sum(F.when(half == h, value).otherwise(0.0))
    known = pages.where("blocked is not null").groupBy(part).agg(
        F.array(of_half(0, F.lit(1.0)), of_half(1, F.lit(1.0))).alias("_n"),
        F.array(of_half(0, F.col("blocked")), of_half(1, F.col("blocked"))).alias("_blocked"),
    )
    both = lambda sums: sums[0] + sums[1]
    known = known.where(both(F.col("_n")) >= LEAST_SHARED)
    if withhold_settled:
        known = known.where((both(F.col("_blocked")) > 0) & (both(F.col("_blocked")) < both(F.col("_n"))))
        if known.limit(2).count() < 2:
            # A single share would only tell its own addresses from the others.
            return pages.withColumn(f"{part}_blocked", F.lit(0.5))
    others = lambda sums: F.when(F.col("blocked").isNull(), both(sums)).otherwise(F.get(sums, (1 - half).cast("int")))
    share = (others(F.col("_blocked")) + 0.5) / (others(F.col("_n")) + 1)
    return pages.join(known, part, "left").withColumn(f"{part}_blocked", F.coalesce(share, F.lit(0.5))).drop("_n", "_blocked")


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules=RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is null where the trees judged. If the rules decide all their addresses
    alike, the others get the same verdict; if they decide none, all are allowed. An
    address without a host has nowhere to lead and is blocked. Repeated rows are judged
    each; a null address has an empty host and path.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    pages = pages.withColumns({"host": host, "path": path})
    pages = _lexical(pages).withColumn("decided", fitting_rule(F.col("host"), F.col("path"), rules))
    pages = staged(pages.withColumn("blocked", (F.col("decided.verdict") == "block").cast("double")), "url_filter")
    counts = {r["blocked"]: r["count"] for r in pages.where("blocked is not null").groupBy("blocked").count().collect()}
    judged = F.lit("block" if list(counts) == [1.0] else "allow")
    if len(counts) == 2:
        pages = _with_blocked_share(_with_blocked_share(pages, "ending", True), "section", False)
        pages = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(pages)
        # Drawn from each verdict apart, so a rare one is not lost.
        shares = [F.when(F.col("blocked") == verdict, F.lit(int(1e6 * min(1.0, MOST_LABELLED / n)))) for verdict, n in counts.items()]
        chosen = F.pmod(F.xxhash64("page_id", "path"), F.lit(1_000_000)) < F.coalesce(*shares)
        sample = staged(pages.where(chosen).select("features", "blocked"), "url_filter")
        if sample.select("blocked").distinct().count() == 2:
            trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=7).fit(sample)
            pages = trees.transform(pages)
            judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    judged = F.when(F.col("host") == "", "block").otherwise(judged)
    return pages.select(
        "page_id", "host", "path", F.col("decided.rule").alias("rule"), F.coalesce("decided.verdict", judged).alias("verdict")
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every page's address."""
    return judge_urls(read(spark, root, "pages").select("page_id", "url"))
