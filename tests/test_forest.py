"""Forests grown level by level over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.operators import forest, model


def test_few_values_are_told_apart_and_frequent_ones_fill_a_bin():
    assert forest.even_cuts([3.0, 1.0, 1.0, 2.0]).tolist() == [1.5, 2.5]
    assert forest.even_cuts([]).tolist() == forest.even_cuts([4.0, 4.0]).tolist() == []
    cuts = forest.even_cuts([0.0] * 600 + list(range(1, 401)))
    assert len(cuts) == forest.BINS - 1 and cuts[0] == 0.5
    assert max(np.diff(cuts)) < 20


def test_best_cut_against_all_cuts():
    random = np.random.default_rng(5)
    bins, labels = random.integers(0, forest.BINS, (2, 300)), random.random(300)
    sums = np.array([[np.bincount(b, w, forest.BINS) for b in bins] for w in (None, labels)])[:, :, None, :].astype(float)
    nodes, slot, at, left, right = forest.best_cuts(sums)
    error = lambda y: ((y - y.mean()) ** 2).sum() if len(y) else 0
    tried = {(s, c): error(labels[bins[s] <= c]) + error(labels[bins[s] > c]) for s in range(2) for c in range(forest.BINS - 1)}
    assert nodes.tolist() == [0] and (slot[0], at[0]) == min(tried, key=tried.get)
    low = bins[slot[0]] <= at[0]
    assert left[0] == pytest.approx([low.sum(), labels[low].sum()])
    assert right[0] == pytest.approx([(~low).sum(), labels[~low].sum()])


def test_all_rows_are_learned_and_a_saved_forest_predicts_the_same(spark, tmp_path):
    # Made up for the test: the label follows two of three slots; the third is noise, NaN at times.
    noise = F.when(F.col("id") % 7 == 0, F.lit(float("nan"))).otherwise(F.rand(3))
    rows = spark.range(20_000).select(
        F.array((F.col("id") % 10).cast("double"), (F.col("id") % 3).cast("double"), noise).alias("features"),
        ((F.col("id") % 10 > 4).cast("double") * 4 + F.col("id") % 3).alias("label"),
    )
    fitted = forest.grow_forest(rows, trees=10, depth=5, seed=1, tried_slots=lambda slots: slots)
    scored = model.predict(fitted, rows).select("label", "prediction").toPandas()
    assert (scored.label - scored.prediction).abs().max() < 1e-9
    fitted.save(spark, str(tmp_path))
    again = model.predict(forest.Forest.load(spark, str(tmp_path)), rows).select("prediction").toPandas()
    assert again.prediction.tolist() == scored.prediction.tolist()


def test_equal_labels_make_leaves(spark):
    rows = spark.range(50).select(F.array(F.col("id").cast("double")).alias("features"), F.lit(0.1).alias("label"))
    fitted = forest.grow_forest(rows, trees=3, depth=4, seed=1, tried_slots=lambda slots: slots)
    assert {r[0] for r in model.predict(fitted, rows).select(F.round("prediction", 12)).collect()} == {0.1}
    with pytest.raises(ValueError, match="no rows"):
        forest.grow_forest(rows.limit(0), trees=3, depth=4, seed=1, tried_slots=lambda slots: slots)


def test_a_fit_sends_sums_not_rows():
    """What tasks return for a level follows its nodes, however many rows they hold."""
    binned, labels = np.zeros((1_000, 2), dtype=np.uint8), np.ones(1_000)

    class Block:
        def to_pylist(self):
            return [{"task": 0, "block": i, "bins": binned.tobytes(), "labels": labels.tobytes()} for i in range(9)]

    none = np.zeros((1, 7), dtype=np.intp)
    run = forest._label_sums(none, none.astype(np.uint8), 0, none[:, :1], [np.array([[0, 1]])], 0, 2, 1)
    (sent,) = run([Block()])
    sums = np.frombuffer(sent["sums"][0].as_buffer()).reshape(2, 2, 1, forest.BINS)
    assert 8_000 < sums[0, 0].sum() < 10_000 and sums[0].tolist() == sums[1].tolist()
