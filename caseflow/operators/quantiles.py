"""Exact quantiles of all groups at once, in one pass over the rows.

Equal values are counted first, inside every task. The distinct (group, value) pairs are
then cut into slices of one global order, however the groups are distributed: a group
holding most of the rows spans many slices, and many small ones share one. Slice totals
say in which slice each wanted rank lies, and only those slices are read again to find
the value. The number of passes depends neither on the groups nor on the probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.sources.storage import new_run_folder, read_parquet, write_parquet


def _wanted_rank(probability: float, n: str) -> Column:
    """The smallest whole number from 1 that is at least ``probability * n``.

    The probability counts as its decimal text, so that 0.1 of 5010 is exactly 501.
    """
    p = Fraction(str(probability))
    return F.greatest(F.lit(1).cast("long"), F.expr(f"({p.numerator} * {n} + {p.denominator - 1}) div {p.denominator}"))


def group_quantiles(
    df: DataFrame, group: str, value: str, probabilities: Sequence[float], slices: int | None = None
) -> DataFrame:
    """One row per group and probability: ``group``, ``probability``, ``quantile``, ``n``.

    ``quantile`` is the smallest value v of the group with at least ``probability * n`` of
    its n non-null values at or below v, so it always occurs. Null is a group of its own;
    groups without values are absent. NaN counts as the greatest value.
    """
    counted = (
        df.select(F.col(group).alias("g"), F.col(value).alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("g", "v")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = (["g", "v"] if slices is None else [slices, "g", "v"])
    path = new_run_folder(df.sparkSession, "quantiles")
    write_parquet(counted.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), path)
    sliced = read_parquet(df.sparkSession, path)

    # One row per slice and group in it.
    totals = sliced.groupBy("slice", "g").agg(F.sum("rows").alias("total"))
    earlier = Window.partitionBy("g").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = totals.select(
        "slice",
        "g",
        "total",
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"),
        F.sum("total").over(Window.partitionBy("g")).alias("n"),
    )
    ranks = F.array(*[F.struct(F.lit(float(p)).alias("p"), _wanted_rank(p, "n").alias("rank")) for p in probabilities])
    wanted = placed.select("slice", "g", "total", "before", "n", F.inline(ranks)).filter(
        (F.col("rank") > F.col("before")) & (F.col("rank") <= F.col("before") + F.col("total"))
    )
    wanted = wanted.select(F.col("slice").alias("s"), F.col("g").alias("of"), (F.col("rank") - F.col("before")).alias("rank"), "p", "n")

    here = (F.col("slice") == F.col("s")) & F.col("g").eqNullSafe(F.col("of"))
    running = F.sum("rows").over(Window.partitionBy("slice", "g").orderBy("v"))
    read_again = sliced.join(wanted.select("s", "of").distinct(), here, "left_semi").withColumn("upto", running)
    found = read_again.join(wanted, here).filter(F.col("upto") >= F.col("rank"))
    return found.groupBy(F.col("g").alias(group), F.col("p").alias("probability")).agg(
        F.min("v").alias("quantile"), F.first("n").alias("n")
    )
