"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.common import staged


def connected_components(links: DataFrame, a: str, b: str, job: str) -> DataFrame:
    """One row (node, root) per node that is linked to a smaller one; root is the
    smallest node reachable.

    Alternates two contractions until nothing changes: each node sends its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each round is
    two minimum aggregations and joins, so a node with very many links is reduced in
    every task first, and its join side can be split. Every round is written to the
    shared folder, which keeps the plan short and lets a lost executor be replaced.
    """
    ends = links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).where("u != v")
    edges = staged(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), job)
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        far = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        far = far.distinct()
        low = far.groupBy("u").agg(F.min("v").alias("m"))
        near = far.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(near.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), job)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free hash sums: equal for equal edge sets."""
    h = F.xxhash64("u", "v")
    return tuple(
        edges.agg(F.count("*"), F.sum(F.shiftright(h, 32)), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF)))).first()
    )
