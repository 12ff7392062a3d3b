"""Global ordering with dense positions, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are sorted with Spark's range-partitioned sort, tagged with a
per-partition counter, and cut from their lineage with a reliable checkpoint
so that every later read sees the same order. Each partition's row count (one
small row per partition) then gives the offset that turns the counter into a
position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.sources.storage import shared_root

_PARTITION_BITS = 33


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``position`` column.

    Rows tied on the whole of ``order`` take any order among themselves; a
    per-row id is added as the last sort key so that the range partitioner can
    split a large group of tied rows over several tasks.
    """
    shared_root(df.sparkSession)
    salted = df.withColumn("__tie", F.monotonically_increasing_id())
    tagged = (
        salted.orderBy(*order, F.col("__tie"))
        .drop("__tie")
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), _PARTITION_BITS)
    counts = (
        tagged.groupBy(part.alias("__part"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .orderBy("__part")
        .collect()
    )
    offsets, run = [], 0
    for r in counts:
        offsets.append((int(r["__part"]), run))
        run += int(r["__n"])
    spark = df.sparkSession
    table = spark.createDataFrame(offsets or [(0, 0)], "__part long, __offset long")
    # One row per partition: small by construction, so it is broadcast.
    joined = tagged.join(F.broadcast(table), part == table["__part"])
    local = F.col("__mid") - F.shiftleft(F.col("__part"), _PARTITION_BITS)
    return joined.withColumn(name, F.col("__offset") + local + F.lit(1)).drop("__mid", "__part", "__offset")
