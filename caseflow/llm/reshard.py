"""Moving rows between shards so that all get their capacity and few bytes move.

The bytes of the old shards and the capacities of the new ones make a small flow
network: staying costs nothing, moving costs one per byte. Its cheapest flow says
how many bytes each shard sends where. Rows are laid out along their old shard in
blocks of a few thousand, and the flow's amounts cut that line into transfers, so
whole blocks move and only a block at a cut is split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseflow.llm.common import read, staged

SHARDS = 24
# A row's size is its text's bytes and an 8-byte key.
KEY_BYTES = 8
BLOCK_ROWS = 2_000
# Size of the rows that one task writes, about.
TASK_BYTES = 256_000_000


def cheapest_transfers(sizes: dict[int, int], capacities: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one, moving the fewest.

    Capacities must hold all bytes. Sends flow along the cheapest path with room
    left, taking back earlier transfers where that is cheaper, until all is placed.
    """
    flow = {(a, b): 0 for a in sizes for b in capacities}
    left, room = dict(sizes), dict(capacities)
    while any(left.values()):
        # Bellman-Ford from every old shard with bytes left to the nearest room.
        cost = {("old", a): 0 for a in left if left[a]}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            for (a, b), sent in flow.items():
                old, new, price = ("old", a), ("new", b), int(a != b)
                if old in cost and cost[old] + price < cost.get(new, len(flow)):
                    cost[new], came[new], changed = cost[old] + price, old, True
                if sent and new in cost and cost[new] - price < cost.get(old, len(flow)):
                    cost[old], came[old], changed = cost[new] - price, new, True
        at = min((("new", b) for b in room if room[b] and ("new", b) in cost), key=lambda n: (cost[n], n[1]))
        path = [at]
        while path[-1] in came:
            path.append(came[path[-1]])
        steps = [(x[1], y[1], 1) if x[0] == "old" else (y[1], x[1], -1) for y, x in zip(path, path[1:])]
        amount = min([left[path[-1][1]], room[at[1]], *[flow[a, b] for a, b, way in steps if way < 0]])
        for a, b, way in steps:
            flow[a, b] += way * amount
        left[path[-1][1]] -= amount
        room[at[1]] -= amount
    return {edge: sent for edge, sent in flow.items() if sent}


def reshard(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` (doc_id, size, old_shard, any more) with ``shard`` and ``slot``.

    Shards get equal bytes, up to the row at each cut; slots number a shard's rows
    from 0 without gaps. ``old_shard`` is below ``shards``. Equal rows are placed one
    by one. An empty table stays empty.
    """
    spark = rows.sparkSession
    count = rows.count()
    blocks = max(1, count // (BLOCK_ROWS * shards))
    rows = staged(rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(blocks))), "reshard")
    by_block = rows.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes"))
    before = Window.partitionBy("old_shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_block.select("old_shard", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset"))

    sizes = {r[0]: r[1] for r in by_block.groupBy("old_shard").agg(F.sum("bytes")).collect()}
    total = sum(sizes.values())
    capacities = {b: total // shards + (b < total % shards) for b in range(shards)}
    cuts, ends = [], dict.fromkeys(sizes, 0)
    for (a, b), sent in sorted(cheapest_transfers(sizes, capacities).items()):
        cuts.append((a, b, ends[a], ends[a] + sent))
        ends[a] += sent
    # At most one cut for each pair of shards.
    transfers = spark.createDataFrame(cuts, "old_shard int, shard int, from_byte long, to_byte long")

    within = Window.partitionBy("old_shard", "block").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("offset") + F.sum("size").over(within) - F.ceil(F.col("size") / 2)
    placed = (
        rows.join(offsets, ["old_shard", "block"])
        .withColumn("middle", middle)
        .join(F.broadcast(transfers), ["old_shard"])
        .where("middle >= from_byte and middle < to_byte")
    )
    own = Window.partitionBy("old_shard", "block", "shard").orderBy("middle", "doc_id")
    placed = staged(placed.withColumn("place", F.row_number().over(own)).drop("offset", "middle", "from_byte", "to_byte"), "reshard")
    earlier = Window.partitionBy("shard").orderBy("old_shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("old_shard", "block", "shard").agg(F.count("*").alias("n"))
    parts = parts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return (
        placed.join(parts, ["old_shard", "block", "shard"])
        .withColumn("slot", F.col("first") + F.col("place") - 1)
        .drop("block", "place", "first")
    )


def rewrite_shards(placed: DataFrame, path: str, task_bytes: int = TASK_BYTES) -> list[int]:
    """Write the shards that gain or lose rows to ``path``, one ``shard=N`` folder each.

    ``placed`` is what ``reshard`` returns for documents with all their columns. Each
    row is written once, whatever its id. Shards outside the returned list hold what
    they held, and their files stay valid. A shard is written by as many tasks as keep
    each near ``task_bytes``.
    """
    moved = placed.where("old_shard != shard").select(F.explode(F.array("old_shard", "shard")).alias("shard"))
    affected = sorted(r[0] for r in moved.distinct().collect())
    sizes = placed.groupBy("shard").agg(F.sum("size").alias("size")).agg(F.max("size")).first()[0] or 0
    tasks = math.ceil(sizes / task_bytes) or 1
    rows = placed.where(F.col("shard").isin(affected)).repartition(max(1, len(affected)) * tasks, "shard", F.pmod("slot", F.lit(tasks)))
    rows.drop("size", "old_shard", "slot").write.partitionBy("shard").parquet(path)
    return affected


def stored_shard(shards: int = SHARDS):
    """The shard a row is read from: its file's part number, 0 for a file without one."""
    part = F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1)
    return F.coalesce(part.try_cast("bigint") % shards, F.lit(0)).cast("int")


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, from the files it lies in to 24 equal shards."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + KEY_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        stored_shard().alias("old_shard"),
    )
    return reshard(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
