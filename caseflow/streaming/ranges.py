"""A case store kept in key ranges, and what each landed day changed in it.

Every range of keys has a folder of its own, written by the batch that last changed one
of its cases; a small table lists which folder is current. A batch reads the ranges its
keys fall into and writes only those that change, so its cost follows the batch, not the
store. The current folders together are the store.

Beside it, a log holds each key's greatest record per landed day and the key's row before
that day. When more lines of a day arrive in a later batch, the keys they name are replayed
from that row on, and the newest log rows replace the earlier ones. Counts per day are read
from the log, so a day taken in over several batches counts as if it had come in one.

Folders below the state folder, each with one sub-folder per batch (-1 is the start):
``store`` (by key range), ``current``, ``days`` (the log, by landed day), ``ranks``,
``lines``, ``classified``, ``rejects`` and ``batches``, which marks a batch as complete.
``cases_at_start`` counts each range's first cases.
A batch that is repeated after a failure writes the same folders with the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.operators import feed, keysets, upsert
from caseflow.plans.feed_queries import stage_classified
from caseflow.schema import CASE_COLUMNS, CASE_SCHEMA
from caseflow.sources.storage import few_listing_tasks, read_parquet, write_parquet

DAY = "landed_day"
RANGE = "key_range"
# A store should have at most some 10,000 ranges; larger stores take more keys to a range.
KEYS_PER_RANGE = 5_000
START = -1

STORE_WITH_PROVENANCE = T.StructType(
    CASE_SCHEMA.fields
    + [T.StructField("from_change", T.IntegerType(), True), T.StructField("change_body", T.StringType(), True)]
)
RANKS = "case_id bigint, updated timestamp_ntz, from_change int, change_body string"
RANKS_COLUMNS = ["case_id", "updated", *upsert.PROVENANCE]


def range_of(keys_per_range: int) -> Column:
    """The key divided by the size of a range, rounded down. Rows without a key have range -1."""
    return F.coalesce(F.expr(f"(case_id - pmod(case_id, {keys_per_range})) div {keys_per_range}"), F.lit(-1))


def folder(out: str, what: str, batch_id: int) -> str:
    return f"{out}/{what}/batch_id={batch_id}"


def applied_batches(spark: SparkSession, out: str) -> int:
    """The last complete batch."""
    return int(spark.read.parquet(f"{out}/batches").agg(F.max("applied")).first()[0])


def _mark_applied(spark: SparkSession, out: str, batch_id: int) -> None:
    """Record that a batch is complete: one tiny row per batch."""
    write_parquet(spark.range(1).select(F.lit(batch_id).cast("long").alias("applied")), folder(out, "batches", batch_id))


def _write_ranges(rows: DataFrame, out: str, batch_id: int) -> None:
    write_parquet(rows.repartition(RANGE), folder(out, "store", batch_id), [RANGE])


def _read_ranges(spark: SparkSession, out: str, current: dict[int, int]) -> DataFrame:
    """The rows of the given ranges, each from the folder of the batch that wrote it last."""
    if not current:
        return spark.createDataFrame([], STORE_WITH_PROVENANCE)
    paths = [f"{folder(out, 'store', batch)}/{RANGE}={number}" for number, batch in sorted(current.items())]
    with few_listing_tasks(spark):
        return spark.read.schema(STORE_WITH_PROVENANCE).parquet(*paths)


def _current(spark: SparkSession, out: str, batch_id: int) -> dict[int, int]:
    """Key ranges and the batch that last wrote each: one entry per range."""
    return {r[RANGE]: r["written"] for r in spark.read.parquet(folder(out, "current", batch_id)).collect()}


def _write_current(spark: SparkSession, out: str, batch_id: int, current: dict[int, int]) -> None:
    table = spark.createDataFrame(sorted(current.items()), f"{RANGE} long, written int")
    write_parquet(table.coalesce(1), folder(out, "current", batch_id))


def start_store(spark: SparkSession, store: DataFrame, out: str, keys_per_range: int = KEYS_PER_RANGE) -> None:
    """Write the reduced starting store, unless an earlier run has completed it."""
    try:
        applied_batches(spark, out)
        return
    except AnalysisException:
        pass
    _write_ranges(upsert.with_provenance(upsert.dedupe_store(store)).withColumn(RANGE, range_of(keys_per_range)), out, START)
    with few_listing_tasks(spark):
        stored = spark.read.schema(f"case_id bigint, {RANGE} bigint").parquet(folder(out, "store", START))
    # One row per range: its number of cases at the start.
    write_parquet(stored.groupBy(RANGE).agg(F.count(F.lit(1)).alias("cases")), f"{out}/cases_at_start")
    counts = read_parquet(spark, f"{out}/cases_at_start")
    _write_current(spark, out, START, {r[RANGE]: START for r in counts.collect()})
    write_parquet(spark.createDataFrame([], RANKS), folder(out, "ranks", START))
    _mark_applied(spark, out, START)


def latest_store(spark: SparkSession, out: str) -> DataFrame:
    """The store after the last complete batch, read from its current folders."""
    return _read_ranges(spark, out, _current(spark, out, applied_batches(spark, out))).select(*CASE_COLUMNS)


def _log(spark: SparkSession, out: str, last: int) -> DataFrame | None:
    """The log's rows up to a batch, or None if there are none yet."""
    try:
        return spark.read.option("basePath", f"{out}/days").parquet(f"{out}/days").filter(F.col("batch_id") <= last)
    except AnalysisException:
        return None


def _ranked(previous: DataFrame, ranks: DataFrame) -> DataFrame:
    """Stored rows with the provenance noted for them since their range was written."""
    noted = ranks.groupBy("case_id").agg(F.max(F.struct("updated", *upsert.PROVENANCE)).alias("noted"))
    both = previous.join(noted, "case_id", "left")
    newer = F.col("noted.updated").eqNullSafe(F.col("updated")) & (
        F.struct("noted.from_change", "noted.change_body") > F.struct(*upsert.PROVENANCE)
    )
    takes = lambda c: F.when(newer, F.col(f"noted.{c}")).otherwise(F.col(c)).alias(c)
    return both.select(*CASE_COLUMNS, *map(takes, upsert.PROVENANCE))


def _replayed(stored: DataFrame, new: DataFrame, logged: DataFrame | None) -> DataFrame:
    """Each touched key's row before every landed day from the batch's first on, and the
    row that the store holds now (``held``).

    ``stored`` and ``new`` (with its day) hold candidates; ``logged`` the log of these
    days. A key that the log has is taken back to its row before its first day there.
    """
    held = "cand"
    if logged is not None:
        newest = logged.groupBy("case_id", DAY).agg(F.max("cand").alias("cand"), F.max_by(F.struct("before"), "batch_id").alias("b"))
        newest = newest.select("case_id", DAY, "cand", "b.before")
        back = newest.groupBy("case_id").agg(F.min_by(F.struct("before"), DAY).alias("b")).select("case_id", "b.before")
        # A key in the log is also in the store.
        start = F.when(F.col("logged"), F.col("before")).otherwise(F.col("cand")).alias("cand")
        stored = stored.join(back.withColumn("logged", F.lit(True)), "case_id", "left").select("case_id", start, F.col("cand").alias("held"))
        new = new.unionByName(newest.select("case_id", DAY, "cand")).groupBy("case_id", DAY).agg(F.max("cand").alias("cand"))
        held = "held"
    # At most one row per day and key is left.
    by_day = Window.partitionBy("case_id").orderBy(F.asc_nulls_first(DAY))
    every = stored.withColumn(DAY, F.lit(None).cast("date")).unionByName(new, allowMissingColumns=True)
    return every.select(
        "case_id",
        DAY,
        "cand",
        F.max("cand").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first(F.when(F.col(DAY).isNull(), F.col(held))).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("held"),
        F.lead(F.lit(1)).over(by_day).isNull().alias("is_last"),
    ).filter(F.col(DAY).isNotNull())


def apply_batch(spark: SparkSession, lines: DataFrame, batch_id: int, out: str, keys_per_range: int = KEYS_PER_RANGE) -> None:
    """Apply one batch of landed lines to the ranges its keys fall into."""
    staged = stage_classified(lines, folder(out, "classified", batch_id))
    classified = staged.withColumn(DAY, F.to_date("landed_at"))
    write_parquet(feed.rejected_lines(classified), folder(out, "rejects", batch_id))
    valid = F.col("reason").isNull()
    # One row per landed day.
    per_day = classified.groupBy(DAY).agg(F.count_if(valid).alias("received"), F.count_if(~valid).alias("rejected"))
    write_parquet(per_day, folder(out, "lines", batch_id))
    received, first_day = _valid_lines(read_parquet(spark, folder(out, "lines", batch_id)))
    current = _current(spark, out, batch_id - 1)
    if received:
        current |= _fold_ranges(spark, feed.valid_changes(classified), batch_id, out, keys_per_range, current, received, first_day)
    _write_current(spark, out, batch_id, current)
    _mark_applied(spark, out, batch_id)


def _valid_lines(lines: DataFrame) -> tuple[int, object]:
    """Valid lines, and the first day that has any."""
    row = lines.filter("received > 0").agg(F.coalesce(F.sum("received"), F.lit(0)).alias("n"), F.min(DAY).alias("day")).first()
    return int(row["n"]), row["day"]


def _fold_ranges(
    spark: SparkSession, changes: DataFrame, batch_id: int, out: str, keys_per_range: int, current: dict[int, int], received: int, first_day
) -> dict[int, int]:
    """Log the batch and write the ranges it changes; returns these, each with its batch."""
    keys = changes.select("case_id").distinct()
    touched = {r[0] for r in keys.select(range_of(keys_per_range)).distinct().collect()}
    previous = _read_ranges(spark, out, {k: b for k, b in current.items() if k in touched})
    of_keys = lambda rows: keysets.keep_keys(rows, keys, bound=received)
    ranks = of_keys(spark.read.schema(f"{RANKS}, batch_id int").parquet(f"{out}/ranks").filter(F.col("batch_id") < batch_id))
    stored = upsert.stored_candidates(_ranked(of_keys(previous), ranks))

    new = upsert.change_candidates(changes, DAY).groupBy("case_id", DAY).agg(F.max("cand").alias("cand"))
    log = _log(spark, out, batch_id - 1)
    log = log.filter(F.col(DAY) >= F.lit(first_day)) if log is not None else None
    logged = of_keys(log) if log is not None and not log.isEmpty() else None
    replayed = _replayed(stored, new, logged)
    after = F.greatest("before", "cand")
    source = lambda row: F.struct(f"{row}._src", f"{row}._body")
    rows = replayed.withColumn("after", after).select(
        "case_id",
        DAY,
        range_of(keys_per_range).alias(RANGE),
        "cand",
        "before",
        "is_last",
        F.col("before").isNull().alias("inserted"),
        (F.col("before").isNotNull() & upsert.payload_differs("before", "after")).alias("modified"),
        # What a key's last row does to the store as it is now.
        (F.col("is_last") & (F.col("held").isNull() | upsert.payload_differs("held", "after"))).alias("changes_store"),
        (F.col("is_last") & ~source("held").eqNullSafe(source("after"))).alias("changes_source"),
    )
    write_parquet(rows, folder(out, "days", batch_id), [DAY])
    written = spark.read.parquet(folder(out, "days", batch_id))

    final = written.filter("is_last").withColumn("after", after)
    changed = {r[0] for r in written.filter("changes_store").select(RANGE).distinct().collect()}
    in_changed = F.col(RANGE).isin(*changed) if changed else F.lit(False)
    # The same row that now comes from another record: only its rank is noted.
    same = final.filter(~in_changed & F.col("changes_source"))
    noted = same.select("case_id", *[F.col(f"after.{a}").alias(b) for a, b in zip(("_updated", "_src", "_body"), RANKS_COLUMNS[1:])])
    write_parquet(noted.sortWithinPartitions("case_id"), folder(out, "ranks", batch_id))

    if changed:
        rest = _read_ranges(spark, out, {k: b for k, b in current.items() if k in changed})
        rest = keysets.drop_keys(rest, keys, bound=received)
        folded = upsert.folded_rows(final.filter(in_changed), "after", keep_provenance=True)
        _write_ranges(rest.unionByName(folded).withColumn(RANGE, range_of(keys_per_range)), out, batch_id)
    return dict.fromkeys(changed, batch_id)


def _newest_log(spark: SparkSession, out: str) -> DataFrame | None:
    """One row per key and landed day: whether the day found, changed or inserted the key."""
    log = _log(spark, out, applied_batches(spark, out))
    if log is None:
        return None
    newest = log.groupBy("case_id", DAY, RANGE).agg(F.max_by(F.struct("modified", "inserted"), "batch_id").alias("n"))
    return newest.select("case_id", DAY, RANGE, "n.*")


def day_audit(spark: SparkSession, out: str) -> DataFrame:
    """One row per landed day, however many batches brought its lines: lines received and
    rejected, keys matched, modified and inserted."""
    schema = f"{DAY} date, received bigint, rejected bigint, batch_id int"
    lines = spark.read.schema(schema).parquet(f"{out}/lines").filter(F.col("batch_id").between(0, applied_batches(spark, out)))
    lines = lines.groupBy(DAY).agg(F.sum("received").alias("received"), F.sum("rejected").alias("rejected"))
    counts = ["matched", "modified", "inserted"]
    log = _newest_log(spark, out)
    if log is None:
        return lines.select("*", *[F.lit(0).cast("long").alias(c) for c in counts])
    keys = log.groupBy(DAY).agg(
        F.count_if(~F.col("inserted")).alias("matched"), F.count_if("modified").alias("modified"), F.count_if("inserted").alias("inserted")
    )
    return lines.join(keys, DAY, "left").select(
        DAY, "received", "rejected", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def range_changes(spark: SparkSession, out: str) -> DataFrame:
    """One row per landed day and key range that it changed: cases modified and inserted,
    and the range's cases after that day."""
    log = _newest_log(spark, out)
    if log is None:
        return spark.createDataFrame([], f"{DAY} date, {RANGE} bigint, modified bigint, inserted bigint, cases bigint")
    counted = log.groupBy(DAY, RANGE).agg(F.count_if("modified").alias("modified"), F.count_if("inserted").alias("inserted"))
    at_start = read_parquet(spark, f"{out}/cases_at_start")
    up_to_day = Window.partitionBy(RANGE).orderBy(DAY)
    return (
        counted.filter("modified + inserted > 0")
        .join(at_start, RANGE, "left")
        .select(DAY, RANGE, "modified", "inserted", (F.coalesce("cases", F.lit(0)) + F.sum("inserted").over(up_to_day)).alias("cases"))
    )
