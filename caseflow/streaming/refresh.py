"""Incremental refresh: fold landed feed lines into the case store as a stream.

The landing folder is read with Structured Streaming (an explicit schema; by
default all files landed since the last run per micro-batch) and each
micro-batch is applied with ``foreachBatch`` to a store kept in key ranges, of
which it writes only those that it changes (see ``caseflow.streaming.ranges``).
Rejected lines are kept with their reason.

Progress lives in the query's checkpoint. A batch that is retried after a
failure writes the same folders again with the same rows, so retries are
harmless, and because the fold keeps the greatest candidate per key (see
``caseflow.operators.upsert``) a late or re-landed line never replaces a newer
row. No watermark is used: a case may close years after it opened, and the
state is the store itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caseflow.plans.feed_queries import UPSERT_CASES_SQL
from caseflow.plans.store_queries import typed_cases
from caseflow.schema import FEED_LINE_SCHEMA
from caseflow.sources.storage import new_run_folder, read_parquet, write_parquet
from caseflow.sources.tables import FEED_TABLE
from caseflow.streaming.ranges import apply_batch, day_audit, latest_store, range_changes, start_store


def landed_lines_stream(
    spark: SparkSession, landing: str, pattern: str = "*", files_per_batch: int | None = None
) -> DataFrame:
    """Landed feed lines as a stream, oldest files first.

    By default every file landed since the last run forms one micro-batch:
    each micro-batch rewrites a changed range once, and the landing days inside
    it are still applied in order, so catching up a backlog costs one rewrite.
    ``files_per_batch`` caps the files per micro-batch instead.
    """
    reader = (
        spark.readStream.schema(FEED_LINE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("latestFirst", "false")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_refresh(
    spark: SparkSession,
    landing: str,
    out: str,
    pattern: str = "*",
    files_per_batch: int | None = None,
    stream: Callable[..., DataFrame] = landed_lines_stream,
) -> list[int]:
    """Fold every line landed so far; returns the batch ids applied in this run.

    ``stream`` reads the landed files: tables of lines, or with ``json_pages_stream``
    files that each hold one JSON array.

    Restarting with the same ``out`` resumes from its checkpoint: lines already
    applied are not applied again and none are lost.
    """
    applied: list[int] = []

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, out)
        applied.append(batch_id)

    query = (
        stream(spark, landing, pattern, files_per_batch)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return applied


def _refresh_from_tables(spark: SparkSession, root: str, out: str | None) -> str:
    out = out or new_run_folder(spark, "incremental_refresh")
    start_store(spark, typed_cases(spark, root), out)
    # Braces make the path a pattern, which reads the table whether it is one file or a
    # folder of part files; a stream refuses the plain path of a file.
    run_refresh(spark, f"{root.rstrip('/')}/{{{FEED_TABLE}}}.parquet", out, pattern="*")
    return out


def refresh_from_landing(
    spark: SparkSession,
    root: str,
    landing: str,
    out: str,
    pattern: str = "*",
    files_per_batch: int | None = None,
    stream: Callable[..., DataFrame] = landed_lines_stream,
) -> DataFrame:
    """Fold every file landed in ``landing`` since the last run into the store
    kept under ``out``; the first run starts from the export in ``root``.
    Returns the newest store."""
    start_store(spark, typed_cases(spark, root), out)
    run_refresh(spark, landing, out, pattern=pattern, files_per_batch=files_per_batch, stream=stream)
    return latest_store(spark, out)


def incremental_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The store after folding every landed feed line, read as a stream."""
    path = _refresh_from_tables(spark, root, out)
    return latest_store(spark, path)


# Folding every line, in any batches, gives the one-batch upsert.
INCREMENTAL_REFRESH_SQL = UPSERT_CASES_SQL


def stream_audit_per_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per landed day: lines received and rejected, keys matched, modified and
    inserted, as recorded while folding the stream."""
    path = _refresh_from_tables(spark, root, out)
    write_parquet(day_audit(spark, path), f"{path}/audit")
    return read_parquet(spark, f"{path}/audit")


def range_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per landed day and key range that it changed: cases modified and inserted, and the
    range's cases after that day, as recorded while folding the stream."""
    path = _refresh_from_tables(spark, root, out)
    write_parquet(range_changes(spark, path), f"{path}/range_changes")
    return read_parquet(spark, f"{path}/range_changes")
