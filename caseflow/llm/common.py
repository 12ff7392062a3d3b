"""Helpers the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.sources.storage import new_run_folder
from caseflow.sources.tables import table_path

_WORKER_CACHE: dict[Hashable, Any] = {}


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the table root, with the schema it was stored with."""
    return spark.read.parquet(table_path(root, name))


def per_worker(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` returns, built once per Python worker and kept for later batches.

    Only the latest few entries stay, so a long-lived worker's memory is bounded.
    """
    if key not in _WORKER_CACHE:
        while len(_WORKER_CACHE) >= 4:
            _WORKER_CACHE.pop(next(iter(_WORKER_CACHE)))
        _WORKER_CACHE[key] = build()
    return _WORKER_CACHE[key]


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder below the shared one and read back.

    The written table cuts the lineage: a lost executor costs a re-read, not the
    work before it.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def joined_sha256(items: Column) -> Column:
    """Lower-case hex SHA-256 of an array's elements as text, joined by commas."""
    return F.sha2(F.array_join(items.cast("array<string>"), ","), 256)
