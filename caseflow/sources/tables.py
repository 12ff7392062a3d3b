"""Reading the case store export, the landed feed and the feature table.

A *table root* is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Every reader passes an explicit schema, so a scan never
samples files to infer types and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.schema import FEATURE_TABLE_SCHEMA, FEED_LINE_SCHEMA, STORED_CASE_SCHEMA

STORE_TABLE = "service_requests"
FEED_TABLE = "feed_records"
FEATURE_TABLE = "feature_rows"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def stored_rows(spark: SparkSession, root: str, name: str) -> int:
    """Row count of a stored table, answered from Parquet footers."""
    return spark.read.parquet(table_path(root, name)).count()


def read_case_documents(spark: SparkSession, root: str, infer: bool = False) -> DataFrame:
    """The exported case store as stored: 25 columns, times still text."""
    if infer:
        return read_table(spark, root, STORE_TABLE).select(*STORED_CASE_SCHEMA.fieldNames())
    return read_table(spark, root, STORE_TABLE, STORED_CASE_SCHEMA)


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed change lines: record_id, landed_at, since_date, source_file, body."""
    return read_table(spark, root, FEED_TABLE, FEED_LINE_SCHEMA)


def read_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The feature table: case_id, 14-slot features array, resolution_hours."""
    return read_table(spark, root, FEATURE_TABLE, FEATURE_TABLE_SCHEMA)
