"""Where jobs write, and writers that replace earlier output.

Jobs never write into a machine-local folder on a cluster: their outputs go
below the shared folder the session names in ``spark.checkpoint.dir``. Each run
takes a fresh sub-folder, so a job never overwrites its own input and a retried
step lands on the same path it used before.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from ``spark.checkpoint.dir``.

    A local session with no folder set gets a fresh one under the system temp
    folder (as tests need); a cluster session must name one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local context (Spark Connect) must name the folder.
        context = None
    if not root and context is not None and context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    if not root:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="caseflow-")
        try:
            spark.conf.set(CHECKPOINT_CONF, root)
        except Exception:
            # Some sessions refuse core settings at run time; the context's
            # checkpoint folder set below is then the record of it.
            pass
    if context is not None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: ``<shared root>/caseflow/<job>/<run id>``."""
    return f"{shared_root(spark)}/caseflow/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing whatever the folder held."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_by_year(features: DataFrame, path: str, year: Column) -> DataFrame:
    """Write a feature table with one folder per year, and read it back with ``year``.

    A filter on the year then reads that year's files only. Rows without a year have
    a folder of their own.
    """
    write_parquet(features.withColumn("year", year), path, ["year"])
    schema = StructType([*features.schema.fields, StructField("year", IntegerType())])
    return read_parquet(features.sparkSession, path, schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Tables opened in this block have their folders listed by a few tasks per core.

    Spark starts a task for every folder, which takes far longer than listing it when a
    table has thousands of small ones.
    """
    before = spark.conf.get(LISTING_TASKS_CONF)
    spark.conf.set(LISTING_TASKS_CONF, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS_CONF, before)


def write_documents(
    df: DataFrame, path: str | None, fmt: str = "json", **options: str
) -> None:
    """Write rows as documents (one JSON object per row by default), replacing
    the earlier collection. Another document source, such as a database
    connector installed on the cluster, is chosen with ``fmt`` and ``options``
    (its collection then comes from the options and ``path`` is None).
    """
    writer = df.write.mode("overwrite").format(fmt).options(**options)
    if fmt == "json":
        # Keep nulls as explicit fields so a read with the same schema is exact.
        writer = writer.option("ignoreNullFields", "false")
    if path is None:
        writer.save()
    else:
        writer.save(path)


def read_documents(
    spark: SparkSession, path: str | None, schema: StructType | None, fmt: str = "json", **options: str
) -> DataFrame:
    """Read a document collection; with no schema the source infers one."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, replacing earlier output."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
