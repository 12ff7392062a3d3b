"""Clusters of vectors around centroids, with a file of approximate vectors.

Every dimension's range is cut into 16 cells of about equally many vectors, so four bits
say roughly where a component lies. For each round, small tables hold the least and the
greatest squared distance between any value of a cell and each centroid's component. Their
sums bound the distance of a vector to every centroid. Only where these intervals overlap
are the full vectors compared, and only with the centroids in question.

Components, distances and sums are integers, so clusters don't depend on how the rows are
spread. Squared distances must fit into 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from caseflow.llm.common import read, staged
from caseflow.llm.top_k import usable
from caseflow.llm.vector_codes import matrix, whole_steps

CENTROIDS = 16
ROUNDS = 3
DIMENSIONS = 64
CELLS = 16
ROWS_AT_ONCE = 2_048


def cell_bounds(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """The lowest value of each dimension's cells, and one more than the highest of the last.

    Cells follow approximate quantiles of all vectors; some may be empty.
    """
    shares = [i / CELLS for i in range(1, CELLS)]
    each = []
    for i in range(dimensions):
        value = F.get("steps", F.lit(i))
        each.append(F.concat(F.array(F.min(value)), F.percentile_approx(value, shares, 1_000), F.array(F.max(value) + 1)))
    return np.array(vectors.agg(F.array(*each)).first()[0], dtype=np.int64)


def packed_cells(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The cell of every component, two of them to a byte."""
    cells = np.zeros((len(points), len(bounds) + len(bounds) % 2), dtype=np.uint8)
    for d, edges in enumerate(bounds):
        cells[:, d] = np.searchsorted(edges[1:-1], points[:, d], side="right")
    return cells[:, ::2] << 4 | cells[:, 1::2]


def distance_tables(bounds: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance by dimension, cell and centroid."""
    low, high = bounds[:, :-1, None], bounds[:, 1:, None] - 1
    at = centroids.T[:, None, :]
    return np.maximum(0, np.maximum(low - at, at - high)) ** 2, np.maximum(np.abs(low - at), np.abs(high - at)) ** 2


def nearest_centroids(points: np.ndarray, packed: np.ndarray, tables: tuple[np.ndarray, np.ndarray], centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector; ties go to the lower number."""
    least = np.zeros((len(points), len(centroids)), dtype=np.int64)
    most = np.zeros_like(least)
    for d, (low, high) in enumerate(zip(*tables)):
        cells = packed[:, d // 2] & 15 if d % 2 else packed[:, d // 2] >> 4
        least += low[cells]
        most += high[cells]
    possible = least <= most.min(axis=1, keepdims=True)
    nearest = possible.argmax(axis=1)
    unclear = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centroid = np.nonzero(possible[unclear])
    exact = np.full((len(unclear), len(centroids)), np.iinfo(np.int64).max)
    exact[row, centroid] = ((points[unclear[row]] - centroids[centroid]) ** 2).sum(axis=1)
    nearest[unclear] = exact.argmin(axis=1)
    return nearest


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            packed = np.frombuffer(b"".join(batch.column("cells").to_pylist()), dtype=np.uint8)
            yield batch, matrix(batch.column("steps")), packed.reshape(batch.num_rows, -1)


def _approximated(bounds: np.ndarray, schema: StructType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                packed = [row.tobytes() for row in packed_cells(matrix(batch.column("steps")), bounds)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(packed, pa.binary())], schema.names)

    return run


def _sums(bounds: np.ndarray, centroids: np.ndarray):
    """One task's vector count and component sums by nearest centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = distance_tables(bounds, centroids)
        count, total = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for _, points, packed in _blocks(batches):
            nearest = nearest_centroids(points, packed, tables, centroids)
            for c in np.unique(nearest):
                own = points[nearest == c]
                count[c] += len(own)
                total[c] += own.sum(axis=0)
        used = np.flatnonzero(count)
        columns = [pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "total"])

    return run


def _assigned(bounds: np.ndarray, centroids: np.ndarray, returned: list[str], schema: StructType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = distance_tables(bounds, centroids)
        for batch, points, packed in _blocks(batches):
            nearest = nearest_centroids(points, packed, tables, centroids)
            distance = ((points - centroids[nearest]) ** 2).sum(axis=1)
            new = [pa.array(nearest.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, returned), *new], schema.names)

    return run


def cluster_vectors(
    vectors: DataFrame, start_order: Column, centroids: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS
) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector, and the final centroids.

    ``vectors`` has ``vec_id`` and ``steps``, arrays of integers; rows whose ``steps`` are
    missing, hold a null or have another number of ``dimensions`` are left out. In the
    result, ``cluster`` and ``distance`` (squared) take the place of ``steps``; earlier
    columns of these names are replaced, others stay. Rows with equal ids each count.

    The first vectors by ``start_order``, then id, are the first centroids; fewer vectors
    give fewer centroids, none an empty result. Each of the ``rounds`` assigns all vectors
    and moves each centroid to its vectors' average, rounded down; one without vectors stays.
    """
    whole = (F.size("steps") == dimensions) & ~F.exists("steps", lambda x: x.isNull())
    vectors = vectors.drop("cluster", "distance", "cells").where(F.coalesce(whole, F.lit(False)))
    returned = [c for c in vectors.columns if c != "steps"]
    added = [StructField("cluster", IntegerType()), StructField("distance", LongType())]
    schema = StructType([vectors.schema[c] for c in returned] + added)
    first = vectors.orderBy(start_order, "vec_id", "steps").select("steps").limit(centroids).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.empty((0, dimensions), dtype=np.int64)

    at = np.array([r[0] for r in first], dtype=np.int64)
    bounds = cell_bounds(vectors, dimensions)
    indexed = StructType([*vectors.schema.fields, StructField("cells", BinaryType())])
    index = staged(vectors.mapInArrow(_approximated(bounds, indexed), indexed), "centroids")
    totals = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(dimensions)])
    for _ in range(rounds):
        found = index.select("steps", "cells").mapInArrow(_sums(bounds, at), "cluster long, n long, total array<long>")
        # One row for each centroid.
        for row in found.groupBy("cluster").agg(F.sum("n").alias("n"), totals.alias("total")).collect():
            at[row["cluster"]] = np.array(row["total"]) // row["n"]
    return index.mapInArrow(_assigned(bounds, at, returned, schema), schema), at


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every 64-dimensional embedding's cluster and squared distance, in steps of 1/64, with the sums of distances."""
    table = read(spark, root, "embeddings").where(usable(F.col("embedding")))
    vectors = table.select("vec_id", whole_steps(F.col("embedding"), 64).alias("steps"))
    clustered, at = cluster_vectors(vectors, F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256))
    clustered = staged(clustered, "centroids")
    # One row for each centroid.
    sums = {r["cluster"]: r["total"] for r in clustered.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, total, sum(sums.values()), hashlib.sha256(",".join(map(str, at[c])).encode()).hexdigest()) for c, total in sums.items()]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clustered.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
