"""Short codes for vectors: each part of a vector becomes the number of its nearest entry.

Vectors are cut into equal parts and every part position has its own codebook, fitted
by alternating assignment and averaging. A few fixed pivots spare most comparisons:
each part's distances to them are computed once and stored with it. In every round the
pivots' distances to the new entries follow from the codebook alone, and the difference
of two such distances is a lower bound of the distance between part and entry. Entries
are tried in the order of their bounds, until no bound is below the best distance found.

Distances, sums and averages are integers, so results don't depend on how the rows are
spread. Squared distances must fit into 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StructField, StructType

from caseflow.llm.common import read, staged
from caseflow.llm.top_k import usable

PARTS = 8
ENTRIES = 16
ROUNDS = 6
PIVOTS = 4
# Stored pivot distances have 24 bits; a bound this much below the best is still tried.
SLACK = 1e-5
ROWS_AT_ONCE = 8_192
# Labels whose sums are sent to every task; more of them are joined by a shuffle.
BROADCAST_LABELS = 100_000


def whole_steps(vector: Column, per_unit: int) -> Column:
    """Each component times ``per_unit``, rounded down, as 64-bit integers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * per_unit).cast("long"))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def spread_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the points, each as far as possible from those before it."""
    chosen = [0]
    while len(chosen) < min(count, len(points)):
        gaps = ((points[:, None] - points[chosen][None]) ** 2).sum(axis=2).min(axis=1)
        chosen.append(int(gaps.argmax()))
    return points[chosen]


def _lengths(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances of all points to all others."""
    return np.sqrt(((points[:, None] - others[None]) ** 2).sum(axis=2).astype(float))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance; ties go to the lower number."""
    least = np.zeros((len(points), len(entries)))
    for of_points, of_entries in zip(to_pivots.T, _lengths(pivots, entries)):
        np.maximum(least, np.abs(of_points[:, None] - of_entries[None]) - SLACK * (of_points[:, None] + 1), out=least)
    order = np.argsort(least, axis=1, kind="stable")
    best = np.full(len(points), np.iinfo(np.int64).max)
    nearest = np.zeros(len(points), dtype=np.int64)
    for entry in order.T:
        going = np.flatnonzero(least[np.arange(len(points)), entry] ** 2 <= best)
        if not len(going):
            break
        tried = entry[going]
        distance = ((points[going] - entries[tried]) ** 2).sum(axis=1)
        better = (distance < best[going]) | ((distance == best[going]) & (tried < nearest[going]))
        best[going[better]], nearest[going[better]] = distance[better], tried[better]
    return nearest, best


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their parts (row, part, component) and these parts' pivot distances."""
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            rows = batch.num_rows
            yield batch, matrix(batch.column("steps")).reshape(rows, parts, -1), matrix(batch.column("to_pivots")).reshape(rows, parts, -1)


def _with_pivot_distances(pivots: np.ndarray, schema: StructType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch.column("steps")).reshape(batch.num_rows, len(pivots), -1)
                found = np.concatenate([_lengths(points[:, p], pivots[p]) for p in range(len(pivots))], axis=1)
                column = pa.array(list(found.astype(np.float32)), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], schema.names)

    return run


def _sums(codebooks: np.ndarray, pivots: np.ndarray):
    """One task's count and component sums of the parts nearest to each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(codebooks.shape[:2], dtype=np.int64), np.zeros_like(codebooks)
        for _, points, to_pivots in _blocks(batches, len(codebooks)):
            for p, entries in enumerate(codebooks):
                nearest, _ = nearest_entries(points[:, p], to_pivots[:, p], entries, pivots[p])
                for e in np.unique(nearest):
                    own = points[nearest == e, p]
                    count[p, e] += len(own)
                    total[p, e] += own.sum(axis=0)
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry]]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"]
        )

    return run


def _coded(codebooks: np.ndarray, pivots: np.ndarray, returned: list[str], schema: StructType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points, to_pivots in _blocks(batches, len(codebooks)):
            found = [nearest_entries(points[:, p], to_pivots[:, p], codebooks[p], pivots[p]) for p in range(len(codebooks))]
            code = np.stack([nearest for nearest, _ in found], axis=1).astype(np.int32)
            error = sum(distance for _, distance in found)
            new = [pa.array(list(code), pa.list_(pa.int32())), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, returned), *new], schema.names)

    return run


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, pivots: int = PIVOTS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) they refer to.

    ``vectors`` has ``vec_id`` and ``steps``, arrays of integers. In the result, ``code``
    (array of entry numbers) and ``error`` (squared distance to the coded vector) take
    the place of ``steps``; earlier columns of these names are replaced, others stay.
    Codebooks start as the parts of the vectors with the smallest ids and go through
    ``rounds`` of assignment and averaging (rounded down); an unused entry stays.

    The codebooks hold vectors of the most frequent length that ``parts`` divides. Rows
    of another length, or with a missing vector or component, have a null code and error.
    Rows with equal ids each count. Without usable rows the codebooks are empty.
    """
    vectors = vectors.drop("code", "error", "to_pivots")
    size = F.when(~F.exists("steps", lambda x: x.isNull()), F.size("steps"))
    lengths = vectors.groupBy(size.alias("n")).count().where(f"n > 0 and n % {parts} = 0")
    most = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    fits = F.coalesce(size == F.lit(most["n"] if most else None), F.lit(False))

    returned = [c for c in vectors.columns if c != "steps"]
    added = [StructField("code", ArrayType(IntegerType())), StructField("error", LongType())]
    schema = StructType([vectors.schema[c] for c in returned] + added)
    others = vectors.where(~fits).select(*returned, *[F.lit(None).cast(f.dataType).alias(f.name) for f in added])
    if most is None:
        return others, np.empty((parts, 0, 0), dtype=np.int64)

    known = vectors.where(fits)
    first = known.orderBy("vec_id", "steps").select("steps").limit(entries).collect()
    codebooks = np.array([r[0] for r in first], dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    fixed = np.stack([spread_pivots(points, pivots) for points in codebooks])
    indexed = StructType([*known.schema.fields, StructField("to_pivots", ArrayType(FloatType()))])
    index = staged(known.mapInArrow(_with_pivot_distances(fixed, indexed), indexed), "vector_codes")

    totals = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(codebooks.shape[2])])
    for _ in range(rounds):
        found = index.select("steps", "to_pivots").mapInArrow(_sums(codebooks, fixed), "part long, entry long, n long, total array<long>")
        # One row for each entry of each codebook.
        for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), totals.alias("total")).collect():
            codebooks[row["part"], row["entry"]] = np.array(row["total"]) // row["n"]
    return index.mapInArrow(_coded(codebooks, fixed, returned, schema), schema).unionByName(others), codebooks


def with_group_sum(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of the same ``group``; nulls are one group."""
    sums = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name))
    if sums.limit(BROADCAST_LABELS + 1).count() <= BROADCAST_LABELS:
        sums = F.broadcast(sums)
    return rows.join(sums, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code in steps of 1/4096, its error and that of its label, and a digest of the codebooks."""
    table = read(spark, root, "embeddings").where(usable(F.col("embedding")))
    coded, codebooks = compress_vectors(table.select("vec_id", "label", whole_steps(F.col("embedding"), 4096).alias("steps")))
    coded = with_group_sum(staged(coded, "vector_codes"), "label", "error", "label_error")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")
    return coded.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
