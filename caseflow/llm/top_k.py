"""Exact nearest vectors by inner product, with a pivot-distance index.

A last component makes all vectors equally long, which turns the highest inner
product into the smallest distance. Every vector is keyed by its nearest pivot and
its distance to it. A query reads a pivot's vectors in rings of equal distance,
beginning where its own distance falls and going outwards, and stops where the
triangle inequality leaves no ring that could hold a better vector. It searches its
own pivot first, so that the others start from a bound that rules much out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caseflow.llm.common import read, staged

PIVOTS = 16
RING_ROWS = 512
# Vectors and queries that meet in one task, at most (about).
CELL_VECTORS = 20_000
CELL_QUERIES = 2_000
# Distances are floating point; a ring this close to the bound is still read.
SLACK = 1e-6


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _search(k: int, longest: float):
    """Top ``k`` of one cell's vectors for each of its queries."""

    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            vectors = vectors.sort_values(["radius", "vec_id"])
            x, ids = np.stack(vectors["vector"]).astype(float), vectors["vec_id"].to_numpy()
            radius = vectors["radius"].to_numpy()
            q, own = np.stack(queries["vector"]).astype(float), queries["vec_id"].to_numpy()
            at, bound = queries["radius"].to_numpy(), queries["bound"].to_numpy(dtype=float)
            starts = np.arange(0, len(x), RING_ROWS)
            low, high = radius[starts], radius[np.minimum(starts + RING_ROWS, len(x)) - 1]
            # Distance to a ring, and from it the highest product any of its vectors can have.
            gap = np.maximum(0, np.maximum(low[None] - at[:, None], at[:, None] - high[None]))
            most = ((q**2).sum(axis=1)[:, None] + longest - gap**2) / 2 * (1 + SLACK) + SLACK
            order = np.argsort(gap, axis=1, kind="stable")
            best = [(np.empty(0), np.empty(0, dtype=np.int64))] * len(q)
            for step in range(len(starts)):
                ring = order[:, step]
                going = most[np.arange(len(q)), ring] >= bound
                if not going.any():
                    break
                for r in np.unique(ring[going]):
                    asking = np.flatnonzero(going & (ring == r))
                    rows = slice(starts[r], starts[r] + RING_ROWS)
                    products = q[asking] @ x[rows].T
                    for i, scores in zip(asking, products):
                        good = np.flatnonzero((scores >= bound[i]) & (ids[rows] != own[i]))
                        if len(good):
                            scores = np.concatenate([best[i][0], scores[good]])
                            found = np.concatenate([best[i][1], ids[rows][good]])
                            first = np.lexsort((found, -scores))[:k]
                            best[i] = scores[first], found[first]
                            if len(first) == k:
                                bound[i] = max(bound[i], scores[first[-1]])
            for i, (scores, found) in enumerate(best):
                out["query_id"] += [own[i]] * len(found)
                out["vec_id"] += found.tolist()
                out["score"] += scores.tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own.

    Both tables have ``vec_id`` and ``vector`` (numbers). Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller id, and a query has fewer rows if
    there are fewer vectors. Rows with a null id or with unusable vectors take no part.
    A query is compared with the vectors of its own dimension. Repeated rows each count.
    """
    clean = lambda df: df.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(
        usable(F.col("vector")) & F.col("vec_id").isNotNull()
    )
    vectors, queries = clean(vectors), clean(queries)
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for size in sorted(r[0] for r in queries.select(F.size("vector")).distinct().collect()):
        alike = F.size("vector") == size
        found = found.unionByName(_top_k_alike(vectors.where(alike), queries.where(alike), k, pivots))
    return found


def _top_k_alike(vectors: DataFrame, queries: DataFrame, k: int, pivots: int) -> DataFrame:
    """``top_k`` of usable vectors and queries of one dimension."""
    spark = vectors.sparkSession
    chosen = [r[0] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()]
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    longest = vectors.agg(F.max(squares)).first()[0]
    points = np.array(chosen)
    lifted = np.column_stack([points, np.sqrt(np.maximum(0, longest - (points**2).sum(axis=1)))])

    def distances(column: pd.Series, is_query: bool) -> np.ndarray:
        x = np.stack(column).astype(float)
        last = np.zeros(len(x)) if is_query else np.sqrt(np.maximum(0, longest - (x**2).sum(axis=1)))
        x = np.column_stack([x, last])
        square = (x**2).sum(axis=1)[:, None] + (lifted**2).sum(axis=1)[None] - 2 * x @ lifted.T
        return np.sqrt(np.maximum(0, square))

    @F.pandas_udf("struct<pivot:int,radius:double>")
    def nearest(column: pd.Series) -> pd.DataFrame:
        d = distances(column, False)
        return pd.DataFrame({"pivot": d.argmin(axis=1), "radius": d.min(axis=1)})

    @F.pandas_udf("array<double>")
    def to_pivots(column: pd.Series) -> pd.Series:
        return pd.Series(list(distances(column, True)))

    index = staged(vectors.withColumn("key", nearest("vector")).select("vec_id", "vector", "key.*"), "top_k")
    # A pivot's vectors are dealt over as many cells as their number asks for.
    counts = {r[0]: r[1] for r in index.groupBy("pivot").count().collect()}
    cells = F.array(*[F.lit(math.ceil(counts.get(p, 0) / CELL_VECTORS)) for p in range(len(points))])
    blocks = max(1, math.ceil(queries.count() / CELL_QUERIES))
    index = index.withColumns(
        {"cell": F.pmod(F.xxhash64("vec_id"), F.get(cells, F.col("pivot"))), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}
    )
    asked = queries.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "radii": to_pivots("vector")})
    asked = staged(asked.withColumn("home", (F.array_position("radii", F.array_min("radii")) - 1).cast("int")), "top_k")

    def search(queries: DataFrame) -> DataFrame:
        """``queries`` have pivot and bound; each goes to every cell of its pivot."""
        queries = queries.where(F.get(cells, F.col("pivot")) > 0).select(
            "vec_id", "vector", "block", "pivot", F.get("radii", F.col("pivot")).alias("radius"), "bound",
            F.explode(F.sequence(F.lit(0), F.get(cells, F.col("pivot")) - 1).cast("array<long>")).alias("cell"),
        )
        keys = ["pivot", "cell", "block"]
        found = index.groupBy(*keys).cogroup(queries.groupBy(*keys))
        return found.applyInPandas(_search(k, float(longest)), "query_id long, vec_id long, score double")

    first = search(asked.withColumns({"pivot": F.col("home"), "bound": F.lit(float("-inf"))}))
    first = staged(_best(first, k), "top_k")
    bounds = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    others = asked.join(bounds, "vec_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
    others = others.withColumn("pivot", F.explode(F.sequence(F.lit(0), F.lit(len(points) - 1)))).where("pivot != home")
    found = first.drop("rank").unionByName(search(others))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest others of every 50th embedding, by inner product in steps of 1/256."""
    table = read(spark, root, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.where(usable(F.col("embedding"))).select("vec_id", steps.alias("vector"))
    found = top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.withColumn("score", F.col("score").cast("long"))
