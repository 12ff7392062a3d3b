"""Vector codes, clusters and repeated lines against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from math import floor, isfinite

import numpy as np
import pytest
from odd_documents import docs, none, texts

from caseflow.llm import centroids, repeated_lines, vector_codes


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()


def embeddings(spark, root: str, per_unit: int) -> dict[int, tuple]:
    """Usable embeddings in whole steps, and their labels, by id."""
    found = {}
    for vec_id, vector, label in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label").collect():
        if vector is not None and all(x is not None and isfinite(x) for x in vector):
            found[vec_id] = ([floor(per_unit * x) for x in vector], label)
    return found


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def moved(points: np.ndarray, entries: np.ndarray, rounds: int) -> np.ndarray:
    """Entries after rounds of assignment and averaging."""
    entries = entries.copy()
    for _ in range(rounds):
        at, _ = nearest(points, entries)
        for e in np.unique(at):
            entries[e] = points[at == e].sum(axis=0) // (at == e).sum()
    return entries


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_codes_of_embeddings(spark, request, folder):
    root = request.getfixturevalue(folder)
    table = embeddings(spark, root, 4096)
    ids = sorted(table)
    points = np.array([table[i][0] for i in ids])
    codes, errors, books = [], np.zeros(len(ids), dtype=np.int64), []
    for part in np.split(points, 8, axis=1):
        books.append(moved(part, part[:16], 6))
        code, error = nearest(part, books[-1])
        codes.append(code)
        errors += error
    by_label = defaultdict(int)
    for i, error in zip(ids, errors):
        by_label[table[i][1]] += int(error)
    digest = sha256(",".join(str(x) for book in books for x in book.ravel()))
    want = {i: ("".join(f"{c[n]:02x}" for c in codes), errors[n], by_label[table[i][1]], digest) for n, i in enumerate(ids)}
    found = vector_codes.embedding_codes(spark, root)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clusters_of_embeddings(spark, request, folder):
    root = request.getfixturevalue(folder)
    table = {i: v for i, (v, _) in embeddings(spark, root, 64).items() if len(v) == 64}
    ids = sorted(table, key=lambda i: sha256(f"1:{i}"))
    points = np.array([table[i] for i in ids])
    at = moved(points, points[:16], 3)
    cluster, distance = nearest(points, at)
    want = {
        i: (c, d, distance[cluster == c].sum(), distance.sum(), sha256(",".join(map(str, at[c])))) for i, c, d in zip(ids, cluster, distance)
    }
    found = centroids.embedding_clusters(spark, root)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want


def test_odd_vectors(spark):
    """Ties, copies, missing parts, other lengths, repeated ids and clashing names."""
    rows = [(i, [i % 3, 0, 5, i % 2], i, "own") for i in range(40)] + [(7, [9, 9, 9, 9], 0, "own")]
    odd = [(100, None, 1, "own"), (101, [1, None, 2, 3], 1, "own"), (102, [1, 2], 1, "own"), (103, [], 1, "own"), (None, [2, 0, 5, 1], 1, "own")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, steps array<long>, error long, cells string")
    coded, books = vector_codes.compress_vectors(vectors, parts=2, entries=4, rounds=3)
    assert coded.columns == ["vec_id", "cells", "code", "error"] and books.shape == (2, 4, 2)
    found = coded.collect()
    assert len(found) == len(rows + odd) and {r["vec_id"] for r in found if r["code"] is None} == {100, 101, 102, 103}
    assert all(r["cells"] == "own" for r in found)
    clustered, at = centroids.cluster_vectors(vectors, vectors["vec_id"], centroids=3, rounds=2, dimensions=4)
    assert clustered.count() == len(rows) + 1 and at.shape == (3, 4)
    assert vector_codes.compress_vectors(vectors.limit(0))[0].count() == 0
    assert centroids.cluster_vectors(vectors.limit(0), vectors["vec_id"])[0].count() == 0


def test_bounds_never_lose_the_nearest():
    chance = np.random.default_rng(2)
    points, entries = chance.integers(-40, 40, (3_000, 6)), chance.integers(-40, 40, (20, 6))
    want, distance = nearest(points, entries)
    pivots = vector_codes.spread_pivots(entries, 4)
    to_pivots = vector_codes._lengths(points, pivots).astype(np.float32)
    found = vector_codes.nearest_entries(points, to_pivots, entries, pivots)
    assert (found[0] == want).all() and (found[1] == distance).all()
    bounds = np.sort(np.concatenate([np.full((6, 1), -40), chance.integers(-40, 40, (6, 15)), np.full((6, 1), 40)], axis=1), axis=1)
    packed = centroids.packed_cells(points, bounds)
    tables = centroids.distance_tables(bounds, entries)
    assert packed.shape == (3_000, 3) and (centroids.nearest_centroids(points, packed, tables, entries) == want).all()


def plain_lines(rows: list[tuple], min_chars: int = 20, min_documents: int = 3) -> list[tuple]:
    """Lines, dropped lines and kept text of each (doc_id, text)."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = [doc_id is not None and len(holders[key(x)]) >= min_documents and doc_id < max(holders[key(x)]) for x in lines]
        out.append((doc_id, len(lines), sum(gone), "\n".join(x for x, g in zip(lines, gone) if not g)))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repeated_lines_of_documents(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    found = repeated_lines.repeated_line_report(spark, root)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted((i, n, gone, sha256(kept)) for i, n, gone, kept in plain_lines(rows))


@pytest.mark.parametrize("broadcast,batches", [(repeated_lines.BROADCAST_LINES, 1), (0, 7)])
def test_repeated_lines_of_odd_documents(spark, docs, none, texts, monkeypatch, broadcast, batches):
    monkeypatch.setattr(repeated_lines, "BROADCAST_LINES", broadcast)
    chance = random.Random(4)
    common = ["A line that stands in many documents", "  a LINE that stands in many documents\r", "ÉTÉ à la plage, encore une fois", "été à la plage, encore une fois", "short", ""]
    rows = list(enumerate([*texts, *["\n".join(chance.choices(common, k=chance.randrange(1, 9))) for _ in range(80)]]))
    # A repeated row, another text under a known id, and rows without an id.
    rows += [rows[20], (21, "\n".join(common)), (None, "\n".join(common)), (None, None)]
    table = spark.createDataFrame([(i, t, "own", 1) for i, t in rows], "doc_id long, text string, hash string, n_lines int")
    found = repeated_lines.drop_repeated_lines(table, batches=batches)
    assert found.columns == ["doc_id", "text", "hash", "n_lines", "n_dropped", "kept_text"]
    got = [(r["doc_id"], r["n_lines"], r["n_dropped"], r["kept_text"]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(plain_lines(rows), key=repr)
    assert repeated_lines.drop_repeated_lines(none).count() == 0
