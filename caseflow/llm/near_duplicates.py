"""Near-duplicate documents by the distance of their similarity hashes.

A document's 64-bit fingerprint takes the majority of each bit over the hashes of
its word shingles, so texts with few differences differ in few bits. To link all
fingerprints within ``max_bits``, each is embedded as the bit counts of its 32
two-bit segments. The Manhattan distance of two such vectors never exceeds the
number of differing bits, so a join that finds all vectors within ``max_bits``
loses no link. The join's grid has six groups of segments: vectors within a
distance of three differ in three groups at most and agree in the other three,
which makes them meet in one of twenty cells. Meetings are verified on the
fingerprints themselves.

Equal fingerprints are one row from the start, and a cell reports a spanning
forest of its links, not all pairs. Groups are the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import read, staged
from caseflow.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
HASHES_AT_ONCE = 1_000_000
#: Segments of two bits in each group of the grid.
GROUP_SEGMENTS = (5, 5, 5, 5, 6, 6)


def similarity_hash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint, unsigned; 0 for a text without words.

    Words are separated by ASCII white space, A-Z lower-cased. Repeated shingles
    count each time; a text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        pairs = zip(starts[at : at + HASHES_AT_ONCE].tolist(), ends[at : at + HASHES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in pairs], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The similarity hash of a text column, its 64 bits as a signed long."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([similarity_hash(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return run(text)


def _cells(fingerprint: Column) -> Column:
    """The twenty grid cells of a fingerprint: (which three groups, their bit counts)."""
    low = F.lit(0x5555555555555555)
    next_bit = F.shiftrightunsigned(fingerprint, 1)
    # Each two-bit segment replaced by how many of its bits are set.
    both, one = fingerprint.bitwiseAND(next_bit).bitwiseAND(low), fingerprint.bitwiseXOR(next_bit).bitwiseAND(low)
    counts = F.shiftleft(both, 1).bitwiseOR(one)
    masks, at = [], 0
    for segments in GROUP_SEGMENTS:
        masks.append(((1 << 2 * segments) - 1) << at)
        at += 2 * segments
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return F.array(
        *[
            F.struct(F.lit(i).cast("byte").alias("groups"), counts.bitwiseAND(F.lit(signed(a | b | c))).alias("counts"))
            for i, (a, b, c) in enumerate(combinations(masks, 3))
        ]
    )


def _forest(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what links within ``max_bits`` connect, one fewer than its members."""
    links, waiting = [], np.arange(1, len(ids))
    reached = [0]
    while len(waiting):
        if not reached:
            reached, waiting = [int(waiting[0])], waiting[1:]
            continue
        at = reached.pop()
        near = np.bitwise_count(prints[waiting] ^ prints[at]) <= max_bits
        if near.any():
            new = waiting[near].tolist()
            links += [(int(ids[at]), int(ids[x])) for x in new]
            reached += new
            waiting = waiting[~near]
    return links


def _links_in_cells(max_bits: int):
    """Reads rows sorted by cell; a cell may go on in the next batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            key = rows[["groups", "counts"]].to_numpy()
            prints, ids = rows["fingerprint"].to_numpy().view(np.uint64), rows["first_id"].to_numpy()
            edge = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            starts, ends = np.concatenate([[0], edge]), np.concatenate([edge, [len(rows)]])
            several = ends - starts > 1
            found = [x for a, b in zip(starts[several], ends[several]) for x in _forest(prints[a:b], ids[a:b], max_bits)]
            return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

        for rows in batches:
            if not len(rows):
                continue
            last = rows[["groups", "counts"]].iloc[-1]
            tail = ((rows["groups"] == last["groups"]) & (rows["counts"] == last["counts"])).to_numpy()
            if rest and tail.all() and (rest[-1][["groups", "counts"]].iloc[-1] == last).all():
                rest.append(rows)
                continue
            yield links(pd.concat([*rest, rows[~tail]]))
            rest = [rows[tail]]
        if rest:
            yield links(pd.concat(rest))

    return run


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (signed long), ``component_id``.

    Two documents are in one component if a chain of fingerprints, each within
    ``max_bits`` (3 at most) of the next, joins them; the component's id is its
    smallest ``doc_id``. A null or empty text has fingerprint 0 and links like any
    other. Rows without an id join no documents; their component is that of equal
    fingerprints, null if there are none.
    """
    if max_bits > 3:
        raise ValueError("the grid finds links of at most 3 differing bits")
    job = "near_duplicates"
    prints = staged(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle).alias("fingerprint")), job)
    firsts = staged(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), job
    )
    cells = firsts.select("fingerprint", "first_id", F.explode(_cells(F.col("fingerprint"))).alias("cell"))
    cells = cells.select("cell.*", "fingerprint", "first_id")
    links = (
        cells.repartition("groups", "counts")
        .sortWithinPartitions("groups", "counts")
        .mapInPandas(_links_in_cells(max_bits), "a long, b long")
    )
    roots = connected_components(links, "a", "b", job)
    members = firsts.join(roots, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "first_id").alias("component_id")
    )
    return prints.join(members, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents whose component has a smaller id.

    Rows with the same id are one document and stay together, as do rows without one.
    """
    groups = near_duplicate_groups(docs, doc_id, text)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(copies, doc_id, "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document."""
    groups = near_duplicate_groups(read(spark, root, "documents").select("doc_id", "text"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
