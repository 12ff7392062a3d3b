"""Removing passages that stood in an earlier document.

A window of 20 words that occurs again shares with its first occurrence the
smallest hash among its eight-word parts. That anchor decides which shard a window
goes to, so equal windows meet and each shard can be indexed alone; consecutive
windows with one anchor travel as one stretch of words. Stretches whose anchor
occurs once in the corpus hold nothing repeated and never leave their document.

Each shard reads its stretches in document order. An exact copy of an earlier
stretch is repeated as a whole. The distinct ones form an FM-index, and a backward
search for every window in it finds where the window first occurs.

A line that many documents hold gives each of them its own stretch under one anchor.
Windows of such crowded anchors are compared by a hash of all their words instead:
the first document of each is found before anything is shuffled by it, so no index
holds more than about twice ``INDEX_WORDS``.

Words are compared by 32-bit hashes: two windows that differ only in words with
equal hashes (one in four billion for one changed word) count as equal.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import read, staged
from caseflow.llm.fm_index import FMIndex

WINDOW_WORDS = 20
PART_WORDS = 8
# Words of distinct stretches in one index, about; an anchor with more is crowded.
INDEX_WORDS = 1_000_000

STRETCH = "anchor long, doc_id long, start int, windows int, inner boolean"


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or "").encode("utf-8", "replace").split()


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), dtype=np.uint32, count=len(words))


def sequence_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` words in a row."""
    wide = codes.astype(np.uint64) + np.uint64(1)
    n = len(codes) - size + 1
    hashes = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + wide[i : i + n]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def stretches(codes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Each run of windows with one anchor: the anchor, the first window, the number of
    windows, and whether the run may repeat a window within itself.
    """
    part = min(PART_WORDS, window)
    if len(codes) < window:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, bool))
    n = len(codes) - part + 1
    parts = sequence_hashes(codes, part)
    count = len(codes) - window + 1
    anchors = parts[:count].copy()
    for i in range(1, window - part + 1):
        np.minimum(anchors, parts[i : i + count], out=anchors)
    first = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    windows = np.diff(np.append(first, count))
    # A window returns within its run only if a part does, one window's parts on at most.
    returns = np.zeros(n + 1, dtype=np.int64)
    for gap in range(1, min(window - part + 2, n)):
        returns[1 : n - gap + 1] |= parts[:-gap] == parts[gap:]
    returns = np.cumsum(returns)
    inner = returns[first + windows + window - part] > returns[first]
    return anchors[first].view(np.int64), first, windows, inner


def _anchored(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            if not len(docs):
                continue
            found = [stretches(word_codes(words_of(t)), window) for t in docs["text"]]
            sizes = [len(run[0]) for run in found]
            anchor, start, windows, inner = (np.concatenate(column) for column in zip(*found))
            yield pd.DataFrame(
                {"anchor": anchor, "doc_id": np.repeat(docs["doc_id"].to_numpy(), sizes), "start": start, "windows": windows, "inner": inner}
            )

    return run


def shared_anchors(runs: DataFrame, window: int) -> DataFrame:
    """Anchors that may hold a repeated window, with the words of all their stretches."""
    words = F.sum(F.col("windows") + (window - 1)).alias("words")
    found = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.max("inner").alias("inner"), words)
    return found.where("n > 1 or inner").select("anchor", "words")


def _crowded_windows(window: int, crowded: np.ndarray):
    """Every window of the crowded anchors, and whether its document held it before."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            found = []
            for doc_id, text in zip(docs["doc_id"], docs["text"]):
                codes = word_codes(words_of(text))
                anchor, first, windows, _ = stretches(codes, window)
                at = np.flatnonzero(np.repeat(np.isin(anchor, crowded), windows))
                if len(at):
                    keys = sequence_hashes(codes, window)[at].view(np.int64)
                    again = np.ones(len(at), dtype=bool)
                    again[np.unique(keys, return_index=True)[1]] = False
                    found.append(pd.DataFrame({"key": keys, "doc_id": doc_id, "start": at, "again": again}))
            if found:
                yield pd.concat(found)

    return run


def _crowded_ranges(known: DataFrame, window: int, crowded: list[int]) -> DataFrame:
    """Word ranges of the crowded anchors' windows that occurred earlier."""
    search = _crowded_windows(window, np.array(crowded, dtype=np.int64))
    found = staged(known.mapInPandas(search, "key long, doc_id long, start int, again boolean"), "repeats")
    firsts = found.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (
        found.join(firsts, "key")
        .where("again or doc_id > first")
        .select("doc_id", F.col("start").cast("long").alias("from_word"), (F.col("start") + window).cast("long").alias("to_word"))
    )


def _cut_out(window: int):
    """The words of each stretch listed for a document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            rows = []
            for doc_id, text, listed in zip(docs["doc_id"], docs["text"], docs["stretches"]):
                codes = word_codes(words_of(text)).tobytes()
                for s in listed:
                    a, n = s["start"], s["windows"]
                    rows.append((s["anchor"], doc_id, a, n, s["inner"], codes[4 * a : 4 * (a + n + window - 1)]))
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "windows", "inner", "codes"])

    return run


def _repeated_ranges(window: int):
    """Word ranges that occurred earlier; reads stretches by anchor, then document order."""

    def search(held: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
        # A zero after each stretch keeps windows from crossing into the next.
        codes = [np.frombuffer(c, dtype=np.uint32).astype(np.int64) + 1 for _, _, c in held]
        sizes = np.array([len(c) for c in codes])
        begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        text = np.concatenate([x for c in codes for x in (c, [0])]).astype(np.int64)
        counts = sizes - window + 1
        owner = np.repeat(np.arange(len(held)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        places = begins[owner] + offset
        again = np.flatnonzero(FMIndex(text, window).first_occurrence(places, window) < places)
        if len(again):
            run = np.flatnonzero((np.diff(again) > 1) | (np.diff(owner[again]) > 0))
            for a, b in zip(again[np.append(0, run + 1)], again[np.append(run, len(again) - 1)]):
                doc_id, start, _ = held[owner[a]]
                yield doc_id, start + int(offset[a]), start + int(offset[b]) + window

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[int, int, bytes]] = []
        words, now = 0, None
        seen: dict[bytes, tuple[int, int]] = {}
        returning = False
        table = lambda rows: pd.DataFrame(list(rows), columns=["doc_id", "from_word", "to_word"]).astype("int64")

        def finish() -> int:
            """Hold the last anchor's stretches for the index if they can repeat each other."""
            if len(seen) > 1 or returning:
                held.extend((doc_id, start, codes) for codes, (doc_id, start) in seen.items())
                return sum(len(c) // 4 + 1 for c in seen)
            return 0

        for rows in batches:
            copies = []
            for anchor, doc_id, start, windows, inner, codes in rows.itertuples(index=False):
                if anchor != now:
                    words += finish()
                    seen, now, returning = {}, anchor, False
                    if words >= INDEX_WORDS:
                        yield table(search(held))
                        held, words = [], 0
                first = seen.setdefault(codes, (doc_id, start))
                returning = returning or inner
                if first != (doc_id, start):
                    copies.append((doc_id, start, start + windows + window - 1))
            yield table(copies)
        finish()
        if held:
            yield table(search(held))

    return run


def drop_repeats(docs: DataFrame, window: int = WINDOW_WORDS, index_words: int = INDEX_WORDS) -> DataFrame:
    """One row per document of ``docs`` (doc_id long, text): ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    Removes every word covered by a ``window`` of words that also starts earlier: in a
    document with a smaller id, or before it in the same one. ``kept_text`` joins the
    other words by single spaces. A null or empty text has no words. Ids are unique;
    a document with a null id keeps all its words and is not compared. Anchors with more
    than ``index_words`` words are searched without an index.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    runs = known.mapInPandas(_anchored(window), STRETCH)
    shared = staged(shared_anchors(runs, window), "repeats")
    # Few: each stands for more than ``index_words`` words of the texts.
    crowded = [r[0] for r in shared.where(F.col("words") > index_words).select("anchor").collect()]
    repeated = shared.where(F.col("words") <= index_words).select("anchor")
    listed = runs.join(repeated, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "windows", "inner")).alias("stretches")
    )
    cut = known.join(listed, "doc_id").mapInPandas(_cut_out(window), f"{STRETCH}, codes binary")
    ranges = (
        cut.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInPandas(_repeated_ranges(window), "doc_id long, from_word long, to_word long")
    )
    if crowded:
        ranges = ranges.unionByName(_crowded_ranges(known, window, crowded))
    ranges = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("from_word", "to_word")).alias("ranges"))

    @F.pandas_udf("struct<n_words:long,n_removed:long,kept_text:string>")
    def kept(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, gone in zip(texts, removed):
            words = words_of(whole)
            keep = np.ones(len(words), dtype=bool)
            for r in gone if gone is not None else ():
                keep[r["from_word"] : r["to_word"]] = False
            left = b" ".join([words[i] for i in np.flatnonzero(keep)]) if not keep.all() else b" ".join(words)
            rows.append((len(words), len(words) - int(keep.sum()), left.decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    # Both joins read the same rows by the same key, so texts are shuffled once.
    ranged = known.join(ranges, "doc_id", "left")
    unknown = docs.where("doc_id is null").withColumn("ranges", F.lit(None).cast(ranged.schema["ranges"].dataType))
    return ranged.unionByName(unknown).withColumn("kept", kept("text", "ranges")).select("doc_id", "kept.*")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as repeated, and a digest of what is left."""
    kept = drop_repeats(read(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
