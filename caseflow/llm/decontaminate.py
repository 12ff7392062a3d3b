"""Finding passages of test sets in documents.

A test item is cut into windows of consecutive words, and one Aho-Corasick
automaton of all windows reads each document once. Both sides are normalised
alike: A-Z lower-cased, everything but letters and digits a separator. Matches
are mapped back to word numbers and to character offsets of the original text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import per_worker, read

WINDOW_WORDS = 10
# Text of test items in one automaton (about 100 times that in memory); a larger test
# set is spread over several, which read the documents one after the other.
AUTOMATON_BYTES = 2_000_000
# Characters of documents that each of several automata reads before the next is built.
TEXT_AT_ONCE = 50_000_000

# ASCII capitals become small letters; other ASCII signs become spaces.
_NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

MATCHES = "struct<n_words:int,hit:array<int>,spans:array<struct<start:int,end:int>>,items:array<{id}>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


class PassageFinder:
    """All windows of the given (id, text) items in one automaton."""

    def __init__(self, items: list[tuple[Any, str | None]], window: int):
        owners: dict[bytes, tuple[int, set]] = {}
        for item, text in items:
            words = normal_words(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                part = words[i : i + window]
                owners.setdefault(b" ".join(part), (len(part), set()))[1].add(item)
        self.automaton = ahocorasick.Automaton()
        for key, owner in owners.items():
            self.automaton.add_word(f" {key.decode('latin-1')} ", owner)
        if owners:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, np.ndarray, set]:
        """How many words a text has, which of them are inside a window that occurs, and
        the items these are from."""
        words = normal_words(text)
        none = len(words), np.empty(0, dtype=np.int64), set()
        if not words or not len(self.automaton):
            return none
        matches = list(self.automaton.iter(f" {b' '.join(words).decode('latin-1')} "))
        if not matches:
            return none
        # Position of the space after each word; a match ends on one of them.
        after = np.cumsum([len(w) + 1 for w in words])
        change = np.zeros(len(words) + 1, dtype=np.int64)
        items: set = set()
        last = np.searchsorted(after, [end for end, _ in matches])
        for end, (_, (size, owners)) in zip(last.tolist(), matches):
            change[end - size + 1] += 1
            change[end + 1] -= 1
            items |= owners
        return len(words), np.flatnonzero(np.cumsum(change[:-1]) > 0), items


def _original_spans(text: str, hit: np.ndarray) -> list[dict]:
    """Character offsets of each run of consecutive hit words."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    inside = np.frombuffer(_NORMAL, dtype=np.uint8)[raw] != 32
    edges = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    breaks = np.flatnonzero(np.diff(hit) > 1)
    first, last = hit[np.concatenate([[0], breaks + 1])], hit[np.concatenate([breaks, [len(hit) - 1]])]
    return [
        {"start": int(characters[starts[a]]), "end": int(characters[ends[b]])} for a, b in zip(first, last)
    ]


def find_passages(
    docs: DataFrame,
    test_items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """``docs`` with what each text shares with the test items.

    Adds (or replaces) ``n_words``, ``hit_words`` (numbers of the words inside a
    window that occurs), ``hit_spans`` (where those stand in the original text) and
    ``hit_items`` (distinct ids of the items found). An item shorter than the window
    is one window; an item without words finds nothing. Items with a null id mark
    words but are not listed. A null or empty text has no words. Rows stay as they are.
    """
    spark = docs.sparkSession
    items = test_items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / automaton_bytes))
    part = F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int")
    shares: list[list[tuple]] = [[] for _ in range(parts)]
    for number, item, words in items.select(part, "id", "text").collect():
        shares[number].append((item, words))
    found = _matches(spark, shares, window, MATCHES.format(id=items.schema["id"].dataType.simpleString()))
    docs = docs.withColumn("_matches", found(F.col(text)))
    names = {"n_words": "n_words", "hit_words": "hit", "hit_spans": "spans", "hit_items": "items"}
    return docs.withColumns({name: F.col("_matches")[field] for name, field in names.items()}).drop("_matches")


def _matches(spark: SparkSession, shares: list[list[tuple[Any, str | None]]], window: int, kind: str):
    shipped = spark.sparkContext.broadcast(shares)

    def finders() -> Iterator[PassageFinder]:
        """One automaton at a time; a single one is kept for later batches."""
        if len(shipped.value) == 1:
            rows = shipped.value[0]
            yield per_worker(("passages", window, hash(tuple(rows))), lambda: PassageFinder(rows, window))
        else:
            yield from (PassageFinder(rows, window) for rows in shipped.value)

    def search(held: list[pd.Series]) -> pd.DataFrame:
        texts = [t for column in held for t in column]
        found: list[tuple[int, np.ndarray, set]] = []
        for finder in finders():
            these = [finder.find(t) for t in texts]
            found = [(n, np.union1d(a, b), x | y) for (n, a, x), (_, b, y) in zip(found, these)] if found else these
        rows = [
            (n, hit.tolist(), _original_spans(t, hit) if len(hit) else [], sorted(items - {None}))
            for t, (n, hit, items) in zip(texts, found)
        ]
        return pd.DataFrame(rows, columns=["n_words", "hit", "spans", "items"])

    @F.pandas_udf(kind)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for column in batches:
            held.append(column)
            size += sum(len(t) for t in column if t)
            if len(shipped.value) == 1 or size >= TEXT_AT_ONCE:
                yield search(held)
                held, size = [], 0
        if held:
            yield search(held)

    return run


def drop_contaminated(docs: DataFrame, test_items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that share no window with a test item, with their own columns."""
    found = find_passages(docs.select(F.struct("*").alias("doc"), F.col(text).alias("text")), test_items)
    return found.where(F.size("hit_words") == 0).select("doc.*")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words shared with test items, and which items."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = find_passages(docs, read(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("hit_items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
