"""Byte-pair encoding and decoding of text columns with a public vocabulary.

The encoder takes the longest vocabulary token at each position, found by one
Aho-Corasick pass, and keeps it only if it is compatible with the token before
it: a pair is compatible when byte-pair merging, applied to their joined bytes,
leaves the border between them in place. A sequence whose neighbours are all
compatible is exactly what merging would give, so the encoder steps back to a
shorter token where a pair is not, and marks positions that lead nowhere. Every
position is ruled out at most once, which keeps long words linear.

Decoding copies each token's bytes out of one flat table by offset.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from typing import Any

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers.pre_tokenizers import ByteLevel

from caseflow.llm.common import joined_sha256, per_worker, read

VOCABULARY_FILE = "byte_bpe_50k.json"

# The split pattern of byte-level vocabularies (contractions, letters, digits,
# other signs, each with one leading space, and runs of white space), written for
# Python's classes: among its word characters, these fractions and powers are digits.
NUMBER = r"\d²³¹¼½¾"
WORDS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W_{NUMBER}]+| ?[{NUMBER}]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
)
# Where Unicode versions or classes may disagree about a character, the tokenizers
# library itself splits the text.
OTHER_CLASSES = re.compile("[^\x00-\x1b\x20-\u0557\u2010-\u2027\u2030-\u205e\u20a0-\u20bf]")

# Bounds of what each Python worker remembers, some 50 MB for either.
WORD_ENTRIES = 200_000
PAIR_ENTRIES = 400_000
ROWS_AT_ONCE = 200


class Remembered(dict):
    """Results by key, worked out when first asked for.

    At most ``most`` are held, and none for text keys over ``longest`` characters.
    Half of them are the latest; once these are full they replace the other half, so
    keys in steady use stay.
    """

    def __init__(self, work: Callable[[Any], Any], most: int, longest: int | None = None):
        self.work, self.most, self.longest = work, most, longest
        self.earlier: dict[Any, Any] = {}

    def __missing__(self, key: Any) -> Any:
        result = self.earlier.get(key)
        if result is None:
            result = self.work(key)
        if self.longest is None or len(key) <= self.longest:
            if len(self) >= self.most // 2:
                self.earlier = dict(self)
                self.clear()
            self[key] = result
        return result


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabulary files write for each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary: tokens are numbered by merge order inside.

    Numbers 0 to 255 are the single bytes; the token made by merge ``i`` is
    number ``256 + i``. Strings hold one character per byte (Latin-1).
    """

    def __init__(self, source: str):
        data = json.loads(source)
        letters = _byte_letters()
        vocab = data["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"]]
        byte_of = {b: letter for letter, b in letters.items()}
        written = [byte_of[b] for b in range(256)] + [a + b for a, b in merges]
        number = {token: i for i, token in enumerate(written)}
        self.text = ["".join(chr(letters[c]) for c in token) for token in written]
        self.size = len(written)
        self.left = list(range(256)) + [number[a] for a, _ in merges]
        self.right = list(range(256)) + [number[b] for _, b in merges]
        self.merged = {(number[a], number[b]): 256 + i for i, (a, b) in enumerate(merges)}
        self.public_id = [vocab[token] for token in written]
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        by_id = {i: self.text[n].encode("latin-1") for n, i in enumerate(self.public_id)}
        by_id |= {i: content.encode() for content, i in self.special.items()}
        pieces = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.length = [len(token) for token in self.text]
        self.longest = max(self.length)
        self.compatible_pairs = Remembered(lambda pair: self._border_holds(*divmod(pair, self.size), self.size), PAIR_ENTRIES)
        self.words = Remembered(lambda word: tuple(self.encode_word(word.encode().decode("latin-1"))), WORD_ENTRIES, longest=64)

    def _border_holds(self, a: int, b: int, limit: int) -> bool:
        """Undo merges from the latest: no merge across the border may come first."""
        while True:
            across = self.merged.get((a, b))
            if across is not None and across < limit:
                return False
            if max(a, b) < 256:
                return True
            if a > b:
                limit, a = a, self.right[a]
            else:
                # Equal pairs merge from the left, so a tie across the border wins.
                limit, b = b + 1, self.left[b]

    @cached_property
    def reachable(self) -> list[bool]:
        """Whether merging a token's own bytes gives that token."""
        good = [True] * self.size
        for t in range(256, self.size):
            a, b = self.left[t], self.right[t]
            good[t] = good[a] and good[b] and max(a, b) < t and self._border_holds(a, b, t)
        return good

    @cached_property
    def shorter(self) -> list[int]:
        """For each token, the longest other token its bytes begin with; -1 if none."""
        number = {self.text[t]: t for t in range(self.size) if self.reachable[t]}
        return [
            next((number[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in number), -1)
            for text in self.text
        ]

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for t in range(self.size):
            if self.reachable[t]:
                found.add_word(self.text[t], t)
        found.make_automaton()
        return found

    def encode_word(self, word: str) -> list[int]:
        """Public ids of one word, given as one character per byte."""
        n, count, size, shorter, pairs = len(word), self.size, self.length, self.shorter, self.compatible_pairs
        matches, reach = self.automaton.iter_long, self.longest
        dead: set[int] = set()
        out: list[int] = []
        at, before = 0, -1
        # Single bytes are tokens, so the first leftmost-longest match starts at once.
        token = next(matches(word[:reach]))[1]
        while True:
            end = at + size[token]
            if end not in dead and (before < 0 or pairs[before * count + token]):
                out.append(token)
                if end == n:
                    return [self.public_id[t] for t in out]
                at, before = end, token
                token = next(matches(word[at : at + reach]))[1]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                dead.add(at)
                token = out.pop()
                at -= size[token]
                before = out[-1] if out else -1

    def _plain(self, text: str) -> list[int]:
        if OTHER_CLASSES.search(text):
            split = per_worker("byte-level words", lambda: ByteLevel(add_prefix_space=False, use_regex=True))
            words = [text[a:b] for _, (a, b) in split.pre_tokenize_str(text)]
        else:
            words = WORDS.findall(text)
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def encode(self, text: str) -> list[int]:
        """Public ids of a text; a special token's name in it gives that token."""
        if not any(name in text for name in self.special):
            return self._plain(text)
        ids: list[int] = []
        names = sorted(self.special, key=len, reverse=True)
        for part in re.split(f"({'|'.join(map(re.escape, names))})", text):
            ids.extend([self.special[part]] if part in self.special else self._plain(part))
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become U+FFFD."""
        ids = np.asarray(ids, dtype=np.int64)
        if not len(ids):
            return ""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        written = np.cumsum(sizes) - sizes
        at = np.repeat(starts - written, sizes) + np.arange(int(sizes.sum()))
        return self.bytes[at].tobytes().decode("utf-8", "replace")


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A vocabulary file (a few MB, whatever the corpus) shipped to the executors.

    ``path`` defaults to the 50,000-merge byte-level file in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _built(source: Broadcast) -> Vocabulary:
    return per_worker(("vocabulary", hash(source.value)), lambda: Vocabulary(source.value))


def decoded(ids: Column, vocabulary: Broadcast) -> Column:
    """The text of an array of token ids; a null array gives an empty text."""

    @F.pandas_udf(StringType())
    def run(arrays: pd.Series) -> pd.Series:
        v = _built(vocabulary)
        return pd.Series([v.decode(a) for a in arrays], dtype=object)

    return run(F.coalesce(ids, F.array().cast("array<int>")))


def encode_documents(
    docs: DataFrame,
    vocabulary: Broadcast,
    text: str = "text",
    ids: str = "token_ids",
    back: str | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with the token ids of every whole text in column ``ids``.

    With ``back``, a column of that name holds the text that the ids decode to; both
    directions then share one Python worker and its vocabulary. Results leave the
    worker every few rows, so its memory does not follow the size of Arrow batches.
    A null text counts as an empty one. All rows and other columns stay, repeated
    rows included; earlier columns of these names are replaced. Without ``keep_text``
    the text itself does not travel back from the worker.
    """
    kept = docs.drop(*[c for c in (ids, back) if c])
    added = [StructField(ids, ArrayType(IntegerType()))] + ([StructField(back, StringType())] if back else [])
    at_text = kept.columns.index(text)
    returned = [i for i in range(len(kept.columns)) if keep_text or i != at_text]
    schema = StructType([kept.schema.fields[i] for i in returned] + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _built(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = [v.encode(t or "") for t in part.column(at_text).to_pylist()]
                new = [pa.array(found, pa.list_(pa.int32()))]
                if back:
                    new.append(pa.array([v.decode(f) for f in found], pa.string()))
                yield pa.RecordBatch.from_arrays([*map(part.column, returned), *new], schema.names)

    return kept.mapInArrow(run, schema)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and text."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs, load_vocabulary(spark), back="decoded", keep_text=False).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        joined_sha256(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
