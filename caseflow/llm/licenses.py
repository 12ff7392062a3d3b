"""Licence texts inside documents, whole or in pieces.

All templates and phrases go into one generalised suffix automaton over words.
Reading a document through it gives, at every word, the longest stretch ending
there that any template holds. Long stretches are chained in template order,
across small gaps such as changed names, into the span a template covers.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import per_worker, read
from caseflow.llm.decontaminate import normal_words
from caseflow.llm.license_texts import PHRASES, TEMPLATES

# Words a stretch needs to count, words a chain may skip, share of a template to cover.
LEAST_WORDS = 6
MOST_GAP = 30
LEAST_COVERED = 0.5

FOUND = """struct<n_words:int,phrases:array<struct<start:int,label:string>>,
    spans:array<struct<start:int,end:int,label:string,covered:double>>>"""


class LicenceAutomaton:
    """States hold all word sequences with the same ends; state 0 is the empty one."""

    def __init__(self, templates=TEMPLATES, phrases=PHRASES):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, int]] = [{}]  # template number -> word number after its first end
        self.labels = [label for label, _ in templates]
        self.sizes = []
        for number, (_, text) in enumerate(templates):
            words, last = normal_words(text), 0
            self.sizes.append(len(words))
            for at, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.places[last].setdefault(number, at)
        marks: dict[int, tuple[int, str]] = {}
        for label, phrase in phrases:
            words, last = normal_words(phrase), 0
            for word in words:
                last = self._extend(last, word)
            marks[last] = (len(words), label)
        self.phrases: list[tuple[tuple[int, str], ...]] = [()] * len(self.next)
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):
            for number, at in self.places[state].items():
                known = self.places[self.link[state]]
                known[number] = min(at, known.get(number, at))
        for state in by_length:
            own = (marks[state],) if state in marks else ()
            self.phrases[state] = self.phrases[self.link[state]] + own

    def _state(self, length: int, follows: dict[bytes, int], link: int) -> int:
        self.next.append(follows)
        self.length.append(length)
        self.link.append(link)
        self.places.append({})
        return len(self.next) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state of exactly ``before`` and ``word``, taken out of a longer one if needed."""
        longer = self.next[before][word]
        if self.length[longer] == self.length[before] + 1:
            return longer
        own = self._state(self.length[before] + 1, dict(self.next[longer]), self.link[longer])
        self.link[longer] = own
        while before >= 0 and self.next[before].get(word) == longer:
            self.next[before][word] = own
            before = self.link[before]
        return own

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def find(self, text: str | None) -> dict:
        """Phrase places and covered template spans, in word numbers from 0."""
        words = normal_words(text)
        follows, link, length, phrases = self.next, self.link, self.length, self.phrases
        places: list[dict] = []
        stretches: list[tuple[int, int, int]] = []  # end, length, state
        state = size = 0
        for i, word in enumerate(words):
            if word in follows[state]:
                state, size = follows[state][word], size + 1
            elif state:
                if size >= LEAST_WORDS:
                    stretches.append((i, size, state))
                while state and word not in follows[state]:
                    state = link[state]
                    size = length[state]
                if word in follows[state]:
                    state, size = follows[state][word], size + 1
            if phrases[state]:
                places += [{"start": i - n + 1, "label": label} for n, label in phrases[state] if size >= n]
        if size >= LEAST_WORDS:
            stretches.append((len(words), size, state))
        return {"n_words": len(words), "phrases": places, "spans": self._chained(stretches)}

    def _chained(self, stretches: list[tuple[int, int, int]]) -> list[dict]:
        spans = []
        open_chains: dict[int, list[int]] = {}  # template -> text start and end, template end, words covered

        def close(number: int) -> None:
            start, end, _, covered = open_chains.pop(number)
            if covered >= LEAST_COVERED * self.sizes[number]:
                share = min(1.0, covered / self.sizes[number])
                spans.append({"start": start, "end": end, "label": self.labels[number], "covered": share})

        for end, size, state in stretches:
            for number, template_end in self.places[state].items():
                chain = open_chains.get(number)
                if chain and (end - size > chain[1] + MOST_GAP or template_end <= chain[2]):
                    close(number)
                    chain = None
                if chain:
                    # Words two stretches share count once, on either side.
                    new = min(size, end - chain[1], template_end - chain[2])
                    chain[1:] = [end, template_end, chain[3] + new]
                else:
                    open_chains[number] = [end - size, end, template_end, size]
        for number in list(open_chains):
            close(number)
        return sorted(spans, key=lambda s: (s["start"], s["end"], s["label"]))


def licences_found(text: Column, templates: Iterable[tuple[str, str]] = TEMPLATES) -> Column:
    """Word count, phrase places and template spans of a text column.

    ``templates`` are (label, text) pairs, such as the collected rows of a table.
    A null or empty text has no words and nothing found.
    """

    templates = tuple((label, words) for label, words in templates)

    @F.pandas_udf(FOUND)
    def run(texts: pd.Series) -> pd.DataFrame:
        automaton = per_worker(("licences", templates), lambda: LicenceAutomaton(templates))
        return pd.DataFrame([automaton.find(t) for t in texts], columns=["n_words", "phrases", "spans"])

    return run(text)


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Licences of every document: named ones, and those whose text it holds."""
    docs = read(spark, root, "documents").select("doc_id", licences_found(F.col("text")).alias("found"))
    named, spans = F.col("found.phrases"), F.col("found.spans")
    label_list = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    covered = F.coalesce(F.array_max(spans["covered"]), F.lit(0.0))
    return docs.select(
        "doc_id",
        F.col("found.n_words").cast("long").alias("n_words"),
        F.size(named).cast("long").alias("n_base"),
        F.array_min(named["start"]).cast("long").alias("first_word"),
        F.array_max(named["start"]).cast("long").alias("last_word"),
        label_list(named["label"]).alias("base_labels"),
        label_list(F.concat(named["label"], spans["label"])).alias("labels"),
        # A named licence is certain; else the share of a template that is there.
        F.when(F.size(named) > 0, 1.0).otherwise(covered).alias("score"),
    )
