"""Removing lines that many documents hold, wherever they stand, but for the latest document.

Headers, menus and notices repeat as single lines. Such a line stays in the document with
the largest id that holds it and goes from all others.

Lines are counted in an index of sorted runs that grows by batches of documents. A run has
one row per line: a 128-bit hash, in how many documents it stands, and the largest of their
ids. A new batch is merged against the runs and adds a run of its own with the lines they
haven't settled; a line is settled once a run has it in enough documents, one of them later
than any of the batch. Runs form levels: when a level has several, they are compacted into
one run of the next level, so each line is rewritten only a few times however many batches
there are, and few runs are ever read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import read, staged
from caseflow.sources.storage import new_run_folder

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
RUNS_PER_LEVEL = 2
# Repeated lines that are sent to every task (some 50 bytes each).
BROADCAST_LINES = 500_000
# Above that, each repeated line is dealt to so many tasks, for it may stand in most documents.
SHARES = 16

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINE = ["hash", "check"]


def lines_of(text: str) -> Column:
    """The lines of a text column; a missing or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """The line without white space at its ends and without upper-case A to Z."""
    ascii_only = F.octet_length(line) == F.length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def line_table(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row for each line of at least ``min_chars`` characters: its document's id and
    text hash, its place, and its own hash.
    """
    known = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(lines_of("text")).alias("at", "line"))
    trimmed = known.select("doc_id", "version", "at", F.btrim("line", F.lit(WHITE)).alias("line")).where(F.length("line") >= min_chars)
    keys = trimmed.withColumn("line", _key(F.col("line")))
    return keys.select("doc_id", "version", "at", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("check"))


class LineRuns:
    """Sorted runs of lines in levels, written below the shared folder."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS, per_level: int = RUNS_PER_LEVEL):
        self.spark, self.min_documents, self.per_level = spark, min_documents, per_level
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        every = reduce(DataFrame.unionByName, runs)
        return every.groupBy(*LINE).agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))

    def add(self, lines: DataFrame) -> None:
        """Merge a batch's lines (doc_id, hash, check) into the runs.

        Batches share no document. They may come in any order; with the largest ids
        first, the most lines are settled early.
        """
        new = lines.groupBy(*LINE).agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last"))
        for run in [run for level in self.levels for run in level]:
            settled = run.where(F.col("documents") >= self.min_documents).toDF("_hash", "_check", "_documents", "_last")
            same = (F.col("hash") == F.col("_hash")) & (F.col("check") == F.col("_check"))
            new = new.join(settled.hint("merge"), same & (F.col("_last") > F.col("last")), "left_anti")
        self._put(new, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(staged(run.sortWithinPartitions(*LINE), "line_runs"))
        if len(self.levels[level]) >= self.per_level:
            compacted, self.levels[level] = self._merged(self.levels[level]), []
            self._put(compacted, level + 1)

    def repeated(self) -> DataFrame:
        """Lines of at least ``min_documents`` documents and the largest id that holds each."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("documents") >= self.min_documents).select(*LINE, "last")


def _dropped(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """The lines that stand in a later document too."""
    if repeated.limit(BROADCAST_LINES + 1).count() <= BROADCAST_LINES:
        found = lines.join(F.broadcast(repeated), LINE)
    else:
        share = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int")
        dealt = repeated.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
        found = lines.withColumn("share", share).join(dealt, [*LINE, "share"])
    return found.where("doc_id < last")


def _without(lines: str, gone: str) -> Column:
    """The array ``lines`` without the places in the sorted array ``gone``: the slices between them."""
    edges = F.concat(F.array(F.lit(-1)), F.col(gone), F.array(F.size(lines)))
    between = F.transform(
        F.arrays_zip(F.slice(edges, 1, F.size(gone) + 1).alias("a"), F.slice(edges, 2, F.size(gone) + 1).alias("b")),
        lambda x: F.slice(F.col(lines), x["a"] + 2, x["b"] - x["a"] - 1),
    )
    return F.flatten(between)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES
) -> DataFrame:
    """``docs`` (doc_id, text) with ``n_lines``, ``n_dropped`` and ``kept_text``.

    Lines are compared without white space at their ends and in lower case (A to Z). Those
    of at least ``min_chars`` characters that stand in ``min_documents`` documents or more
    go from all but the one with the largest id, which keeps all its copies. Other lines
    stay as they are. A missing or empty text is one empty line.

    Rows with equal ids are one document. A row without an id keeps all lines and isn't
    counted. All rows and other columns stay; earlier columns of the new names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped", "kept_text")
    shares = [i / batches for i in range(1, batches)]
    edges = docs.agg(F.percentile_approx("doc_id", shares, 1_000)).first()[0] or []
    batch = sum((F.when(F.col("doc_id") > e, 1).otherwise(0) for e in edges), F.lit(0))
    path = new_run_folder(spark, "lines")
    line_table(docs, min_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("doc_id long, version long, at int, hash long, check long, batch int").parquet(path)

    runs = LineRuns(spark, min_documents)
    for number in range(len(edges), -1, -1):
        runs.add(lines.where(F.col("batch") == number))
    gone = _dropped(lines, staged(runs.repeated(), "line_runs")).groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("at")).alias("_gone"))
    gone = staged(gone, "line_runs").select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), "_gone")

    same = (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_version"))
    found = docs.join(gone, same, "left").withColumn("_lines", lines_of("text"))
    kept = F.when(F.col("_gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(_without("_lines", "_gone"), "\n"))
    return found.select(
        *docs.columns,
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("_gone"), F.lit(0)).cast("long").alias("n_dropped"),
        kept.alias("kept_text"),
    )


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines, lines dropped as repeated, and a digest of what is left."""
    kept = drop_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
