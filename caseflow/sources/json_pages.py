"""Landed files that each hold one JSON array of change records, as their source sends them.

Every array element becomes one landed line whose body is the element's own text, so
digits, spacing and the order of ties stay as sent. Spark's JSON reader would write
the elements anew. A file is split by one task, which holds it whole; a page of 50,000
records has about 50 MB.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.schema import FEED_LINE_SCHEMA

# Strings, and the signs that open, close or separate values outside them. A quote
# that nothing closes takes the rest of the text.
_MARKS = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*(?:"|\Z)|[\[\]{},]', re.DOTALL)
_SPACE = " \t\r\n"
ELEMENTS_AT_ONCE = 1_000


def array_elements(text: str) -> Iterator[str]:
    """The text of each element of a JSON array, without white space around it.

    What isn't an array, a cut-off last element and anything after the array come out
    as they stand, for the checks of landed lines to reject.
    """
    text = text.lstrip("\ufeff").strip(_SPACE)
    if not text.startswith("["):
        if text:
            yield text
        return
    depth, start, separated = 0, 1, False
    for mark in _MARKS.finditer(text):
        sign = text[mark.start()]
        if sign in "[{":
            depth += 1
        elif sign == "," and depth == 1:
            yield text[start : mark.start()].strip(_SPACE)
            start, separated = mark.end(), True
        elif sign in "]}":
            depth -= 1
            if depth == 0:
                last = text[start : mark.start()].strip(_SPACE)
                if last or separated:
                    yield last
                start, separated = mark.end(), False
                break
    rest = text[start:].strip(_SPACE)
    if rest or separated:
        yield rest


def _split(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = FEED_LINE_SCHEMA.fieldNames()

    def table(bodies: list[str], first: int, landed: pd.Timestamp, file: str) -> pd.DataFrame:
        numbers = range(first, first + len(bodies))
        return pd.DataFrame({"record_id": numbers, "landed_at": landed, "since_date": None, "source_file": file, "body": bodies})[names]

    for batch in pages:
        for text, file, landed in batch.itertuples(index=False):
            bodies, first = [], 1
            for body in array_elements(text):
                bodies.append(body)
                if len(bodies) == ELEMENTS_AT_ONCE:
                    yield table(bodies, first, landed, file)
                    bodies, first = [], first + len(bodies)
            if bodies:
                yield table(bodies, first, landed, file)


def _lines(files: DataFrame) -> DataFrame:
    # File times as wall-clock times in UTC, whatever the session's zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    landed = F.timestamp_add("MICROSECOND", F.unix_micros("_metadata.file_modification_time"), epoch)
    pages = files.select("value", F.col("_metadata.file_path").alias("file"), landed.alias("landed"))
    return pages.mapInPandas(_split, FEED_LINE_SCHEMA)


def read_json_pages(spark: SparkSession, path: str) -> DataFrame:
    """The elements of all files below ``path`` as landed lines.

    ``record_id`` counts a file's elements from 1, ``source_file`` is its path,
    ``landed_at`` the time it was written; ``since_date`` is null.
    """
    return _lines(spark.read.text(path, wholetext=True))


def json_pages_stream(
    spark: SparkSession, landing: str, pattern: str = "*", files_per_batch: int | None = None
) -> DataFrame:
    """The same lines as a stream of files, oldest first; by default all new files at once."""
    reader = spark.readStream.option("pathGlobFilter", pattern).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _lines(reader.text(landing, wholetext=True))
