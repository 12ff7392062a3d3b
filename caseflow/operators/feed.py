"""Landed change lines: parse, validate, conform to the case schema.

Each landed line carries one JSON object under the feed's field names. The body
is parsed once into a struct of the 25 known fields (as text), and every later
step reads that struct: validation, typing and conforming. Only a request for
the remaining, unknown fields parses the body into a map.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.timefmt import parse_wallclock
from caseflow.schema import CASE_FIELDS, FEED_FIELDS, FEED_TO_STORE, TIME_COLUMNS

# Reasons a landed line cannot be applied, in the order they are checked.
BAD_JSON = "bad_json"
BAD_KEY = "bad_key"
BAD_UPDATED = "bad_updated"

_KEY_RE = r"^\s*([0-9]{1,18})\s*$"
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

LINE_COLUMNS = ["record_id", "landed_at", "since_date", "source_file", "body"]


_CORRUPT = "_corrupt_record"

# The 25 feed fields as text, plus a column that receives text that is not a
# JSON object. Nested values are kept as their JSON text.
_FIELDS_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in FEED_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType(), True)]
)


# A number after a field name, and the way to each number outside strings. The parser
# writes numbers anew (37.70 becomes 37.7); as strings they keep their digits.
_BARE_NUMBER = r'"\s*:\s*-?[0-9]'
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_TO_NUMBER = rf'(?s)\G([^"0-9-]*+(?:{_STRING}[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def _with_digits(body: Column) -> Column:
    """The body, or if one of its fields is a bare number, the same fields as strings.

    A string holds a number's digits as written, and a nested value's JSON text.
    """
    texts = lambda body: F.from_json(body, "map<string,string>")
    quoted = texts(F.regexp_replace(body, _TO_NUMBER, '$1"$2"'))
    exact = F.transform_values(texts(body), lambda k, v: F.when(v.rlike("^-?[0-9]"), F.element_at(quoted, k)).otherwise(v))
    return F.coalesce(F.when(body.rlike(_BARE_NUMBER), F.to_json(exact)), body)


def _fields(body: Column) -> Column:
    options = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}
    return F.from_json(_with_digits(body), _FIELDS_SCHEMA, options)


def _is_object(body: Column, fields: Column) -> Column:
    # The parser stops after the first value. As the only element of an array, an
    # object with anything after it gives two elements or no array at all.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return fields.isNotNull() & fields.getField(_CORRUPT).isNull() & F.coalesce(alone, F.lit(False))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the 25 feed fields of the body) and ``is_object`` to lines.

    The body is parsed once, against a fixed struct of text fields, which is
    cheaper than building a map of every field.
    """
    body = F.col("body")
    return (
        lines.select(*LINE_COLUMNS)
        .withColumn("fields", _fields(body))
        .withColumn("is_object", _is_object(body, F.col("fields")))
    )


def feed_fields(lines: DataFrame) -> DataFrame:
    """One row per line whose body is a JSON object, under the feed's own names.

    Columns: record_id, landed_at and the 25 feed fields as text (absent or JSON
    null is null; nested objects are their JSON text). Nothing is trimmed or
    typed; fields outside the 25 are ignored.
    """
    parsed = parse_lines(lines).filter("is_object")
    return parsed.select(
        "record_id",
        "landed_at",
        *[F.col("fields").getField(f).alias(f) for f in FEED_FIELDS],
    )


def parse_case_key(text: Column) -> Column:
    """1 to 18 ASCII digits after trimming white space, as a long; else null."""
    digits = F.regexp_extract(text, _KEY_RE, 1)
    return F.when(text.rlike(_KEY_RE), digits.cast("long"))


def parse_decimal(text: Column) -> Column:
    """Plain decimal text as a double; anything else is null."""
    return F.when(text.rlike(_DECIMAL_RE), text.cast("double"))


def _conformed_columns(fields: Column) -> list[Column]:
    store_types = dict(CASE_FIELDS)
    out = []
    for feed_name, store_name in FEED_TO_STORE.items():
        raw = fields.getField(feed_name)
        if store_name == "case_id":
            value = parse_case_key(raw)
        elif store_name in TIME_COLUMNS:
            value = parse_wallclock(raw)
        elif store_types[store_name].typeName() == "double":
            value = parse_decimal(raw)
        else:
            value = raw
        out.append(value.alias(store_name))
    return out


def extra_fields(body: Column) -> Column:
    """Top-level body fields other than the 25 feed fields, as text; empty when none."""
    known = F.array(*[F.lit(f) for f in FEED_FIELDS])
    every = F.from_json(_with_digits(body), "map<string,string>")
    return F.coalesce(
        F.map_filter(every, lambda k, v: ~F.array_contains(known, k)),
        F.create_map().cast("map<string,string>"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every landed line, conformed, with the first check it fails.

    Columns: record_id, landed_at, since_date, source_file, body, ``reason``
    (null for a valid line) and the 25 typed case columns. Checks in order: the
    body is a JSON object, the key is 1 to 18 digits, the updated time parses.
    """
    parsed = parse_lines(lines)
    fields = F.col("fields")
    conformed = parsed.select(
        *LINE_COLUMNS,
        F.col("is_object"),
        *_conformed_columns(fields),
    )
    reason = (
        F.when(~F.col("is_object"), F.lit(BAD_JSON))
        .when(F.col("case_id").isNull(), F.lit(BAD_KEY))
        .when(F.col("updated").isNull(), F.lit(BAD_UPDATED))
    )
    return conformed.withColumn("reason", reason).drop("is_object")


def conform_feed(lines: DataFrame) -> DataFrame:
    """Feed records renamed to store names and typed, one row per JSON object.

    Columns: record_id, landed_at, the 25 case columns and ``extra``.
    """
    classified = classify_lines(lines).filter(F.col("reason").isNull() | (F.col("reason") != BAD_JSON))
    return classified.select(
        "record_id", "landed_at", *[c for c, _ in CASE_FIELDS], extra_fields(F.col("body")).alias("extra")
    )


def valid_changes(classified: DataFrame) -> DataFrame:
    """Lines that pass every check; re-delivered lines stay as separate rows."""
    return classified.filter(F.col("reason").isNull())


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that fail a check, with the reason: record_id, landed_at, source_file, reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "record_id", "landed_at", "source_file", "reason"
    )


def change_cutoff(as_of: str | date, lookback_days: int) -> str:
    """Midnight of ``as_of`` minus ``lookback_days``, as ``yyyy-MM-dd HH:mm:ss``."""
    day = date.fromisoformat(str(as_of)) - timedelta(days=lookback_days)
    return f"{day.isoformat()} 00:00:00"


def changed_since(changes: DataFrame, as_of: str | date, lookback_days: int = 2) -> DataFrame:
    """Keep changes updated at or after midnight of ``as_of`` minus the lookback."""
    cutoff = F.to_timestamp_ntz(F.lit(change_cutoff(as_of, lookback_days)))
    return changes.filter(F.col("updated") >= cutoff)


def latest_change_per_case(changes: DataFrame) -> DataFrame:
    """The winning record of each case: latest updated, ties to the greatest
    body text, then the smallest record_id; plus the key's number of records.

    A single aggregation on case_id with map-side partial aggregation, so a key
    with a huge number of records is reduced before the shuffle.
    """
    best = F.max(
        F.struct(
            F.col("updated"),
            F.col("body"),
            (-F.col("record_id")).alias("neg_record_id"),
            F.col("record_id"),
            F.col("status"),
        )
    )
    return changes.groupBy("case_id").agg(best.alias("w"), F.count(F.lit(1)).alias("records")).select(
        "case_id",
        F.col("w.record_id").alias("record_id"),
        F.col("w.updated").alias("updated"),
        F.col("w.status").alias("status"),
        "records",
    )


def feed_lag(changes: DataFrame, lookback_days: int = 2) -> DataFrame:
    """Per landing day: valid lines, the smallest and largest lag (whole
    seconds from updated to landed_at, in hours) and the lines a daily ingest
    with ``lookback_days`` would drop (updated before midnight of the landing
    day minus the lookback). One grouped aggregation with partial counts."""
    day = F.to_date("landed_at")
    lag = F.timestamp_diff("SECOND", F.col("updated"), F.col("landed_at")).cast("double") / F.lit(3600.0)
    cutoff = F.date_sub(day, lookback_days).cast("timestamp_ntz")
    return changes.groupBy(day.alias("landed_day")).agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.min(lag).alias("min_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
        F.count_if(F.col("updated") < cutoff).alias("outside_lookback"),
    )
