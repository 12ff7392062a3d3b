"""Column names, types and field mappings shared by every job.

A case is one municipal service request. The store keeps 25 named fields per
case; the change feed delivers the same fields under its own names. Everything
in the library refers to columns through the lists below, so a renamed or added
field is changed in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Store columns in table order, with the type each has once the case table is typed.
CASE_FIELDS: list[tuple[str, T.DataType]] = [
    ("case_id", T.LongType()),
    ("opened", T.TimestampNTZType()),
    ("closed", T.TimestampNTZType()),
    ("updated", T.TimestampNTZType()),
    ("status", T.StringType()),
    ("status_notes", T.StringType()),
    ("responsible_agency", T.StringType()),
    ("category", T.StringType()),
    ("request_type", T.StringType()),
    ("request_details", T.StringType()),
    ("address", T.StringType()),
    ("street", T.StringType()),
    ("supervisor_district", T.DoubleType()),
    ("neighborhood", T.StringType()),
    ("analysis_neighborhood", T.StringType()),
    ("police_district", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("point", T.StringType()),
    ("point_geom", T.StringType()),
    ("source", T.StringType()),
    ("data_as_of", T.TimestampNTZType()),
    ("data_loaded_at", T.TimestampNTZType()),
    ("media_url", T.StringType()),
    ("bos_2012", T.DoubleType()),
]

CASE_COLUMNS: list[str] = [name for name, _ in CASE_FIELDS]

# Columns stored as text and parsed into wall-clock timestamps.
TIME_COLUMNS: list[str] = ["opened", "closed", "updated", "data_as_of", "data_loaded_at"]

# Opaque columns that hold JSON or free text about the location and media.
JSON_COLUMNS: list[str] = ["point", "point_geom", "media_url"]

NUMERIC_CASE_COLUMNS: list[str] = [
    name for name, dtype in CASE_FIELDS if isinstance(dtype, T.DoubleType)
]

# The typed case table.
CASE_SCHEMA = T.StructType([T.StructField(n, t, n != "case_id") for n, t in CASE_FIELDS])

# The store as exported: times are raw text, everything else already typed.
STORED_CASE_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType() if n in TIME_COLUMNS else t, True)
        for n, t in CASE_FIELDS
    ]
)

# Feed field name -> store column name, in store column order.
FEED_TO_STORE: dict[str, str] = {
    "service_request_id": "case_id",
    "requested_datetime": "opened",
    "closed_date": "closed",
    "updated_datetime": "updated",
    "status_description": "status",
    "status_notes": "status_notes",
    "agency_responsible": "responsible_agency",
    "service_name": "category",
    "service_subtype": "request_type",
    "service_details": "request_details",
    "address": "address",
    "street": "street",
    "supervisor_district": "supervisor_district",
    "neighborhoods_sffind_boundaries": "neighborhood",
    "analysis_neighborhood": "analysis_neighborhood",
    "police_district": "police_district",
    "lat": "latitude",
    "long": "longitude",
    "point": "point",
    "point_geom": "point_geom",
    "source": "source",
    "data_as_of": "data_as_of",
    "data_loaded_at": "data_loaded_at",
    "media_url": "media_url",
    "BOS_2012": "bos_2012",
}

FEED_FIELDS: list[str] = list(FEED_TO_STORE)

# One landed feed line.
FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("since_date", T.DateType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# The feature table: key, 14 positional feature slots and the duration target.
FEATURE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType(), True),
        T.StructField("features", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("resolution_hours", T.DoubleType(), True),
    ]
)

# Numeric feature slots, in slot order.
NUMERIC_FEATURES: list[str] = [
    "latitude",
    "longitude",
    "supervisor_district",
    "bos_2012",
    "hour_of_day",
    "day_of_week",
    "month",
    "year",
]

# Categorical columns coded by label frequency, in slot order after the numbers.
CATEGORICAL_FEATURES: list[str] = [
    "responsible_agency",
    "category",
    "request_type",
    "neighborhood",
    "police_district",
    "source",
]

CODE_SUFFIX = "_idx"

# Names of the 14 feature slots, by their true content.
FEATURE_SLOTS: list[str] = NUMERIC_FEATURES + [c + CODE_SUFFIX for c in CATEGORICAL_FEATURES]

YEAR_SLOT = FEATURE_SLOTS.index("year")

# Defaults the feature job fills in for missing values.
TEXT_DEFAULT = "Unknown"
TEXT_FILL_COLUMNS: list[str] = [
    "street",
    "neighborhood",
    "analysis_neighborhood",
    "police_district",
    "source",
    "request_details",
]
NUMERIC_FILL_COLUMNS: list[str] = ["supervisor_district", "bos_2012", "latitude", "longitude"]

# Identifier, free-text and outcome-revealing columns removed before building features.
NON_FEATURE_COLUMNS: list[str] = [
    "_id",
    "point",
    "point_geom",
    "address",
    "status_notes",
    "media_url",
    "data_as_of",
    "data_loaded_at",
    "closed",
    "updated",
    "opened",
    "status",
]

# The six columns a map marker needs.
MAP_COLUMNS: list[str] = ["opened", "closed", "latitude", "longitude", "category", "neighborhood"]
