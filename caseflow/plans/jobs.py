"""The daily jobs: ingest, reports, map, features, training, profiling.

Each job reads its inputs, writes its outputs below one output folder and
returns its main result read back from storage. A job never writes over its
own input: a new store goes to a new folder, and later steps read only what
earlier steps wrote, so rerunning a day reproduces the same outputs. Every
function takes a session and a table root; ``out`` names the job's output
folder and defaults to a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.labels import HOURS_CAP
from caseflow.functions.timefmt import day_range
from caseflow.operators import cleaning, feed, features, history, keysets, model, points, profile, reports, upsert
from caseflow.operators.forest import Forest
from caseflow.plans.feed_queries import (
    AS_OF,
    CONFORMED_VALID_FEED_SQL,
    LOOKBACK_DAYS,
    line_counts,
    stage_classified,
    winner_sql,
)
from caseflow.plans.feature_queries import fitted_forest, labelled_splits, scored_splits
from caseflow.plans.report_queries import RESOLUTION_BY_CATEGORY_SQL
from caseflow.plans.sql_fragments import TYPED_CASES_SELECT, WITH_TYPED
from caseflow.plans.store_queries import MAP_DAY, MAP_POINTS_SQL, code_map_sql, typed_cases
from caseflow.schema import CASE_COLUMNS, CASE_SCHEMA, FEATURE_TABLE_SCHEMA
from caseflow.sources.json_pages import read_json_pages
from caseflow.sources.storage import (
    new_run_folder,
    read_documents,
    read_json,
    read_parquet,
    write_by_year,
    write_documents,
    write_json,
    write_parquet,
)
from caseflow.sources.tables import read_feature_table, read_feed_lines

METRICS_SCHEMA = "split string, rmse double, mae double, r2 double"
DEV_METRICS_SCHEMA = "split string, rows bigint, rmse double, mae double, r2 double"


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return (out or new_run_folder(spark, job)).rstrip("/")


# ---------------------------------------------------------------- sinks


def store_layout(cases: DataFrame) -> DataFrame:
    """Rows sorted by open time inside each partition (a local sort, no
    shuffle), so each Parquet row group covers a narrow time range and day
    filters on the written table skip most row groups."""
    return cases.sortWithinPartitions("opened")


def typed_case_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the exported store into the typed case table and write it."""
    path = _out(spark, out, "typed_case_snapshot")
    write_parquet(store_layout(typed_cases(spark, root)), path)
    return read_parquet(spark, path, CASE_SCHEMA)


TYPED_CASE_SNAPSHOT_SQL = TYPED_CASES_SELECT


def write_parquet_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the category report as Parquet over any earlier one; read it back."""
    path = _out(spark, out, "resolution_by_category")
    write_parquet(reports.resolution_by_category(typed_cases(spark, root)), path)
    return read_parquet(spark, path)


def write_feature_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feature table as JSON documents over the earlier collection and
    read it back with an explicit schema."""
    path = _out(spark, out, "feature_documents")
    write_documents(read_feature_table(spark, root), path)
    return read_documents(spark, path, FEATURE_TABLE_SCHEMA)


def write_metrics_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Persist the per-split baseline metrics as JSON and read them back."""
    path = _out(spark, out, "metrics")
    metrics = model.baseline_metrics(labelled_splits_from(read_feature_table(spark, root)))
    write_json(metrics, path)
    return read_json(spark, path, METRICS_SCHEMA)


def labelled_splits_from(feature_table: DataFrame) -> DataFrame:
    """Feature rows with year, split and label."""
    return model.with_label(model.temporal_split(feature_table))


# ---------------------------------------------------------------- ingest


def landed_on(lines: DataFrame, day: str) -> DataFrame:
    """Lines whose landing time falls on ``day``: a half-open time range, so
    the filter reaches the Parquet scan and other days' row groups are skipped."""
    start, end = day_range(day)
    return lines.filter((F.col("landed_at") >= start) & (F.col("landed_at") < end))


def ingest_batch(
    spark: SparkSession,
    store: DataFrame,
    lines: DataFrame,
    out: str,
    as_of: str | None,
    lookback_days: int = LOOKBACK_DAYS,
    store_unique: bool = False,
) -> tuple[str, DataFrame]:
    """Apply one batch of landed lines to a typed store.

    Rejected lines go to ``out/rejects`` with their reason; valid lines older
    than the cutoff are dropped, if ``as_of`` gives one; the rest are folded into the store, which is
    written to ``out/store``; the counts go to ``out/audit``. Returns the new
    store's folder and the audit read back.

    A store exported with repeated documents is reduced in the same
    aggregation. Pass ``store_unique`` when the store is an earlier output of
    this job (one row per key): then only the batch's keys are folded and the
    store is never shuffled.
    """
    classified = stage_classified(lines, f"{out}/classified")
    write_parquet(feed.rejected_lines(classified), f"{out}/rejects")
    received, rejected = line_counts(classified)
    recent = feed.valid_changes(classified)
    if as_of is not None:
        recent = feed.changed_since(recent, as_of, lookback_days)
    # The fold of the keys the batch touches is small: it is written once and
    # gives both the audit and, for a one-row-per-key store, the changed rows.
    write_parquet(upsert.touched_fold(store, recent, bound=received), f"{out}/touched")
    touched = read_parquet(spark, f"{out}/touched")
    write_parquet(upsert.upsert_audit(touched, received, rejected), f"{out}/audit")
    if store_unique and received <= keysets.BROADCAST_KEYS:
        keys = F.broadcast(touched.select("case_id"))
        kept = upsert.with_provenance(store.join(keys, "case_id", "left_anti"))
        new_store = kept.unionByName(upsert.folded_rows(touched, "after", keep_provenance=True))
    else:
        new_store = upsert.upsert_cases(store, recent, keep_provenance=True)
    write_parquet(store_layout(new_store), f"{out}/store")
    return f"{out}/store", read_parquet(spark, f"{out}/audit")


def daily_ingest(
    spark: SparkSession,
    root: str,
    as_of: str = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    out: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Apply the lines landed on ``as_of`` to the store; return the new store.

    The store is the exported one in ``root``, reduced to one row per key, or
    with ``store`` the folder of an earlier ingest's store: that one already
    holds one row per key with its provenance, so only the day's keys are
    folded and it is never shuffled.
    """
    path = _out(spark, out, "daily_ingest")
    batch = landed_on(read_feed_lines(spark, root), as_of)
    if store is None:
        current, unique = typed_cases(spark, root), False
    else:
        current, unique = read_parquet(spark, store), True
    store_path, _ = ingest_batch(spark, current, batch, path, as_of, lookback_days, store_unique=unique)
    return read_parquet(spark, store_path, CASE_SCHEMA)


DAILY_INGEST_SQL = WITH_TYPED + winner_sql(
    f"SELECT {', '.join(CASE_COLUMNS)}, 0 AS src, NULL::VARCHAR AS body FROM typed UNION ALL "
    f"SELECT {', '.join(CASE_COLUMNS)}, 1 AS src, body FROM ({CONFORMED_VALID_FEED_SQL}) "
    "WHERE CAST(landed_at AS DATE) = DATE '2027-01-06' AND updated >= TIMESTAMP '2027-01-04 00:00:00'"
)


def ingest_json_pages(
    spark: SparkSession, root: str, pages: str, out: str | None = None, store: str | None = None
) -> DataFrame:
    """Upsert change records from files that each hold one JSON array; return the new store.

    All files below ``pages`` are read. Rejected records go to ``rejects`` with their
    reason, the counts to ``audit``, the store to ``store``. It starts from the exported
    store in ``root``, or with ``store`` from the folder of an earlier ingest's store.
    """
    path = _out(spark, out, "ingest_json_pages")
    current = typed_cases(spark, root) if store is None else read_parquet(spark, store)
    lines = read_json_pages(spark, pages)
    store_path, _ = ingest_batch(spark, current, lines, path, as_of=None, store_unique=store is not None)
    return read_parquet(spark, store_path, CASE_SCHEMA)


def case_history(spark: SparkSession, root: str, out: str | None = None, earlier: str | None = None) -> DataFrame:
    """Write every known version of each case, with the time span in which it was current.

    The versions come from the exported store and all valid feed lines in ``root``. With
    ``earlier``, the ``history`` folder of an earlier run, its table is extended by the
    feed lines in ``root`` instead.
    """
    path = _out(spark, out, "case_history")
    changes = feed.valid_changes(stage_classified(read_feed_lines(spark, root), f"{path}/classified"))
    if earlier is None:
        versions = history.case_history(typed_cases(spark, root), changes)
    else:
        versions = history.extend_history(read_parquet(spark, earlier), changes)
    write_parquet(versions, f"{path}/history")
    return read_parquet(spark, f"{path}/history").select(*history.HISTORY_COLUMNS)


CASE_HISTORY_SQL = WITH_TYPED + (
    ", versions AS ("
    + winner_sql(
        f"SELECT {', '.join(CASE_COLUMNS)}, 0 AS src, NULL::VARCHAR AS body FROM typed UNION ALL "
        f"SELECT {', '.join(CASE_COLUMNS)}, 1 AS src, body FROM ({CONFORMED_VALID_FEED_SQL})",
        key="case_id, updated",
    )
    + ") SELECT case_id, CAST(row_number() OVER w AS INTEGER) AS version, updated AS valid_from, "
    "lead(updated) OVER w AS valid_to, status, opened, closed, responsible_agency "
    "FROM versions WINDOW w AS (PARTITION BY case_id ORDER BY updated NULLS FIRST)"
)


# ---------------------------------------------------------------- reports and map

REPORT_NAMES = ("resolution_by_category", "volume_by_neighborhood", "monthly_seasonality", "resolution_by_neighborhood")

# The columns the four reports read.
REPORT_COLUMNS = ["case_id", "opened", "closed", "category", "neighborhood", "latitude", "longitude"]


def write_reports(cases: DataFrame, out: str) -> None:
    """The four reports over cases that have a neighborhood, each to its folder.

    The narrow report input is written once, so the times are parsed and the
    neighborhood filter applied in one pass, and each report scans only that.
    """
    with_place = cleaning.require_present(cases, ["neighborhood"]).select(*REPORT_COLUMNS)
    write_parquet(with_place, f"{out}/report_input")
    staged = read_parquet(cases.sparkSession, f"{out}/report_input")
    for name in REPORT_NAMES:
        write_parquet(getattr(reports, name)(staged), f"{out}/{name}")


def daily_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the four reports; return the saved category report."""
    path = _out(spark, out, "daily_reports")
    write_reports(typed_cases(spark, root), path)
    saved = read_parquet(spark, f"{path}/resolution_by_category")
    return saved.orderBy(F.desc_nulls_last("avg_days_to_close"), F.asc_nulls_last("category"))


DAILY_REPORTS_SQL = RESOLUTION_BY_CATEGORY_SQL.replace(
    "WHERE opened IS NOT NULL", "WHERE neighborhood IS NOT NULL AND opened IS NOT NULL"
)


def write_day_map(cases: DataFrame, day: str, out: str) -> None:
    """Write the map markers of the cases opened on ``day``."""
    write_parquet(points.map_points(points.opened_on(cases, day), keep_key=False), out)


def day_map(spark: SparkSession, root: str, day: str = MAP_DAY, out: str | None = None) -> DataFrame:
    """Write one day's map markers; return them."""
    path = _out(spark, out, "day_map")
    write_day_map(typed_cases(spark, root), day, path)
    return read_parquet(spark, path)


DAY_MAP_SQL = MAP_POINTS_SQL.replace("SELECT case_id, latitude", "SELECT latitude").replace(
    "FROM typed WHERE",
    "FROM typed WHERE opened >= TIMESTAMP '2025-02-10 00:00:00' AND opened < TIMESTAMP '2025-02-11 00:00:00' AND",
)


# ---------------------------------------------------------------- features and training


def build_feature_table(cases: DataFrame, out: str) -> DataFrame:
    """Fit the category codes on the closed cases of ``cases`` and write them to
    ``out/codes``; write the feature table to ``out/features``, one folder per
    year, and return it with its ``year``.

    The code table is small (one row per label) and is read back from storage,
    so the cases are scanned once to fit and once to encode.
    """
    spark = cases.sparkSession
    rows = features.prepare_feature_rows(cases)
    write_parquet(features.fit_codes(rows), f"{out}/codes")
    codes = read_parquet(spark, f"{out}/codes")
    table = features.apply_codes(rows, codes).select(
        "case_id", features.feature_array().alias("features"), "resolution_hours"
    )
    return write_by_year(table, f"{out}/features", model.feature_year())


def feature_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the feature table from the typed store and write it, with its codes."""
    path = _out(spark, out, "feature_job")
    return build_feature_table(typed_cases(spark, root), path).select(*FEATURE_TABLE_SCHEMA.fieldNames())


def _zero_if_missing(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END AS {col}"


def _code_sql(col: str, alias: str) -> str:
    return (
        f"coalesce({alias}.code, (SELECT CAST(count(*) AS DOUBLE) FROM codes WHERE \"column\" = '{col}'))"
    )


FEATURE_JOB_SQL = (
    WITH_TYPED
    + ", kept AS (SELECT *, CAST(date_sub('second', opened, closed) AS DOUBLE) / 3600.0 AS resolution_hours "
    "FROM typed WHERE date_sub('second', opened, closed) > 0), "
    "filled AS (SELECT case_id, resolution_hours, responsible_agency, category, request_type, "
    "coalesce(neighborhood, 'Unknown') AS neighborhood, coalesce(police_district, 'Unknown') AS police_district, "
    "coalesce(source, 'Unknown') AS source, "
    + ", ".join(_zero_if_missing(c) for c in ("latitude", "longitude", "supervisor_district", "bos_2012"))
    + ", hour(opened) AS h, dayofweek(opened) + 1 AS dow, month(opened) AS m, year(opened) AS y FROM kept), "
    f"codes AS ({code_map_sql('filled')}) "
    "SELECT f.case_id, CAST([f.latitude, f.longitude, f.supervisor_district, f.bos_2012, f.h, f.dow, f.m, f.y, "
    + ", ".join(_code_sql(c, f"c{i}") for i, c in enumerate(features.CATEGORICAL_FEATURES))
    + "] AS DOUBLE[]) AS features, f.resolution_hours FROM filled f "
    + " ".join(
        f"LEFT JOIN codes c{i} ON c{i}.\"column\" = '{c}' AND c{i}.label = f.{c}"
        for i, c in enumerate(features.CATEGORICAL_FEATURES)
    )
)


def save_forest(forest: Forest, spark: SparkSession, path: str) -> None:
    """Save a fitted forest, replacing any earlier one."""
    forest.save(spark, path)


def load_forest(spark: SparkSession, path: str) -> Forest:
    """Load a saved forest."""
    return Forest.load(spark, path)


def train_and_evaluate(spark: SparkSession, feature_table: DataFrame, out: str, **forest) -> DataFrame:
    """Fit the forest on the train years, save it to ``out/model``, write the
    validation and test metrics to ``out/metrics`` as JSON; return them."""
    # Each split is read once (a fit keeps its own copy of the train rows),
    # so nothing is persisted here.
    labelled = labelled_splits_from(feature_table)
    fitted = fitted_forest(labelled, **forest)
    save_forest(fitted, spark, f"{out}/model")
    metrics = model.regression_metrics(scored_splits(labelled, fitted))
    write_json(metrics, f"{out}/metrics")
    return read_json(spark, f"{out}/metrics", METRICS_SCHEMA)


def training_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train the forest on the feature table's train years; save model and metrics."""
    path = _out(spark, out, "training_job")
    return train_and_evaluate(spark, read_feature_table(spark, root), path)


def training_dev_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train and score on a reproducible sample of about 5,000 rows per split."""
    path = _out(spark, out, "training_dev_run")
    split = model.temporal_split(read_feature_table(spark, root))
    sample = model.with_label(model.sample_per_split(split))
    fitted = fitted_forest(sample)
    save_forest(fitted, spark, f"{path}/model")
    scored = scored_splits(sample, fitted)
    metrics = model.regression_metrics(scored)
    rows = sample.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    result = rows.join(metrics, "split").select("split", "rows", "rmse", "mae", "r2")
    write_json(result, f"{path}/metrics")
    return read_json(spark, f"{path}/metrics", DEV_METRICS_SCHEMA)


BACKTEST_SCHEMA = (
    "year int, train_rows bigint, rows bigint, rmse double, mae double, r2 double, baseline_rmse double"
)


def rows_to_backtest(table: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Labelled rows of all years before ``year``, and those of ``year``."""
    labelled = model.with_label(table).filter(F.col("label").isNotNull())
    return labelled.filter(F.col("year") < year), labelled.filter(F.col("year") == year)


def yearly_backtest(
    spark: SparkSession, root: str, out: str | None = None, first_year: int = model.VALIDATION_YEAR, **forest
) -> DataFrame:
    """For each year from ``first_year``, train on all earlier years and score that year.

    The feature table is written with one folder per year, so each fit and each score
    reads only its years. ``baseline_rmse`` is the error of always predicting the mean
    label of the earlier years. The metrics are saved as JSON.
    """
    path = _out(spark, out, "yearly_backtest")
    table = write_by_year(read_feature_table(spark, root), f"{path}/features", model.feature_year())
    years = sorted(r[0] for r in table.filter("year is not null").select("year").distinct().collect())
    metrics = []
    for year in [y for y in years if y >= first_year and y > years[0]]:
        train, scored_year = rows_to_backtest(table, year)
        known = train.agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("mean")).first()
        scored = model.predict(model.train_forest(train, **forest), scored_year).persist()
        errors = model.regression_metrics(scored, "year").first()
        away = F.col("label") - F.lit(known["mean"])
        base = scored.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(away * away)).alias("rmse")).first()
        scored.unpersist()
        metrics.append((year, known["rows"], base["rows"], errors["rmse"], errors["mae"], errors["r2"], base["rmse"]))
    write_json(spark.createDataFrame(metrics, BACKTEST_SCHEMA), f"{path}/metrics")
    return read_json(spark, f"{path}/metrics", BACKTEST_SCHEMA)


DURATION_BIN_SCHEMA = (
    "split string, bin int, from_hours double, to_hours double, rows bigint, predicted_rows bigint, correct_rows bigint"
)
BIN_QUANTILES = (0.25, 0.5, 0.75)


def save_bin_forest(forest: Forest, bounds: list[float], spark: SparkSession, path: str) -> None:
    """A classification forest with the upper bounds of its bins, replacing an earlier one."""
    forest.save(spark, f"{path}/forest")
    write_json(spark.createDataFrame([(bounds,)], "bounds array<double>"), f"{path}/bounds")


def load_bin_forest(spark: SparkSession, path: str) -> tuple[Forest, list[float]]:
    """Load what ``save_bin_forest`` wrote."""
    bounds = read_json(spark, f"{path}/bounds", "bounds array<double>").first()["bounds"]
    return Forest.load(spark, f"{path}/forest"), bounds


def duration_bin_job(spark: SparkSession, root: str, out: str | None = None, **forest) -> DataFrame:
    """Train, save and score a forest that predicts one of four ranges of hours to close.

    The ranges are bounded by the quartiles of the train years' hours. One row per
    held-out split and range: how many rows lie in it, were predicted in it, and both.
    """
    path = _out(spark, out, "duration_bin_job")
    split = model.temporal_split(read_feature_table(spark, root))
    train = split.filter((F.col("split") == model.TRAIN) & F.col("resolution_hours").isNotNull())
    found = {r["probability"]: r["hours"] for r in profile.exact_quantiles(train, "resolution_hours", BIN_QUANTILES).collect()}
    bounds = [found[p] for p in BIN_QUANTILES]
    if None in bounds:
        return spark.createDataFrame([], DURATION_BIN_SCHEMA)

    fitted = model.train_bin_forest(train.withColumn("bin", model.duration_bin("resolution_hours", bounds)), len(bounds) + 1, **forest)
    save_bin_forest(fitted, bounds, spark, f"{path}/model")
    held_out = split.filter(F.col("split").isin(model.VALIDATION, model.TEST) & F.col("resolution_hours").isNotNull())
    scored = model.predict_bins(fitted, held_out.withColumn("bin", model.duration_bin("resolution_hours", bounds)))
    # At most one row per split, true bin and predicted bin.
    pairs = scored.groupBy("split", "bin", "predicted_bin").agg(F.count(F.lit(1)).alias("n"))
    ranges = [
        F.struct(F.lit(i + 1).alias("of"), F.lit(low).cast("double").alias("from_hours"), F.lit(high).cast("double").alias("to_hours"))
        for i, (low, high) in enumerate(zip([None, *bounds], [*bounds, None]))
    ]
    counted = lambda true: F.coalesce(F.sum(F.when(true, F.col("n"))), F.lit(0))
    report = pairs.select("*", F.inline(F.array(*ranges))).groupBy("split", F.col("of").alias("bin"), "from_hours", "to_hours").agg(
        counted(F.col("bin") == F.col("of")).alias("rows"),
        counted(F.col("predicted_bin") == F.col("of")).alias("predicted_rows"),
        counted((F.col("bin") == F.col("of")) & (F.col("predicted_bin") == F.col("of"))).alias("correct_rows"),
    )
    write_json(report, f"{path}/metrics")
    return read_json(spark, f"{path}/metrics", DURATION_BIN_SCHEMA)


def describe_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Profile the feature table; also write its row count and target quantiles."""
    path = _out(spark, out, "describe_features")
    # One pass over the table; the three reports are cut from its single row.
    write_parquet(profile.feature_profile(read_feature_table(spark, root)), f"{path}/profile")
    wide = read_parquet(spark, f"{path}/profile")
    write_parquet(wide.select("rows"), f"{path}/row_count")
    write_parquet(profile.quantile_rows(wide, "target_q"), f"{path}/target_quantiles")
    write_parquet(profile.summary_rows(wide, list(profile.profile_columns())), f"{path}/summary")
    return read_parquet(spark, f"{path}/summary")


def persist_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the fitted forest over any earlier one, load it back and score the
    held-out rows with both."""
    path = _out(spark, out, "persist_model")
    labelled = labelled_splits(spark, root)
    fitted = fitted_forest(labelled)
    save_forest(fitted, spark, f"{path}/model")
    reloaded = load_forest(spark, f"{path}/model")
    first = scored_splits(labelled, fitted).withColumnRenamed("prediction", "first_prediction")
    both = model.predict(reloaded, first)
    return both.select(
        "case_id",
        "split",
        F.col("first_prediction").alias("prediction"),
        F.col("prediction").alias("reloaded_prediction"),
    )


def save_bundle(forest: Forest, codes: DataFrame, path: str) -> None:
    """Forest and category codes together in one folder."""
    save_forest(forest, codes.sparkSession, f"{path}/forest")
    write_parquet(codes, f"{path}/codes")


def load_bundle(spark: SparkSession, path: str) -> tuple[Forest, DataFrame]:
    """Load a forest and its category codes saved by ``save_bundle``."""
    return load_forest(spark, f"{path}/forest"), read_parquet(spark, f"{path}/codes")


def predict_open_cases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Expected hours to close for every open case, from codes and a forest
    fitted on closed cases of the train years only."""
    path = _out(spark, out, "predict_open_cases")
    cases = typed_cases(spark, root)
    train_rows = features.prepare_feature_rows(cases).filter(F.col("year") <= model.LAST_TRAIN_YEAR)
    codes = features.fit_codes(train_rows)
    write_parquet(codes, f"{path}/codes_fitted")
    codes = read_parquet(spark, f"{path}/codes_fitted")
    train = features.apply_codes(train_rows, codes).select(
        features.feature_array().alias("features"), "resolution_hours"
    )
    # Written once: a fit reads its rows more than once, and each time would parse the store again.
    write_parquet(train, f"{path}/train")
    fitted = model.train_forest(model.with_label(read_parquet(spark, f"{path}/train")))
    save_bundle(fitted, codes, f"{path}/bundle")
    forest, saved_codes = load_bundle(spark, f"{path}/bundle")
    open_cases = cleaning.fill_defaults(
        cases.filter(F.col("closed").isNull() & F.col("opened").isNotNull())
    )
    coded = features.apply_codes(features.with_calendar_parts(open_cases), saved_codes)
    scored = model.predict(forest, coded.select("case_id", features.feature_array().alias("features")))
    return scored.select("case_id", F.least(F.expm1("prediction"), F.lit(HOURS_CAP)).alias("predicted_hours"))


# ---------------------------------------------------------------- the whole day


def daily_run(
    spark: SparkSession,
    root: str,
    as_of: str = AS_OF,
    day: str = MAP_DAY,
    out: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Ingest the day's changes, write reports and map points from the new
    store, rebuild features from it, then train and evaluate. ``store`` names
    an earlier run's store to ingest into (see ``daily_ingest``)."""
    path = _out(spark, out, "daily_run")
    batch = landed_on(read_feed_lines(spark, root), as_of)
    if store is None:
        current, unique = typed_cases(spark, root), False
    else:
        current, unique = read_parquet(spark, store), True
    store_path, _ = ingest_batch(spark, current, batch, f"{path}/ingest", as_of, store_unique=unique)
    store = read_parquet(spark, store_path, CASE_SCHEMA)
    write_reports(store, f"{path}/reports")
    write_day_map(store, day, f"{path}/map")
    table = build_feature_table(store, f"{path}/feature_job")
    return train_and_evaluate(spark, table, f"{path}/training")
