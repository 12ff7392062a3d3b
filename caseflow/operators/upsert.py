"""Folding change records into the case store by key.

The winner for a key is the greatest candidate under one total order:
latest ``updated`` (null lowest), then a change record over the stored row,
then the greatest body text, then the row's columns in table order. Because the
winner is a maximum, folding is associative, commutative and idempotent: the
store after several batches equals the store after their union, in any order
and however often a batch is replayed. Every fold is therefore one aggregation
on ``case_id`` with map-side partial aggregation, and a key holding a large
share of the rows is reduced inside each task before anything is shuffled.

Most stored rows are the only one of their key and no change names them. The keys
that repeat or change are found first, from the key column, and only their rows
take part in the aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.columns import canonical_json
from caseflow.operators import keysets
from caseflow.schema import CASE_COLUMNS, JSON_COLUMNS

PAYLOAD = [c for c in CASE_COLUMNS if c != "case_id"]

STORED = 0
CHANGE = 1

# Where a stored row came from, kept beside the 25 columns in stores the fold
# writes: 1 with the change's body when a change record won, else 0 and null.
# A later fold then ranks the row exactly as the record it came from, so the
# result does not depend on how the changes were split into batches.
PROVENANCE = ["from_change", "change_body"]


def _candidate(src: Column, body: Column) -> Column:
    return F.struct(
        F.col("updated").alias("_updated"),
        src.cast("int").alias("_src"),
        body.cast("string").alias("_body"),
        *[F.col(c) for c in PAYLOAD],
    )


def with_provenance(store: DataFrame) -> DataFrame:
    """The store with provenance columns; rows without them are plain stored rows."""
    if all(c in store.columns for c in PROVENANCE):
        return store.select(*CASE_COLUMNS, *PROVENANCE)
    return store.select(
        *CASE_COLUMNS,
        F.lit(STORED).cast("int").alias("from_change"),
        F.lit(None).cast("string").alias("change_body"),
    )


def stored_candidates(store: DataFrame) -> DataFrame:
    """Typed store rows as (case_id, candidate), ranked by their provenance."""
    marked = with_provenance(store)
    return marked.select("case_id", _candidate(F.col("from_change"), F.col("change_body")).alias("cand"))


def change_candidates(changes: DataFrame, *extra: str) -> DataFrame:
    """Valid conformed change records as (case_id, candidate, extra columns...)."""
    return changes.select("case_id", _candidate(F.lit(CHANGE), F.col("body")).alias("cand"), *extra)


def _row_from(cand: str, keep_provenance: bool = False) -> list[Column]:
    cols = [F.col("case_id")] + [F.col(f"{cand}.{c}").alias(c) for c in PAYLOAD]
    if keep_provenance:
        cols += [F.col(f"{cand}._src").alias("from_change"), F.col(f"{cand}._body").alias("change_body")]
    return cols


def repeated_keys(store: DataFrame) -> DataFrame:
    """Keys that more than one stored row has, found from the key column alone."""
    counted = store.groupBy("case_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.filter((F.col("n") > 1) & F.col("case_id").isNotNull()).select("case_id")


def dedupe_store(store: DataFrame, limit: int = keysets.BROADCAST_KEYS) -> DataFrame:
    """One typed row per case key: latest updated wins, then the greatest row
    column by column in table order (text by code point, nulls lowest).

    Only rows whose key repeats are shuffled; the others stay where they lie. With
    more than ``limit`` repeated keys the whole store is. A row without a key stays.
    """
    best = lambda rows: stored_candidates(rows).groupBy("case_id").agg(F.max("cand").alias("w")).select(*_row_from("w"))
    repeated = repeated_keys(store)
    if not keysets.small_enough(repeated, limit):
        return best(store.filter(F.col("case_id").isNotNull())).unionByName(
            store.filter(F.col("case_id").isNull()).select(*CASE_COLUMNS)
        )
    keys = F.broadcast(repeated)
    alone = store.join(keys, "case_id", "left_anti").select(*CASE_COLUMNS)
    return alone.unionByName(best(store.join(keys, "case_id", "left_semi")))


def fold(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored winner and overall winner for every key in the store or changes.

    ``store`` holds typed store rows (repeats and stale copies allowed),
    ``changes`` valid conformed records. Output: case_id, ``before`` (the stored
    winner, null for a new key), ``after`` (the winner among the stored row and
    the records) and ``records`` (the key's number of records).
    """
    stored = stored_candidates(store).withColumn("is_record", F.lit(False))
    records = change_candidates(changes).withColumn("is_record", F.lit(True))
    cands = stored.unionByName(records)
    is_record = F.col("is_record")
    return cands.groupBy("case_id").agg(
        F.max(F.when(~is_record, F.col("cand"))).alias("before"),
        F.max("cand").alias("after"),
        F.count_if(is_record).alias("records"),
    )


def folded_rows(folded: DataFrame, side: str = "after", keep_provenance: bool = False) -> DataFrame:
    """The 25 typed columns of one side of a fold (plus provenance if asked)."""
    return folded.filter(F.col(side).isNotNull()).select(*_row_from(side, keep_provenance))


def upsert_cases(
    store: DataFrame,
    changes: DataFrame,
    store_unique: bool = False,
    bound: int | None = None,
    limit: int = keysets.BROADCAST_KEYS,
    keep_provenance: bool = False,
) -> DataFrame:
    """The store after upserting ``changes``: whole rows replaced or inserted,
    nothing merged field by field and nothing deleted.

    Only rows whose key changes or repeats are folded; every other stored row is
    kept where it lies, so the store is not shuffled. Repeated keys are looked up
    first, unless ``store_unique`` says that the store holds one row per key (as
    every store this library writes does); ``bound`` is then an upper bound of the
    number of changed keys, if known. With more than ``limit`` such keys the whole
    store is folded. ``keep_provenance`` adds the provenance columns for a store
    that later folds will read.
    """
    out_cols = CASE_COLUMNS + (PROVENANCE if keep_provenance else [])
    moving = changes.select("case_id")
    if not store_unique:
        moving, bound = moving.unionByName(repeated_keys(store)), None
    moving = moving.distinct()
    if bound <= limit if bound is not None else keysets.small_enough(moving, limit):
        keyed = F.broadcast(moving)
        changed = folded_rows(fold(store.join(keyed, "case_id", "left_semi"), changes), "after", keep_provenance)
        kept = with_provenance(store.join(keyed, "case_id", "left_anti")).select(*out_cols)
        return kept.unionByName(changed)
    return folded_rows(fold(store, changes), "after", keep_provenance)


def payload_differs(before: str, after: str) -> Column:
    """True when two candidates differ in any typed column, null equal to null,
    with the JSON columns compared as JSON values."""
    same = F.lit(True)
    for c in PAYLOAD:
        a, b = F.col(f"{before}.{c}"), F.col(f"{after}.{c}")
        if c in JSON_COLUMNS:
            # Equal text is the same value, which spares parsing it.
            same = same & (a.eqNullSafe(b) | canonical_json(a).eqNullSafe(canonical_json(b)))
        else:
            same = same & a.eqNullSafe(b)
    return ~same


def touched_fold(store: DataFrame, changes: DataFrame, bound: int | None = None) -> DataFrame:
    """``fold`` restricted to the keys that ``changes`` touch.

    The touched keys are broadcast to filter the store where it lies (``bound``
    is a known upper bound on their number, such as the batch's line count), so
    the work follows the size of the batch, not of the store.
    """
    touched = changes.select("case_id").distinct()
    return fold(keysets.keep_keys(store, touched, bound=bound), changes)


def upsert_audit(folded: DataFrame, received: Column | int, rejected: Column | int) -> DataFrame:
    """Counts for one fold: received and rejected lines, matched, modified and
    inserted keys. Only keys with records are counted."""
    touched = folded.filter(F.col("records") > 0)
    matched = F.col("before").isNotNull()
    return touched.agg(
        F.count_if(matched).alias("matched"),
        F.count_if(matched & payload_differs("before", "after")).alias("modified"),
        F.count_if(~matched).alias("inserted"),
    ).select(
        F.lit(received).cast("long").alias("received"),
        F.lit(rejected).cast("long").alias("rejected"),
        "matched",
        "modified",
        "inserted",
    )


def fold_in_batches(store: DataFrame, changes: DataFrame, batch_col: str) -> DataFrame:
    """Fold ``changes`` batch by batch, in ``batch_col`` order, into ``store``.

    Output: one row per key and batch holding its records, with ``before`` and
    ``after`` the key's row before and after that batch, plus one row per stored
    key with a null batch. ``is_last`` marks each key's last row, whose ``after``
    is the key's final row. Records are first reduced to one candidate per key
    and batch (partial aggregation), so the per-key window spans at most the
    number of batches plus one rows, however many records a key has.
    """
    # Records are reduced per key and batch first (map-side partial
    # aggregation), then the reduced rows are clustered by case_id alone, the
    # partitioning the stored side already has: the per-key window then needs
    # no shuffle of the store.
    per_batch = (
        change_candidates(changes, batch_col)
        .groupBy("case_id", batch_col)
        .agg(F.max("cand").alias("cand"), F.count(F.lit(1)).alias("records"))
        .repartition("case_id")
    )
    batch_type = per_batch.schema[batch_col].dataType
    stored = (
        stored_candidates(store)
        .groupBy("case_id")
        .agg(F.max("cand").alias("cand"))
        .select(
            "case_id",
            F.lit(None).cast(batch_type).alias(batch_col),
            "cand",
            F.lit(0).cast("long").alias("records"),
        )
    )
    w = Window.partitionBy("case_id").orderBy(F.col(batch_col).asc_nulls_first())
    return stored.unionByName(per_batch).select(
        "case_id",
        batch_col,
        "records",
        F.max("cand").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max("cand").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_last"),
    )


def batch_audit(running: DataFrame, batch_col: str) -> DataFrame:
    """Matched, modified and inserted keys per batch of a ``fold_in_batches`` result."""
    touched = running.filter(F.col(batch_col).isNotNull())
    matched = F.col("before").isNotNull()
    return touched.groupBy(batch_col).agg(
        F.count_if(matched).alias("matched"),
        F.count_if(matched & payload_differs("before", "after")).alias("modified"),
        F.count_if(~matched).alias("inserted"),
    )


def final_rows(running: DataFrame, keep_provenance: bool = False) -> DataFrame:
    """Each key's row after the last batch, from a ``fold_in_batches`` result."""
    return running.filter(F.col("is_last")).select(*_row_from("after", keep_provenance))


def fold_batches(
    store: DataFrame,
    changes: DataFrame,
    batch_col: str,
    store_unique: bool = False,
    limit: int = keysets.BROADCAST_KEYS,
    bound: int | None = None,
    keep_provenance: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Fold ``changes`` batch by batch into ``store``: (running, new store).

    ``running`` is the ``fold_in_batches`` result for the keys involved. When
    the store already holds one row per key and the changed keys number at most
    ``limit`` (``bound`` if known, such as the batch's line count, else a
    capped count), only the changed keys' stored rows are taken out
    with a broadcast semi join; every other row is kept where it lies with a
    broadcast anti join, so the store itself is never shuffled. Otherwise the
    whole store takes part in one aggregation on case_id.
    """
    touched = changes.select("case_id").distinct()
    fits = store_unique and (bound <= limit if bound is not None else keysets.small_enough(touched, limit))
    out_cols = CASE_COLUMNS + (PROVENANCE if keep_provenance else [])
    if fits:
        keyed = F.broadcast(touched)
        running = fold_in_batches(store.join(keyed, "case_id", "left_semi"), changes, batch_col)
        kept = with_provenance(store.join(keyed, "case_id", "left_anti")).select(*out_cols)
        return running, kept.unionByName(final_rows(running, keep_provenance))
    running = fold_in_batches(store, changes, batch_col)
    return running, final_rows(running, keep_provenance)
