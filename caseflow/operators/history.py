"""Every known version of each case, with the time span in which it was current.

A case has one version for each distinct ``updated`` value among its stored rows and
change records; a missing value is the oldest. Rows that share it are ranked as in the
upsert fold (see ``caseflow.operators.upsert``), so the last version is the row that the
upsert keeps, and a re-delivered or late record changes nothing that it doesn't add.

A history table keeps the rank of each version beside it. A later batch of changes then
extends the table, and only the cases it names are numbered anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators import keysets, upsert

DETAILS = ["status", "opened", "closed", "responsible_agency"]
HISTORY_COLUMNS = ["case_id", "version", "valid_from", "valid_to", *DETAILS]
# What a later batch needs to rank its records against a version.
RANKED_COLUMNS = [*HISTORY_COLUMNS, *upsert.PROVENANCE]


def _candidates(rows: DataFrame, from_change: int | None = None) -> DataFrame:
    """Rows under the history's names; plain rows are marked as stored or changed."""
    if from_change is not None:
        body = F.col("body") if from_change else F.lit(None).cast("string")
        rows = rows.withColumns({"valid_from": F.col("updated"), "from_change": F.lit(from_change), "change_body": body})
    return rows.select("case_id", "valid_from", *upsert.PROVENANCE, *DETAILS)


def _numbered(candidates: DataFrame) -> DataFrame:
    """One version per case and time, numbered by time; the greatest candidate wins."""
    ranked = F.struct(*upsert.PROVENANCE, *DETAILS)
    best = candidates.groupBy("case_id", "valid_from").agg(F.max(ranked).alias("w"))
    # At most one row per case and second of change is left.
    by_time = Window.partitionBy("case_id").orderBy(F.asc_nulls_first("valid_from"))
    return best.select(
        "case_id",
        F.row_number().over(by_time).alias("version"),
        "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
        *[F.col(f"w.{c}").alias(c) for c in DETAILS + upsert.PROVENANCE],
    )


def _stored_versions(rows: DataFrame) -> DataFrame:
    """One stored row per case and ``updated``: the greatest, column by column."""
    best = upsert.stored_candidates(rows).groupBy("case_id", "cand._updated").agg(F.max("cand").alias("w"))
    return _candidates(best.select("case_id", F.col("w._updated").alias("updated"), *[f"w.{c}" for c in DETAILS]), upsert.STORED)


def case_history(store: DataFrame, changes: DataFrame, limit: int = keysets.BROADCAST_KEYS) -> DataFrame:
    """All versions found in typed store rows (stale copies included) and valid changes.

    Columns: ``RANKED_COLUMNS``. Most cases have one stored row and no change: they are
    version 1 where they lie. Only rows of repeated or changed keys are shuffled, or all
    rows if there are more than ``limit`` such keys.
    """
    moving = changes.select("case_id").unionByName(upsert.repeated_keys(store)).distinct()
    if not keysets.small_enough(moving, limit):
        return _numbered(_stored_versions(store).unionByName(_candidates(changes, upsert.CHANGE)))
    keys = F.broadcast(moving)
    several = _stored_versions(store.join(keys, "case_id", "left_semi")).unionByName(_candidates(changes, upsert.CHANGE))
    alone = _candidates(store.join(keys, "case_id", "left_anti"), upsert.STORED)
    first = alone.withColumns({"version": F.lit(1), "valid_to": F.lit(None).cast("timestamp_ntz")})
    return first.select(*RANKED_COLUMNS).unionByName(_numbered(several).select(*RANKED_COLUMNS))


def extend_history(history: DataFrame, changes: DataFrame, limit: int = keysets.BROADCAST_KEYS) -> DataFrame:
    """``history`` with the versions that a later batch of valid changes adds.

    Cases that the batch doesn't name stay where they lie. The result equals the history
    of all batches at once, in any order and however often a batch is applied.
    """
    keys = changes.select("case_id").distinct()
    if keysets.small_enough(keys, limit):
        keys = F.broadcast(keys)
    touched = _candidates(history.join(keys, "case_id", "left_semi")).unionByName(_candidates(changes, upsert.CHANGE))
    kept = history.join(keys, "case_id", "left_anti").select(*RANKED_COLUMNS)
    return kept.unionByName(_numbered(touched).select(*RANKED_COLUMNS))
