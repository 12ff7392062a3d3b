"""What was known when a case was opened: its agency's queue and its category's speed.

Both are counts of earlier events at the moment a case is opened, so they are
differences of running totals. Totals run over days first and over the events of one
day next: no task sorts all events of an agency, however large its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.labels import clipped_log_label
from caseflow.functions.timefmt import elapsed_hours

RECENT_DAYS = 90

WORKLOAD_COLUMNS = ["queue_cases", "recent_closed", "recent_label"]

# Decimal labels add up to the same total in any order.
_EXACT = "decimal(20,15)"

# Order of what happens at one moment: the day's carried total, closings, questions
# for the total so far, openings.
_CARRIED, _CLOSING, _ASKED, _OPENING = range(4)


def _row(measure: str, of: str, at: Column, step: int, n=0, label: Column | None = None, sign: int | None = None) -> Column:
    return F.struct(
        F.lit(measure).alias("measure"),
        F.col(of).alias("of"),
        at.alias("at"),
        F.lit(step).alias("step"),
        F.lit(n).cast("long").alias("n"),
        (F.lit(0) if label is None else label).cast(_EXACT).alias("label"),
        F.lit(sign).cast("int").alias("sign"),
    )


def workload_features(cases: DataFrame) -> DataFrame:
    """One row per case with an open time t; ``cases`` holds each case once.

    ``queue_cases``: cases of the same agency opened before t and not closed by then.
    ``recent_closed``: cases of the same category closed in the 90 days up to t after a
    positive time. ``recent_label``: mean training label of those, null without any.
    Null agencies form one group, as do null categories. Nothing that happens after t
    has an effect.
    """
    known = cases.filter(F.col("opened").isNotNull()).select(
        "case_id", "responsible_agency", "category", "opened", "closed", elapsed_hours("opened", "closed").alias("hours")
    )
    opened, closed = F.col("opened"), F.col("closed")
    # A case that closes no later than it opens never waits in the queue.
    queued = closed.isNull() | (closed > opened)
    events = F.array_compact(
        F.array(
            _row("queue", "responsible_agency", opened, _ASKED, sign=1),
            F.when(queued, _row("queue", "responsible_agency", opened, _OPENING, 1)),
            F.when(queued & closed.isNotNull(), _row("queue", "responsible_agency", closed, _CLOSING, -1)),
            _row("speed", "category", opened, _ASKED, sign=1),
            _row("speed", "category", opened - F.expr(f"INTERVAL {RECENT_DAYS} DAY"), _ASKED, sign=-1),
            F.when(F.col("hours") > 0, _row("speed", "category", closed, _CLOSING, 1, clipped_log_label("hours"))),
        )
    )
    rows = known.select("case_id", F.inline(events)).withColumn("day", F.to_date("at"))

    by_day = rows.groupBy("measure", "of", "day").agg(F.sum("n").alias("n"), F.sum("label").alias("label"))
    earlier = Window.partitionBy("measure", "of").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_day.select(
        F.lit(None).cast("long").alias("case_id"),
        "measure",
        "of",
        F.col("day").cast("timestamp_ntz").alias("at"),
        F.lit(_CARRIED).alias("step"),
        F.sum("n").over(earlier).alias("n"),
        F.sum("label").over(earlier).alias("label"),
        F.lit(None).cast("int").alias("sign"),
        "day",
    )
    so_far = Window.partitionBy("measure", "of", "day").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0)
    answers = (
        rows.unionByName(carried)
        .select("case_id", "measure", "sign", F.sum("n").over(so_far).alias("n"), F.sum("label").over(so_far).alias("label"))
        .filter(F.col("sign").isNotNull())
    )
    # Negated, not multiplied: a product of decimals would lose digits.
    signed = lambda value: F.when(F.col("sign") > 0, F.col(value)).otherwise(-F.col(value))
    total = lambda measure, value: F.sum(F.when(F.col("measure") == measure, signed(value)))
    return (
        answers.groupBy("case_id")
        .agg(total("queue", "n").alias("queue_cases"), total("speed", "n").alias("recent_closed"), total("speed", "label").alias("label"))
        .select(
            "case_id",
            "queue_cases",
            "recent_closed",
            F.when(F.col("recent_closed") > 0, F.col("label").cast("double") / F.col("recent_closed")).alias("recent_label"),
        )
    )
