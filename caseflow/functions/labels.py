"""Training label and reproducible sampling keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.columns import as_column

# Durations are clipped at one year (in hours) before taking the log.
HOURS_CAP = 8760.0


def clipped_log_label(hours: Column | str, cap: float = HOURS_CAP) -> Column:
    """``ln(1 + min(hours, cap))``; null when hours is null or at most -1.

    ``least`` alone would skip a null and label an open case with the cap, so
    the null guard is explicit.
    """
    h = as_column(hours)
    return F.when(h.isNotNull() & (h > F.lit(-1.0)), F.log1p(F.least(h, F.lit(float(cap)))))


def unit_hash(key: Column | str, seed: int) -> Column:
    """A uniform draw in [0, 1) fixed by the key and seed alone.

    Equal keys always get equal draws, on any partitioning, so repeated rows
    share their fate in a sample.
    """
    h = F.xxhash64(as_column(key), F.lit(seed))
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
