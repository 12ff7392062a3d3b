"""Small column helpers: escaping, JSON comparison, null-safe row equality."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Characters escaped in popup HTML and their entities, in the order applied
# ('&' first so that entities are not escaped twice).
HTML_ENTITIES: list[tuple[str, str]] = [
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&#39;"),
]


def html_escape(col: Column | str) -> Column:
    """Escape the five HTML-special characters; nothing else changes."""
    out = as_column(col)
    for raw, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def canonical_json(col: Column | str) -> Column:
    """A comparison form of JSON text: keys sorted, numbers and spacing normalised.

    Text that is not valid JSON compares as itself.
    """
    c = as_column(col)
    return F.coalesce(F.to_json(F.try_parse_json(c)), c)


def null_safe_equal_all(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """True when every pair is equal, null equal to null."""
    out = F.lit(True)
    for a, b in zip(left, right, strict=True):
        out = out & a.eqNullSafe(b)
    return out


def is_missing(col: Column | str) -> Column:
    """Null, or NaN for a floating-point column."""
    c = as_column(col)
    return c.isNull() | F.isnan(c)


def round_half_up_ratio(total: Column, count: Column, digits: int = 1) -> Column:
    """``round(total / count, digits)`` with ties away from zero, computed exactly.

    ``total`` and ``count`` are integers. Averages of whole days are ratios of
    integers, so rounding them through a double could land on the wrong side of
    a tie; integer arithmetic cannot. Null when ``count`` is 0 or null.
    """
    scale = 10**digits
    num = total.cast("decimal(38,0)") * F.lit(2 * scale)
    den = count.cast("decimal(38,0)")
    # floor((2*scale*|t| + n) / (2n)) is |t|/n * scale rounded half up; the
    # remainder is taken off first so the decimal division is exact.
    a = F.abs(num) + den
    b = den * F.lit(2)
    mag = ((a - F.pmod(a, b)) / b).cast("long")
    signed = F.when(num < 0, -mag).otherwise(mag)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))
