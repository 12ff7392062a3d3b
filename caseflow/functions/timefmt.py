"""Wall-clock time parsing and durations, all as built-in Spark expressions.

Case times are stored as zone-less text in three fixed-width encodings. They are
parsed into ``TIMESTAMP_NTZ`` so that durations are plain wall-clock differences
and never depend on the session time zone or daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.columns import as_column

# Accepted time encodings: the store's case times, the store's load times and the
# feed's ISO text. Each is matched exactly; anything else is not a time.
_CLOCK_12H = "(0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} [AP]M"
_US_12H_RE = rf"^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} {_CLOCK_12H}\z"
_YMD_12H_RE = rf"^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} {_CLOCK_12H}\z"
_ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def _from_12h(text: Column, year: int, month: int, day: int) -> Column:
    """Wall-clock time of 12-hour text, given where its year, month and day begin.

    A cast from ISO text takes a fraction of the time of a parser for a pattern.
    """
    part = lambda start, length=2: F.substring(text, start, length)
    hour = part(12).cast("int") % 12 + F.when(part(21, 1) == "P", 12).otherwise(0)
    iso = F.concat(part(year, 4), F.lit("-"), part(month), F.lit("-"), part(day), F.lit(" "), hour.cast("string"), part(14, 6))
    return iso.try_cast("timestamp_ntz")


def parse_wallclock(col: Column | str) -> Column:
    """Parse case time text into ``TIMESTAMP_NTZ``; null for anything else.

    Accepts ``MM/dd/yyyy hh:mm:ss a``, ``yyyy/MM/dd hh:mm:ss a`` and
    ``yyyy-MM-ddTHH:mm:ss.SSS``, matched exactly (12 AM is hour 0, 12 PM hour 12).
    The shape is checked first (upper-case AM/PM, fixed widths); the cast then
    rejects impossible dates and clock values. Empty text, junk and
    impossible dates give null and never raise, also under ANSI mode.
    """
    text = as_column(col)
    return (
        F.when(text.rlike(_US_12H_RE), _from_12h(text, year=7, month=1, day=4))
        .when(text.rlike(_YMD_12H_RE), _from_12h(text, year=1, month=6, day=9))
        .when(text.rlike(_ISO_RE), text.try_cast("timestamp_ntz"))
    )


def days_between(opened: Column | str, closed: Column | str) -> Column:
    """Calendar days from the open date to the close date: 23:59 to 00:01 is 1.

    Null when either time is null; zero and negative values are kept.
    """
    return F.datediff(F.to_date(as_column(closed)), F.to_date(as_column(opened)))


def elapsed_hours(opened: Column | str, closed: Column | str) -> Column:
    """Whole elapsed wall-clock seconds from open to close, divided by 3600."""
    # Subtracting zone-less times never passes through the session's time zone.
    elapsed = as_column(closed) - as_column(opened)
    part = lambda unit: F.extract(F.lit(unit), elapsed).cast("long")
    secs = ((part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")) * 60 + part("SECOND")
    return secs.cast("double") / F.lit(3600.0)


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour 0-23, day of week (1 = Sunday), month and year of a timestamp."""
    t = as_column(ts)
    return {
        "hour_of_day": F.hour(t),
        "day_of_week": F.dayofweek(t),
        "month": F.month(t),
        "year": F.year(t),
    }


def day_range(day: str) -> tuple[Column, Column]:
    """Midnight of ``day`` (``yyyy-MM-dd``) and of the next day, as NTZ literals."""
    start = F.to_timestamp_ntz(F.lit(day + " 00:00:00"))
    return start, start + F.expr("INTERVAL 1 DAY")
