"""Time parsing and formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local date-time with a 'T'; seconds and a fraction of up to nine
# digits are optional.
ISO_LOCAL_T = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"

# Day, English month abbreviation, year, 12-hour clock with AM/PM.
LABEL_PATTERN = "dd-MMM-yyyy hh:mm a"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_iso_local(col: Column | str) -> Column:
    """ISO local time text with a 'T' to ``timestamp_ntz``; anything else null.

    The regex guard keeps text with a space, a zone suffix or a bare date
    out: a plain cast would accept those.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_LOCAL_T), c.try_cast("timestamp_ntz"))


def parse_iso_instant(col: Column | str) -> Column:
    """ISO-8601 text with ``Z`` or an offset to an instant; else null."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})\z")
    return F.when(ok, c.try_cast("timestamp"))


def epoch_seconds_ntz(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp (floor)."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), c)
    return F.floor(micros / F.lit(1_000_000))


def local_label(col: Column | str, zone: str = "Asia/Kolkata") -> Column:
    """An instant as local wall time in ``zone``, e.g. ``01-Jan-2025 03:30 PM``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(F.from_utc_timestamp(c, zone), LABEL_PATTERN)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour periods from ``start`` to ``end`` (calendar-free)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor(F.timestamp_diff("SECOND", s, e) / F.lit(86400)).cast("bigint")
