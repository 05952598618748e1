"""Play-time parsing and night-window predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.params import check_night_window

# A play time is exactly "yyyy-MM-dd HH:mm:ss": four-digit year, two-digit fields,
# one space, nothing before or after (no trimming, no fraction, no zone,
# no line break at the end).
PLAY_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def play_time(text: Column | str = "timestamp") -> Column:
    """Parse the play-time text into a zone-less timestamp.

    Returns NULL when the text is NULL, does not have the exact shape above, or
    names no real date and time (February 30, hour 24, second 60).  The result
    is ``TIMESTAMP_NTZ``: the wall-clock value is kept as written whatever the
    session time zone, so 02:30 on a daylight-saving day stays 02:30.
    ``try_cast`` never raises, so the job survives any text under ANSI mode.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(PLAY_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def play_hour(ts: Column | str = "ts") -> Column:
    """Wall-clock hour (0..23) of a zone-less timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(ts)


def is_night(hour: Column | str, start: int = 0, end: int = 4) -> Column:
    """True when ``hour`` lies in ``start..end`` (both inclusive); NULL for a NULL hour."""
    check_night_window(start, end)
    hour = F.col(hour) if isinstance(hour, str) else hour
    return hour.between(F.lit(start), F.lit(end))
