"""Row-level expressions that derive flight attributes from the named columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from airlag.conventions import (
    AFTERNOON,
    DELAY_THRESHOLD,
    LONG_HAUL,
    MEDIUM_HAUL,
    MORNING,
    NIGHT,
    SHORT_HAUL,
    SMALL_HOURS,
    UNKNOWN_PERIOD,
)


def clock_minutes(clock: str) -> Column:
    """Convert a numeric HHMM time to minutes since midnight, or null if invalid.

    Both 0 and 2400 mean midnight. Fractional values are truncated.
    """
    hhmm = f"try_cast({clock} AS BIGINT)"
    return expr(f"""CASE WHEN {hhmm} >= 0 AND {hhmm} <= 2400 AND {hhmm} % 100 < 60
                 THEN DOUBLE({hhmm} DIV 100 % 24 * 60 + {hhmm} % 100) END""")


def text_clock_minutes(clock: str) -> Column:
    """Apply :func:`clock_minutes` to an HHMM string such as ``0930``; non-numeric input returns null."""
    return clock_minutes(f"try_cast({clock} AS DOUBLE)")


def day_period(minutes: str) -> Column:
    """Bucket minutes since midnight into six-hour periods. Out-of-range values map to night."""
    return expr(f"""CASE WHEN {minutes} IS NULL THEN '{UNKNOWN_PERIOD}'
                 WHEN {minutes} >= 1080 OR {minutes} < 0 THEN '{NIGHT}'
                 WHEN {minutes} >= 720 THEN '{AFTERNOON}'
                 WHEN {minutes} >= 360 THEN '{MORNING}'
                 ELSE '{SMALL_HOURS}' END""")


def distance_band(miles: str) -> Column:
    """Bucket distance into short (<= 500 miles), medium (<= 1,500) or long haul, preserving nulls."""
    return expr(f"""CASE WHEN {miles} <= 500 THEN '{SHORT_HAUL}'
                 WHEN {miles} <= 1500 THEN '{MEDIUM_HAUL}'
                 WHEN {miles} > 1500 THEN '{LONG_HAUL}' END""")


def route_key(origin: str, destination: str) -> Column:
    """Build a directional route key such as ``JFK-LAX``, or null if either airport is null."""
    return expr(f"{origin} || '-' || {destination}")


def late_flag(delay: str, threshold: float = DELAY_THRESHOLD) -> Column:
    """Return 1 if the delay exceeds the threshold, otherwise 0 (including for null delays)."""
    return expr(f"if({delay} > {threshold}, 1, 0)")


def is_flag_unset(flag: str) -> Column:
    """Check whether a cancelled or diverted flag is 0 or null."""
    return expr(f"{flag} IS NULL OR {flag} = 0")


def calendar_date(year: str, month: str, day: str) -> Column:
    """Build a date from year, month and day, or null if it is invalid or outside years 1 to 9999."""
    date_parts = ", ".join(f"try_cast({part} AS INT)" for part in (year, month, day))
    return expr(
        f"if({year} BETWEEN 1 AND 9999, DATE(try_make_timestamp_ntz({date_parts}, 0, 0, 0)), NULL)"
    )
