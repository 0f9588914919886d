"""Date and time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _local_micros(ts: Column | str, tz: Column | str) -> Column:
    """Microseconds of the local wall-clock time; ``tz`` is a column (or its name)."""
    return F.unix_micros(F.from_utc_timestamp(_c(ts), _c(tz)))


def local_date(ts: Column | str, tz: Column | str) -> Column:
    """Calendar date of an instant read in time zone ``tz``; pass ``F.lit(zone)`` for a fixed zone."""
    return F.date_from_unix_date(F.floor(_local_micros(ts, tz) / _DAY_MICROS).cast("int"))


def local_time_of_day_micros(ts: Column | str, tz: Column | str) -> Column:
    """Microseconds since local midnight of an instant read in time zone ``tz``."""
    return F.pmod(_local_micros(ts, tz), F.lit(_DAY_MICROS))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / _DAY_MICROS).cast("int"))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Hours from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(3_600_000_000.0)
