"""Reusable column expressions.

Everything here returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so it stays inside whole-stage code generation and behaves the same
with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements stored in tenths of a degree Celsius in the archive.
SCALED_ELEMENTS = ("TMAX", "TMIN", "TAVG")
# Elements that make up the combined daily table.
KEY_ELEMENTS = ("TMAX", "TMIN", "PRCP")
# A day is unusual when its maximum temperature is more than this many degrees
# from the baseline mean.
ANOMALY_THRESHOLD = 3.0
# Zone used to localise live readings when no better zone is known.
DEFAULT_ZONE = "America/New_York"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, carriage returns)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strict_int(c: Column | str) -> Column:
    """Text holding an optionally signed integer as INT, else null.

    Surrounding white space is ignored; decimals, junk and overflow give null.
    ``try_cast`` has these semantics with ANSI mode on or off.
    """
    return _col(c).try_cast("int")


def clean_double(c: Column | str) -> Column:
    """A double with NaN turned into null."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Numeric text truncated toward zero; junk, NaN, infinities and overflow give null.

    ``'7'``, ``' 7'``, ``'7.0'`` and ``'7.9'`` all give 7.
    """
    return _col(c).try_cast("double").try_cast("int")


def int_part(df_dtypes: dict[str, str], name: str) -> Column:
    """Column ``name`` as INT: integers pass through, text is parsed with :func:`lenient_int`."""
    dtype = df_dtypes.get(name)
    if dtype in ("int", "smallint", "tinyint"):
        return F.col(name)
    if dtype in ("bigint", "double", "float") or (dtype or "").startswith("decimal"):
        return F.col(name).try_cast("double").try_cast("int")
    return lenient_int(name)


def path_partition(path: Column | str, name: str) -> Column:
    """The integer value of a ``name=value`` folder in a file path, else null.

    ``__HIVE_DEFAULT_PARTITION__`` and other non-integer values give null.
    """
    return F.regexp_extract(_col(path), rf"(?:^|/){name}=([^/]*)", 1).try_cast("int")


def calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """DATE of the parts, or null when they do not form a real calendar date."""
    return F.try_make_timestamp_ntz(
        _col(year), _col(month), _col(day), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def days_in_month(year: Column | str, month: Column | str) -> Column:
    """Number of calendar days in a month (29 for February of leap years)."""
    return F.dayofmonth(F.last_day(calendar_date(year, month, F.lit(1))))


def anomaly_flag(
    value: Column | str, mean: Column | str, threshold: float = ANOMALY_THRESHOLD
) -> Column:
    """'Above', 'Average' or 'Below' for a value against a baseline mean.

    The departure is rounded to 9 decimals before the strict comparison, so a
    departure of exactly the threshold is 'Average' regardless of binary
    rounding in the mean. A missing value or mean gives null.
    """
    v, m = _col(value), _col(mean)
    d = F.round(v - m, 9)
    return (
        F.when(v.isNull() | m.isNull(), F.lit(None).cast("string"))
        .when(d > threshold, F.lit("Above"))
        .when(d < -threshold, F.lit("Below"))
        .otherwise(F.lit("Average"))
    )


def localize_utc(ts_utc: Column | str, zone: Column | str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a zone-less UTC timestamp, zone dropped."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, _col(ts_utc))


def ntz_to_timestamp(ts_utc: Column | str) -> Column:
    """A zone-less UTC time as a TIMESTAMP instant, independent of the session zone."""
    t = _col(ts_utc)
    return F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
        F.second(t).cast("decimal(8,6)"), F.lit("UTC"),
    )


def ntz_epoch_seconds(ts_utc: Column | str) -> Column:
    """Seconds since the epoch of a zone-less UTC time."""
    return F.unix_seconds(ntz_to_timestamp(ts_utc))
