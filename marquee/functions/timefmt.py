"""Time helpers that give the same answer whatever the session time zone is.

Epoch arithmetic stays in whole seconds and days, so a UTC calendar day or
hour never depends on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date_of_epoch(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_of_epoch(F.unix_seconds(ts))


def utc_month_of_epoch(seconds: Column) -> Column:
    """First day of the UTC calendar month of an epoch-seconds value."""
    return F.trunc(utc_date_of_epoch(seconds), "month")


def floor_timestamp(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_timestamp(ts, 3600)


def epoch_to_datetime(seconds: Column) -> Column:
    """Epoch seconds as 'yyyy-MM-dd HH:mm:ss' text in UTC.

    Built from the UTC date plus the second of the day so that the session
    time zone does not shift it.
    """
    secs = seconds.cast("long")
    day_secs = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return F.when(
        secs.isNotNull(),
        F.concat(
            F.date_format(utc_date_of_epoch(secs), "yyyy-MM-dd"),
            F.lit(" "),
            F.lpad(F.floor(day_secs / 3600).cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad(F.floor(F.pmod(day_secs, F.lit(3600)) / 60).cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad(F.pmod(day_secs, F.lit(60)).cast("string"), 2, "0"),
        ),
    )


def iso_utc_python(ts: Column) -> Column:
    """Timestamp as Python's ``isoformat()`` writes an aware UTC datetime.

    'YYYY-MM-DDTHH:MM:SS.ffffff+00:00', the fraction left out when it is zero.
    """
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    whole = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(utc, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).when(
        frac == "000000", F.concat(whole, F.lit("+00:00"))
    ).otherwise(F.concat(whole, F.lit("."), frac, F.lit("+00:00")))
