"""Event time from document ids.

An audit ``_id`` is an object id: 24 hex digits whose first 8 are the creation
time in Unix seconds. Audit documents carry no other time field, so all
time-based jobs derive event time from the id. Every derivation here works on
integer seconds, so the results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_seconds(id_col: Column | str = "_id") -> Column:
    """Unix seconds encoded in the first 8 hex digits of an object id."""
    return F.conv(F.substring(_col(id_col), 1, 8), 16, 10).cast("bigint")


def event_time(id_col: Column | str = "_id") -> Column:
    """Event time of a document as a timestamp (an instant; shown in UTC)."""
    return F.timestamp_seconds(event_seconds(id_col))


def event_day(id_col: Column | str = "_id") -> Column:
    """UTC calendar date of the event time."""
    return F.date_from_unix_date(F.floor(event_seconds(id_col) / SECONDS_PER_DAY).cast("int"))


def event_hour(id_col: Column | str = "_id") -> Column:
    """Event time truncated to the start of its UTC hour."""
    secs = event_seconds(id_col)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))


def event_month(id_col: Column | str = "_id") -> Column:
    """UTC calendar month of the event time as 'YYYY-MM'."""
    return F.substring(event_day(id_col).cast("string"), 1, 7)
