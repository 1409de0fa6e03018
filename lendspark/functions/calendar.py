"""Calendar fields of event instants, taken in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_time(col) -> Column:
    """The instant's UTC wall-clock time: ``to_date``, ``year`` or ``quarter`` of it
    give the UTC calendar fields even when the session time zone is not UTC."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_utc_timestamp(c, F.current_timezone())


def utc_date(col) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_time(col))
