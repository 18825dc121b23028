"""UTC calendar helpers; the session time zone is pinned to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(c) -> Column:
    """'yyyy-MM-dd' of a timestamp in UTC."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def utc_hour(c) -> Column:
    """Hour 0-23 of a timestamp in UTC, as bigint."""
    return F.hour(_col(c)).cast("bigint")


def utc_bucket(c, unit: str) -> Column:
    """Start of the UTC day, hour, week or month containing the timestamp."""
    return F.date_trunc(unit, _col(c))
