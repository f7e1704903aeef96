"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.columns import ColumnOrName, as_column

_SECONDS_PER_DAY = 86400


def utc_hour(ts: ColumnOrName) -> Column:
    """The start of a timestamp's UTC hour, whatever ``spark.sql.session.timeZone`` is."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(as_column(ts)) / F.lit(3600)) * 3600)


def utc_day(ts: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    days = F.floor(F.unix_seconds(as_column(ts)) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
