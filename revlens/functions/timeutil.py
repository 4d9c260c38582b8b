"""Unix seconds to UTC wall-clock time, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions._util import col


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def utc_timestamp(seconds: str | Column) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of ``seconds`` after the epoch.

    Fractions are rounded to the nearest microsecond. Adding microseconds to a
    zone-less epoch keeps the result free of the session time zone.
    """
    micros = F.round(col(seconds) * F.lit(1_000_000.0)).try_cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def utc_year(seconds: str | Column) -> Column:
    """UTC calendar year of ``seconds`` after the epoch, as BIGINT."""
    return F.year(utc_timestamp(seconds)).cast("bigint")
