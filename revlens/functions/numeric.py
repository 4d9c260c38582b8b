"""Numeric helpers: rounding half away from zero and guarded correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions._util import col


def round_mean_half_away(total: str | Column, count: str | Column, digits: int) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``digits`` decimals.

    Computed as ``sign(s) * floor(abs(s) * 10^d / c + 0.5) / 10^d`` in double
    precision, which is how the project's ratings and centroids are defined.
    Null when ``count`` is 0 or null.
    """
    s, c = col(total), col(count)
    scale = float(10**digits)
    return F.when(
        c > 0, F.signum(s) * F.floor(F.abs(s) * F.lit(scale) / c + F.lit(0.5)) / F.lit(scale)
    )


def round_half_away(value: str | Column, digits: int) -> Column:
    """A double rounded half away from zero to ``digits`` decimals."""
    return round_mean_half_away(value, F.lit(1), digits)


def clamp_unit(r: str | Column) -> Column:
    """Clamp a coefficient into [-1, 1] against rounding drift; null stays null."""
    r = col(r)
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Aggregate: Pearson's r with population moments.

    Null for fewer than two rows or zero variance on either side; Spark's
    ``corr`` raises on a constant column under ANSI mode instead.
    """
    x, y = col(x), col(y)
    return clamp_unit(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))
