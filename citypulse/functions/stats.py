"""Aggregate expressions for correlation and least squares.

Pearson's r is built from the ``regr_*`` aggregates, which return null rather
than raising on a constant or one-row series, so every cell is well defined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _clamp(r: Column, lo: float, hi: float) -> Column:
    # least/greatest skip nulls, so an undefined value must stay null explicitly.
    return F.when(r.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), r)))


def pearson(x: str, y: str) -> Column:
    """Pearson correlation of columns ``x`` and ``y``; 0.0 when undefined.

    Undefined means fewer than two rows or a constant series. The value is clamped
    to [-1, 1] against rounding.
    """
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.coalesce(_clamp(r, -1.0, 1.0), F.lit(0.0))


def ols(x: str, y: str) -> dict[str, Column]:
    """Least-squares fit of ``y = intercept + slope * x`` and the squared correlation.

    slope and intercept are null with fewer than two rows or constant ``x``; r2 is
    also null when ``y`` is constant.
    """
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    slope = F.try_divide(sxy, sxx)
    intercept = F.regr_avgy(F.col(y), F.col(x)) - slope * F.regr_avgx(F.col(y), F.col(x))
    r2 = _clamp(F.try_divide(sxy * sxy, sxx * syy), 0.0, 1.0)
    return {"slope": slope, "intercept": intercept, "r2": r2}
