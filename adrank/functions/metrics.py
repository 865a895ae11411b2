"""Metric expressions: click-through rate and its confidence bound."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator))


def ctr(clicks: Column | str = "clicks", impressions: Column | str = "impressions") -> Column:
    """Click-through rate: clicks over impressions, uncapped, 0.0 without clicks.

    Only used where impressions >= 1, so the division is always defined.
    """
    return F.coalesce(_c(clicks), F.lit(0)).cast("double") / _c(impressions)


def wilson_lower_bound(clicks: Column | str, impressions: Column | str,
                       z: float = 1.96) -> Column:
    """Lower bound of the Wilson score interval of a click rate.

    ``p`` is capped at 1 because repeated clicks can outnumber impressions.
    Few impressions widen the interval, so a product seen twice with one
    click ranks below one seen a thousand times with 400 clicks.
    """
    n = _c(impressions).cast("double")
    p = F.least(_c(clicks).cast("double") / n, F.lit(1.0))
    z2 = z * z
    centre = p + F.lit(z2) / (F.lit(2.0) * n)
    spread = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z2) / (F.lit(4.0) * n * n))
    return (centre - spread) / (F.lit(1.0) + F.lit(z2) / n)
