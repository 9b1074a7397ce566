"""Exact decimal rounding of integer ratios and percentage text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals.

    Both inputs are non-negative integer columns. The rounding is done in integer
    arithmetic (``floor((2 * 10^s * n + d) / (2 * d)) / 10^s``), so ``23 / 40`` gives
    0.58 exactly as the rational 0.575 rounds, whatever the binary form of the
    quotient. NULL when the denominator is 0 or NULL.
    """
    factor = 10 ** scale
    num = numerator.cast("long") * (2 * factor) + denominator.cast("long")
    den = denominator.cast("long") * 2
    floored = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(denominator > 0, floored / F.lit(float(factor)))


def percent_text(value: Column) -> Column:
    """A share such as 12.5 written as ``12.5%``: shortest decimal text, at least one
    digit after the point, then a percent sign. NULL stays NULL."""
    return F.concat(value.cast("string"), F.lit("%"))
