"""Source-to-target divergence metrics and tolerance checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt, when


def abs_ratio_pct(numerator: Column, denominator: Column) -> Column:
    """Return ``|numerator| / |denominator|`` as a percentage.

    If the denominator is zero, the result is 0% for a zero numerator and 100% otherwise.

    The division must come before the multiplication. The reverse order rounds differently, which would
    change the status of results right at a tolerance boundary.
    """
    numerator = numerator.cast("double")
    denominator = denominator.cast("double")
    return (
        when(denominator != 0, F.abs(numerator) / F.abs(denominator) * 100)
        .when(numerator == 0, 0.0)
        .otherwise(100.0)
    )


def divergence_pct(source: Column, target: Column) -> Column:
    """Return the absolute difference between target and source as an uncapped percentage of the source."""
    return abs_ratio_pct(target.cast("double") - source.cast("double"), source)


def threshold_status(exceeded: Column) -> Column:
    return when(exceeded, "flag").otherwise("pass")


def wilson_interval_pct(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval of a proportion, in percent."""
    centre = successes + z * z / 2
    margin = z * sqrt(successes / trials * (trials - successes) + z * z / 4)
    scale = 100 / (trials + z * z)
    lower_bound = when(successes == 0, 0.0).otherwise((centre - margin) * scale)
    upper_bound = when(successes == trials, 100.0).otherwise((centre + margin) * scale)
    return lower_bound, upper_bound
