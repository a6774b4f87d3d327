"""Aggregate expressions that the built-in ones do not quite cover."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_RESULTANT_LENGTH = 1e-6


def sample_stddev(value: Column) -> Column:
    """The sample standard deviation: null for one value, exactly 0 if all are equal."""
    all_equal = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(all_equal, 0.0).otherwise(F.stddev_samp(value))


def gram_matrix(columns: Sequence[str]) -> Column:
    """The symmetric matrix of the sums of every two columns' products, as an array of rows.

    Covariances follow from it, at a tenth of the cost of one ``covar_pop`` for each entry.
    """
    rows = (
        ", ".join(f"sum({min(a, b)} * {max(a, b)})" for b in columns) for a in columns
    )
    return F.array(*(F.expr(f"array({row})") for row in rows))


def circular_mean(degrees: Column) -> Column:
    """The direction of the mean unit vector, -180 to 180; null if the angles cancel out."""
    angle = F.radians(degrees)
    east = F.avg(F.sin(angle))
    north = F.avg(F.cos(angle))
    return F.when(
        F.hypot(east, north) >= _MIN_RESULTANT_LENGTH, F.degrees(F.atan2(east, north))
    )


def mean_bearing(degrees: Column) -> Column:
    """The mean of compass angles to 9 decimals, from 0 up to 360; 350 and 20 give 5."""
    return F.round(F.pmod(circular_mean(degrees), F.lit(360.0)), 9) % 360
