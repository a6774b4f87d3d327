"""Conversions between doubles and decimal strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorline.functions.text import full_match

DECIMAL = r"(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|-?+Infinity)"

_ROUNDING_TOLERANCE = 1e-5


def parse_decimal(text: Column) -> Column:
    """Parse a double, or return null. Unlike a cast, this rejects ``1.5d``, ``inf`` and `` 1``."""
    return F.when(full_match(text, DECIMAL), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range ``low``..``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero, with a tolerance for floating-point error.

    A mean of 32 readings can be an exact tie. With ``round``, the rounding direction would then
    depend on the summation order.
    """
    scaled = value * 10.0**decimals
    return (
        F.rint(scaled + F.signum(scaled) * _ROUNDING_TOLERANCE) / 10.0**decimals + 0.0
    )


def plain_decimal(value: Column) -> Column:
    """Return the shortest decimal string that round-trips, with no exponent or trailing ``.0``."""
    text = value.cast("string")
    return F.when(text.contains("E"), _format_plain_decimal(value)).otherwise(
        F.regexp_replace(text, r"\.0\z", "")
    )


def _format_plain_decimal(value: Column) -> Column:
    """Return plain notation for a value Java prints with an exponent and possibly excess digits."""
    magnitude = F.abs(value)
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda decimals: F.printf(F.format_string("%%.%de", decimals), magnitude),
    )
    exact_matches = F.filter(candidates, lambda text: text.cast("double") == magnitude)
    shortest = F.get(
        F.transform(F.slice(exact_matches, 1, 1), _expand_scientific_notation), 0
    )
    return F.concat(F.when(value < 0, "-").otherwise(""), shortest)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    decimal_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    return (
        F.when(
            decimal_pos <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits),
        )
        .when(decimal_pos >= F.length(digits), F.rpad(digits, decimal_pos, "0"))
        .otherwise(F.overlay(digits, F.lit("."), decimal_pos + 1, 0))
    )
