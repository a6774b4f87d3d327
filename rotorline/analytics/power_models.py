"""Models for a turbine's expected power and its minute-ahead power forecast."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.analytics.periods import consecutive_minutes
from rotorline.functions import clock
from rotorline.functions.numbers import clamp
from rotorline.operators.domains import Domains
from rotorline.operators.series import get_latest_versions
from rotorline.workspace import materialize, materialize_lookup

_CURVE_INTERVALS = 46
_CORRECTION_KEYS = (("knot", "pitch_class"), ("turbine_id",))
# Pseudo-count of the prior that shrinks each correction factor towards 1.
_PRIOR_READINGS = 3

_FORECAST_FEATURES = ("last_power", "first_power")
_FORECAST_RIDGE = 0.01


@dataclass(frozen=True)
class ExpectedPower:
    """Fleet power curve with multiplicative corrections per wind/pitch bin and per turbine.

    The pitch factor captures curtailment and stops; the turbine factor captures size and wear.
    """

    domains: Domains
    curve: Sequence[float]
    factors: Sequence[DataFrame] = ()

    @classmethod
    def fit(cls, training: DataFrame, domains: Domains) -> "ExpectedPower":
        """Fit the model in a single pass. Rows must have wind_speed and power in range."""
        bin_stats = materialize(
            _with_operating_conditions(training, domains)
            .groupBy("turbine_id", "knot", "pitch_class")
            .agg(
                F.count("*").alias("readings"),
                F.avg("wind_speed").alias("wind_speed"),
                F.avg("power").alias("power"),
            )
        )
        reading_count = F.sum("readings")

        def weighted_mean(column: str) -> Column:
            return F.sum(F.col("readings") * F.col(column)) / reading_count

        # Safe to collect: there is at most one row per knot.
        points = sorted(
            bin_stats.groupBy("knot")
            .agg(weighted_mean("wind_speed"), weighted_mean("power"))
            .collect()
        )
        _, wind_speeds, powers = zip(
            *points or [(0, 0.0, np.mean(domains.bounds["power"]))]
        )
        knots = np.linspace(*domains.bounds["wind_speed"], _CURVE_INTERVALS + 1)
        model = cls(domains, np.interp(knots, wind_speeds, powers).tolist())

        ratio = F.try_divide(weighted_mean("power"), weighted_mean("predicted_power"))
        factor = (ratio * reading_count + _PRIOR_READINGS) / (
            reading_count + _PRIOR_READINGS
        )
        for keys in _CORRECTION_KEYS:
            factor_lookup = (
                model._apply(bin_stats).groupBy(*keys).agg(factor.alias("factor"))
            )
            model = cls(
                domains,
                model.curve,
                (*model.factors, materialize_lookup(factor_lookup)),
            )
        return model

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add ``predicted_power`` to rows with wind_speed in range. Other inputs may be missing."""
        predictions = self._apply(_with_operating_conditions(readings, self.domains))
        return predictions.select(*readings.columns, "predicted_power")

    def _apply(self, df: DataFrame) -> DataFrame:
        position = _curve_position(self.domains)
        curve = F.lit(list(self.curve))
        left = clamp(F.floor(position), 0, _CURVE_INTERVALS - 1).cast("int")
        interpolated = curve[left] + (curve[left + 1] - curve[left]) * (position - left)
        df = df.withColumn("predicted_power", interpolated)
        predicted = F.col("predicted_power")
        for keys, factor_lookup in zip(_CORRECTION_KEYS, self.factors):
            corrected = predicted * F.coalesce("factor", F.lit(1.0))
            df = df.join(factor_lookup, list(keys), "left")
            df = df.withColumn("predicted_power", corrected).drop("factor")
        return df.withColumn(
            "predicted_power", clamp(predicted, *self.domains.bounds["power"])
        )


def score_expected_power(readings: DataFrame, domains: Domains) -> DataFrame:
    """Predict power for every usable reading, holding out every fifth minute from training."""
    metrics = ("wind_speed", "power", "blade_pitch_angle")
    is_held_out = clock.period_index("ts", clock.MINUTE) % 5 == 0
    samples = materialize(
        get_latest_versions(readings, *metrics)
        .filter(domains.in_range("wind_speed", "power"))
        .select("id", "turbine_id", *metrics, is_held_out.alias("held_out"))
    )
    model = ExpectedPower.fit(samples.filter(~F.col("held_out")), domains)
    return model.predict(samples).select(
        "id", "turbine_id", "held_out", "power", "predicted_power"
    )


def forecast_minute_ahead_power(
    readings: DataFrame, domains: Domains, train_until: datetime
) -> DataFrame:
    """Forecast each turbine's mean power for every minute from ``train_until`` on.

    Wind is autocorrelated, so a minute's last power reading predicts the next minute better than
    its mean does. The feature weights are fitted by ridge regression on the earlier minutes.
    """
    samples = materialize(consecutive_minutes(readings, domains))
    is_training = F.col("minute_start") < clock.timestamp_literal(train_until)
    actual = F.col("mean_power")
    previous = F.col("previous.mean_power")
    features = [F.col("previous")[name] - previous for name in _FORECAST_FEATURES]
    weights = _fit_ridge_weights(
        samples.filter(is_training), features, actual - previous
    )
    forecast = sum(
        (feature * weight for feature, weight in zip(features, weights)), previous
    )
    return samples.filter(~is_training).select(
        "turbine_id",
        "minute_start",
        actual.alias("actual_power"),
        previous.alias("previous_power"),
        clamp(forecast, *domains.bounds["power"]).alias("forecast_power"),
    )


def _curve_position(domains: Domains) -> Column:
    low, high = domains.bounds["wind_speed"]
    return (F.col("wind_speed") - low) * (_CURVE_INTERVALS / (high - low))


def _with_operating_conditions(df: DataFrame, domains: Domains) -> DataFrame:
    """Add the nearest ``knot`` and a ``pitch_class`` bin, which is narrower at small angles."""
    pitch = domains.masked("blade_pitch_angle") - domains.bounds["blade_pitch_angle"][0]
    return df.withColumns(
        {
            "knot": F.rint(_curve_position(domains)),
            "pitch_class": F.floor(F.sqrt(pitch / 2)),
        }
    )


def _fit_ridge_weights(
    df: DataFrame, features: Sequence[Column], target: Column
) -> list[float]:
    """Aggregate the normal equations in Spark and solve them. Empty input gives zero weights."""
    sums = df.agg(
        *(F.sum(a * b) for a in features for b in (*features, target))
    ).first()
    equations = np.array([value or 0.0 for value in sums]).reshape(len(features), -1)
    gram = equations[:, :-1] * (1 + _FORECAST_RIDGE * np.eye(len(features)))
    return np.linalg.lstsq(gram, equations[:, -1])[0].tolist()
