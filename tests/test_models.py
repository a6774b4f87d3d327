"""Test fits, estimates and models against brute-force implementations and held-out readings."""

import itertools
import random
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rotorline.analytics import (
    channels,
    condition,
    power_curves,
    power_models,
    regimes,
    wind,
)
from rotorline.operators.domains import Domains
from rotorline.plans import analysis
from rotorline.plans.statements import with_shared_views
from rotorline.schema import METRICS
from rotorline.sources.dataset import Dataset
from tests import samples
from tests.comparing import assert_same_rows, collect_records, collect_rows, run_sql
from tests.samples import BOUNDS, NOON, add_seconds, make_event


@pytest.fixture(params=["recorded_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_valid_readings(data_dir: str, *required_columns: str) -> pd.DataFrame:
    """Return the latest readings whose required columns are all non-null and in range."""
    readings = run_sql(
        with_shared_views("SELECT * FROM plausible_readings"), data_dir
    ).to_pandas()
    return readings.dropna(subset=list(required_columns))


def create_regular_readings(spark, turbine_id="Turbine_1", **metrics):
    rows = (dict(zip(metrics, values)) for values in zip(*metrics.values()))
    events = (
        make_event(turbine_id, add_seconds(NOON, 8 * i), **row)
        for i, row in enumerate(rows)
    )
    return samples.readings(spark, events)


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_clipped_stats(powers: np.ndarray) -> tuple:
    inliers, iterations = powers, 0
    while inliers.min() < inliers.max():
        is_inlier = np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
        if is_inlier.all():
            break
        inliers = inliers[is_inlier]
        iterations = iterations + 1
    return (
        len(powers),
        len(inliers),
        iterations,
        *map(float, (inliers.mean(), inliers.min(), inliers.max())),
    )


def test_weibull_fits_solve_likelihood_equations(spark, data_dir):
    speeds = (
        read_valid_readings(data_dir, "site_id", "wind_speed")
        .groupby("turbine_id")
        .wind_speed
    )
    fits = collect_records(analysis.wind_weibull_fit(spark, data_dir))
    assert len(fits) == (speeds.size() >= 30).sum() > 0
    for fit in fits:
        x = speeds.get_group(fit["turbine_id"]).to_numpy()
        shape = fit["weibull_shape"]
        assert (fit["readings"], fit["mean_speed"]) == (len(x), pytest.approx(x.mean()))
        gradient = (
            1 / shape + np.log(x).mean() - np.average(np.log(x), weights=x**shape)
        )
        assert abs(gradient) < 1e-9 or (shape == 50 and gradient > 0)
        assert fit["weibull_scale"] ** shape == pytest.approx(
            (x**shape).mean(), rel=1e-9
        )


def test_constant_wind_speed_yields_maximum_weibull_shape(spark, domains):
    readings = create_regular_readings(spark, wind_speed=[7.3] * 30)
    fits = wind.fit_weibull_distributions(
        readings, samples.create_df(spark, "turbine_roster"), domains
    )
    assert collect_rows(fits.select("weibull_shape", "weibull_scale")) == [(50.0, 7.3)]


def test_sigma_clipping_matches_brute_force(spark, data_dir):
    readings = run_sql(
        with_shared_views("SELECT * FROM binned_readings"), data_dir
    ).to_pandas()
    expected = [
        (turbine_id, float(wind_bin), *compute_clipped_stats(powers.to_numpy()))
        for (turbine_id, wind_bin), powers in readings.groupby(
            ["turbine_id", "wind_bin"]
        ).power
    ]
    assert_same_rows(analysis.power_curve_outlier_clipping(spark, data_dir), expected)


def test_sigma_clipping_is_exact_below_bucket_resolution(spark, domains):
    rng = random.Random(8)
    powers = [700 + rng.uniform(0, 1e-5) for _ in range(60)] + [
        700.0001,
        700.002,
        900.0,
    ]
    curve = power_curves.compute_sigma_clipped_curves(
        create_regular_readings(spark, power=powers), domains
    )
    expected = compute_clipped_stats(np.array(powers))
    assert expected[2] == 3
    assert_same_rows(curve.drop("turbine_id", "wind_bin"), [expected])


def test_change_points_minimize_segmentation_cost(spark, data_dir):
    readings = read_valid_readings(data_dir, "site_id", "bearing_temp")
    readings["day"] = readings.ts.dt.tz_convert("UTC").dt.date
    means = readings.groupby(["site_id", "day", "turbine_id"]).bearing_temp.mean()
    offsets = means - means.groupby(["site_id", "day"]).transform("median")
    segments = as_pandas(analysis.sensor_change_points(spark, data_dir)).sort_values(
        "first_day"
    )
    assert segments.turbine_id.duplicated().any()

    def compute_cost(values: np.ndarray, change_points) -> float:
        return sum(
            segment.var() * len(segment) + 20
            for segment in np.split(values, change_points)
        )

    for turbine_id, series in offsets.groupby("turbine_id"):
        values, turbine_segments = (
            series.to_numpy(),
            segments[segments.turbine_id == turbine_id],
        )
        min_costs = [0.0]
        for end in range(1, len(values) + 1):
            min_costs.append(
                min(
                    min_costs[start] + compute_cost(values[start:end], [])
                    for start in range(end)
                )
            )
        *change_points, total_days = turbine_segments.day_count.cumsum()
        assert total_days == len(values) and compute_cost(
            values, change_points
        ) == pytest.approx(min_costs[-1], abs=1e-6)
        days = np.split(series.index.get_level_values("day").to_numpy(), change_points)
        assert list(zip(turbine_segments.first_day, turbine_segments.last_day)) == [
            (segment[0], segment[-1]) for segment in days
        ]
        segment_means = [segment.mean() for segment in np.split(values, change_points)]
        assert list(turbine_segments.mean_offset) == pytest.approx(
            segment_means, abs=1e-8
        )


def test_anomaly_scores_are_mahalanobis_distances(spark, data_dir):
    metrics = list(condition.ANOMALY_METRICS)
    expected = []
    for site_id, readings in read_valid_readings(data_dir, "site_id", *metrics).groupby(
        "site_id"
    ):
        if len(readings) >= 30:
            deviations = (readings[metrics] - readings[metrics].mean()).to_numpy()
            inverse_cov = np.linalg.inv(
                np.cov(deviations.T) + 0.01 * np.eye(len(metrics))
            )
            scores = (deviations @ inverse_cov * deviations).sum(axis=1).tolist()
            expected += [
                (row_id, int(site_id), turbine_id, score, score > 30)
                for row_id, turbine_id, score in zip(
                    readings.id, readings.turbine_id, scores
                )
            ]
    assert_same_rows(analysis.multivariate_anomaly_scores(spark, data_dir), expected)


def test_gearbox_regression_has_zero_rmse_on_linear_data(spark, domains):
    rng = random.Random(9)
    powers = [round(rng.uniform(100, 1400), 2) for _ in range(40)]
    air_temps = [round(rng.uniform(-20, 30), 2) for _ in range(40)]
    sump_temps = [40 + p / 30 + a / 3 for p, a in zip(powers, air_temps)]
    air_temps_by_turbine = {
        "fits": air_temps,
        "constant": [1.1] * 40,
        "collinear": [p / 50 for p in powers],
        "too_few": air_temps[:19],
    }
    readings = [
        create_regular_readings(
            spark,
            name,
            power=powers,
            ambient_air_temp=temps,
            gearbox_sump_temp=sump_temps,
        )
        for name, temps in air_temps_by_turbine.items()
    ]
    all_readings = readings[0].union(readings[1]).union(readings[2]).union(readings[3])
    monthly_residuals = condition.compute_gearbox_residuals(
        all_readings, domains, analysis.TRAIN_UNTIL
    )
    assert_same_rows(
        monthly_residuals.select("turbine_id", "expected_mean"),
        [("fits", sum(sump_temps) / 40)],
    )
    assert monthly_residuals.first().rmse == 0


def test_correlations_are_numerically_stable_for_low_variance_channels(spark, domains):
    readings = create_regular_readings(
        spark, power=[1499.01, 1499.02], gear_temp=[349.98, 349.97]
    )
    roster = samples.create_df(spark, "turbine_roster")
    correlations = channels.compute_channel_correlations(readings, roster, domains)
    assert correlations.count() == 45
    assert collect_rows(correlations.dropna()) == [(1, "gear_temp", "power", 2, -1.0)]


def test_regime_clusters_are_compact_and_ordered_by_power(spark, data_dir):
    features = list(regimes.FEATURES)
    readings = read_valid_readings(data_dir, *features).set_index("id")
    assignments = (
        as_pandas(analysis.operating_regimes(spark, data_dir)).set_index("id").regime
    )
    assert sorted(assignments.index) == sorted(readings.index)
    low, high = np.array([BOUNDS[name] for name in features]).T
    points = (readings[features] - low) / (high - low)
    labels = assignments[readings.index]

    def compute_inertia(groups) -> float:
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(labels).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.power.is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == labels).mean() >= 0.97
    assert compute_inertia(labels) <= compute_inertia(
        (points.power * 5).astype(int).clip(upper=4)
    )


@pytest.mark.parametrize("distinct", [1, 3, 5, 7])
def test_regime_count_equals_distinct_points_capped_at_five(spark, domains, distinct):
    powers = [700 + step / 100 for step in range(distinct)] * 2
    assignments = regimes.assign_regimes(
        create_regular_readings(spark, power=powers), domains
    )
    labels = [
        regime for _, regime in sorted(collect_rows(assignments.select("id", "regime")))
    ]
    assert labels[:distinct] == labels[distinct:] == sorted(labels[:distinct])
    assert set(labels) == set(range(1, min(distinct, 5) + 1))


def test_expected_power_model_beats_wind_bin_mean_baseline(spark, recorded_dir):
    readings = read_valid_readings(recorded_dir, "wind_speed", "power")[
        ["id", "ts", "wind_speed"]
    ]
    scored = as_pandas(analysis.expected_power_model(spark, recorded_dir))
    assert (
        sorted(scored.id) == sorted(readings.id)
        and scored.predicted_power.between(50, 1500).all()
    )
    scored = scored.merge(readings, on="id").assign(speed=lambda df: df.wind_speed // 1)
    assert (
        scored.held_out == (scored.ts.dt.tz_convert("UTC").dt.minute % 5 == 0)
    ).all()
    training = scored[~scored.held_out]
    held_out = scored[scored.held_out]
    baseline = held_out.speed.map(training.groupby("speed").power.mean()).fillna(
        training.power.mean()
    )
    assert len(held_out) >= 1000
    model_mae = (held_out.predicted_power - held_out.power).abs().mean()
    assert model_mae < (baseline - held_out.power).abs().mean()


def test_held_out_power_never_affects_predictions(spark, awkward_dir, domains):
    readings = Dataset(spark, awkward_dir).readings()
    is_held_out = F.expr("unix_seconds(ts) div 60 % 5 = 0") & domains.in_range("power")
    perturbed_df = readings.withColumn(
        "power", F.when(is_held_out, 51.0).otherwise(F.col("power"))
    )
    expected, actual = (
        power_models.score_expected_power(df, domains)
        for df in (readings, perturbed_df)
    )
    assert_same_rows(actual.drop("power"), expected.drop("power"))


def test_forecasts_beat_persistence_baseline(spark, recorded_dir):
    readings = read_valid_readings(recorded_dir, "power")
    means = readings.groupby(
        ["turbine_id", readings.ts.dt.tz_convert("UTC").dt.floor("min")]
    ).power.mean()
    means, minute = means.to_dict(), pd.Timedelta(minutes=1)
    expected = [
        (turbine_id, start.to_pydatetime(), mean, means[turbine_id, start - minute])
        for (turbine_id, start), mean in means.items()
        if start >= analysis.TRAIN_UNTIL and (turbine_id, start - minute) in means
    ]
    forecasts = analysis.power_forecast(spark, recorded_dir)
    assert_same_rows(forecasts.drop("forecast_power"), expected)
    forecasts_pdf = as_pandas(forecasts)
    assert forecasts_pdf.forecast_power.between(50, 1500).all()
    squared_errors = (
        forecasts_pdf[["forecast_power", "previous_power"]].sub(
            forecasts_pdf.actual_power, axis=0
        )
        ** 2
    )
    assert squared_errors.forecast_power.mean() < squared_errors.previous_power.mean()


def test_forecast_has_no_lookahead_leakage(spark, awkward_dir, domains):
    readings = Dataset(spark, awkward_dir).readings()
    target_minute = add_seconds(analysis.TRAIN_UNTIL, 120)
    should_perturb = (F.col("ts") >= target_minute) & domains.in_range("power")
    perturbed_df = readings.withColumn(
        "power", F.when(should_perturb, 51.0).otherwise(F.col("power"))
    )
    expected, actual = (
        power_models.forecast_minute_ahead_power(df, domains, analysis.TRAIN_UNTIL)
        .where(F.col("minute_start") == target_minute)
        .select("turbine_id", "forecast_power")
        for df in (readings, perturbed_df)
    )
    assert not expected.isEmpty()
    assert_same_rows(actual, expected)


def test_forecast_falls_back_to_persistence_without_training_data(spark, domains):
    readings = create_regular_readings(
        spark, power=[100.0 + step for step in range(30)]
    )
    forecasts = power_models.forecast_minute_ahead_power(
        readings, domains, datetime(2020, 1, 1, tzinfo=UTC)
    )
    assert [
        row.forecast_power == row.previous_power for row in forecasts.collect()
    ] == [True] * 3


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    readings = run_sql("SELECT * FROM turbine_readings", data_dir).to_pandas()
    groups = {
        (turbine_id, metric): np.sort(turbine_readings[metric].to_numpy())
        for metric in METRICS
        for turbine_id, turbine_readings in readings[
            readings[metric].between(*BOUNDS[metric])
        ].groupby("turbine_id")
    }
    actual = collect_records(analysis.approx_metric_quantiles(spark, data_dir))
    assert sorted((row["turbine_id"], row["metric"]) for row in actual) == sorted(
        groups
    )
    for row, (name, fraction) in itertools.product(
        actual, channels.PERCENTILES.items()
    ):
        values = groups[row["turbine_id"], row["metric"]]
        ranks = np.flatnonzero(values == row[name]) + 1
        assert row["value_count"] == len(values)
        assert np.abs(ranks - fraction * len(values)).min() <= 0.002 * len(values) + 1


def test_approx_percentiles_stay_accurate_when_sketches_are_merged(spark):
    count = 1_000_000
    domains = Domains({"power": BOUNDS["power"]})
    readings = spark.range(count, numPartitions=16).selectExpr(
        "'Turbine_1' AS turbine_id", f"50 + (id * 7919 % {count}) / {count} AS power"
    )
    [row] = collect_records(channels.estimate_percentiles(readings, domains))
    for name, fraction in channels.PERCENTILES.items():
        assert row[name] - 50 == pytest.approx(fraction, abs=0.002)


def test_approx_distinct_event_counts_are_within_three_percent(spark, data_dir):
    exact_counts_sql = """
        SELECT ['day', 'month', NULL, 'all'][grouping(month, day) + 1] AS scope,
               coalesce(day, month) AS period_start, count(*), count(DISTINCT (turbine_id, ts))
        FROM (SELECT *, timezone('UTC', ts)::DATE AS day, date_trunc('month', day)::DATE AS month
              FROM turbine_readings WHERE turbine_id IS NOT NULL AND ts IS NOT NULL)
        GROUP BY ROLLUP (month, day)
    """
    actual = collect_rows(analysis.approx_distinct_events(spark, data_dir))
    expected = collect_rows(run_sql(exact_counts_sql, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.03, abs=2
    )
