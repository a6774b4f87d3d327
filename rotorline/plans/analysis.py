"""Wind analytics reports and models built on the readings table.

Unless stated otherwise, jobs deduplicate by turbine and timestamp, keeping the last row to arrive,
and exclude values outside their declared range. Periods, days and months are in UTC. Jobs that
use sites include only turbines in the roster.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rotorline.analytics import (
    channels,
    condition,
    coverage,
    energy,
    periods,
    power_curves,
    power_models,
    regimes,
    sensors,
    wind,
)
from rotorline.sources.dataset import Dataset
from rotorline.workspace import new_workspace

TRAIN_UNTIL = datetime(2025, 7, 1, tzinfo=UTC)


def ten_minute_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into the standard ten-minute statistics used in wind analysis.

    Returns count, mean, min, max and standard deviation per turbine, period and metric. Compass
    angles get only a count and a circular mean, so 350 and 20 degrees average to 5.
    """
    data = Dataset(spark, data_dir)
    return periods.period_statistics(data.readings(), data.domains())


def resample_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each turbine's power to a ten-second grid, for methods that need regular samples.

    Each grid point has a forward-filled and an interpolated value. Gaps longer than five minutes
    are not filled.
    """
    data = Dataset(spark, data_dir)
    return energy.regular_grid(data.readings(), data.domains())


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each power series for long-range charts, preserving peaks.

    Keeps and flags the first, last, minimum and maximum reading per turbine and hour.
    """
    data = Dataset(spark, data_dir)
    return periods.chart_points(data.readings(), data.domains())


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate power to compute energy and capacity factor per turbine and day.

    Only intervals between readings at most a minute apart are covered. The capacity factor is
    based on covered time, so missing data is not mistaken for downtime.
    """
    data = Dataset(spark, data_dir)
    return energy.compute_daily_energy(data.readings(), data.domains())


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly production by turbine, site and fleet, with the level given in ``scope``.

    Means and peaks use ten-minute means to avoid overweighting turbines that report more often.
    """
    data = Dataset(spark, data_dir)
    return periods.compute_monthly_production(
        data.readings(), data.roster(), data.domains()
    )


def largest_power_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest turbine power ramps, up or down, per site and month.

    A ramp is the difference between two consecutive one-minute means. Steep ramps strain the
    drivetrain and the grid.
    """
    data = Dataset(spark, data_dir)
    return periods.find_largest_ramps(data.readings(), data.roster(), data.domains())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each roster turbine's reporting gaps longer than 30 seconds, with the missed cycles.

    ``site_reports`` counts reports from the site's other turbines during the gap. If there are
    none, the logger or its connection was down rather than the turbine.
    """
    data = Dataset(spark, data_dir)
    return coverage.find_reporting_gaps(data.readings(), data.roster())


def daily_data_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data availability per roster turbine, including turbines with no readings.

    Availability is relative to the minutes in which any turbine has a row. A turbine's minute is
    complete if one of its rows, of any version, has all 12 metrics in range.
    """
    data = Dataset(spark, data_dir)
    return coverage.compute_daily_availability(
        data.readings(), data.roster(), data.domains()
    )


def fleet_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known state of every roster turbine as of each ten-minute boundary.

    Snapshots are taken at the end of each period in which any turbine reported. Out-of-range
    values are included. A state is ``stale`` if it is over a minute old or does not exist yet.
    """
    data = Dataset(spark, data_dir)
    return coverage.get_last_known_states(data.readings(), data.roster())


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events per day, per month and overall, to detect mass replays cheaply.

    Events are keyed by turbine and timestamp, and ``row_count`` includes all versions. One small
    sketch is stored per day; the other estimates merge these, with an error well under 1%.
    """
    sketch_table = coverage.open_sketch_table(
        spark, new_workspace(spark, "event-sketches")
    )
    sketch_table.append(
        coverage.build_daily_event_sketches(Dataset(spark, data_dir).readings())
    )
    return coverage.estimate_distinct_events(sketch_table.read())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors: ten or more consecutive equal values spanning at least a minute.

    A gap longer than a minute ends a run. hub_speed is excluded because it is integer-valued.
    """
    data = Dataset(spark, data_dir)
    return sensors.detect_stuck_sensors(data.readings(), data.domains())


def rolling_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag component temperatures over five standard deviations from their rolling baseline.

    The baseline is the turbine's previous ten minutes. A value is evaluated only if that window
    has at least 20 values that vary by a tenth of a degree.
    """
    data = Dataset(spark, data_dir)
    return sensors.spikes(data.readings(), data.domains())


def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overheating episodes from generator temperatures.

    An episode starts above 120 °C and lasts while the generator stays above 110 °C. This hysteresis
    prevents flapping near a threshold. ``ended_by`` is cooled, silence, or open if still ongoing.
    """
    data = Dataset(spark, data_dir)
    return sensors.detect_overheating(data.readings(), data.domains())


def peer_temperature_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find components over 8 °C hotter than the median of the site's other turbines.

    Turbines at a site see the same weather, so such a deviation in a ten-minute mean suggests a
    turbine fault. At least three peers are required.
    """
    data = Dataset(spark, data_dir)
    return sensors.detect_peer_temperature_outliers(
        data.readings(), data.roster(), data.domains()
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise channel correlations per site, to spot miswired or redundant channels.

    Compass angles are excluded. ``correlation`` is null if a channel is constant.
    """
    data = Dataset(spark, data_dir)
    return channels.compute_channel_correlations(
        data.readings(), data.roster(), data.domains()
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of every metric per turbine, as a basis for alarm thresholds.

    Uses all of a turbine's rows, including duplicates and rows with a null timestamp.
    """
    data = Dataset(spark, data_dir)
    return channels.estimate_percentiles(data.readings(), data.domains())


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency distribution of wind direction and speed per site.

    The 16 sectors run clockwise from 0, which is centred on north. Speeds use 5 m/s bins.
    """
    data = Dataset(spark, data_dir)
    return wind.compute_wind_rose(data.readings(), data.roster(), data.domains())


def yaw_misalignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yaw error between nacelle and wind direction per turbine and month.

    ``bias`` is the mean signed error in degrees. A persistent bias reduces output and suggests a
    misaligned wind vane. Months with fewer than ten readings are excluded.
    """
    data = Dataset(spark, data_dir)
    return wind.compute_yaw_errors(data.readings(), data.domains())


def wind_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution for each roster turbine with at least 30 wind speed readings.

    The maximum likelihood shape and scale parameters are the usual summary of a wind resource.
    """
    data = Dataset(spark, data_dir)
    return wind.fit_weibull_distributions(
        data.readings(), data.roster(), data.domains()
    )


def power_curve_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's power curve in 0.5 m/s wind speed bins.

    Idle and curtailed readings are included, so the exact median best represents the curve.
    """
    data = Dataset(spark, data_dir)
    return power_curves.compute_power_curves(data.readings(), data.domains())


def power_curve_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped power curves as a baseline for healthy turbine output.

    Per turbine and wind bin, readings over three standard deviations from the mean are removed
    until convergence. The result summarizes the remaining readings, with their count in ``kept``.
    """
    data = Dataset(spark, data_dir)
    return power_curves.compute_sigma_clipped_curves(data.readings(), data.domains())


def underperformance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank roster turbines by monthly performance, worst first, to prioritize maintenance.

    ``performance`` is the ratio of a turbine's output to the fleet median at the same wind speed,
    so low-wind sites and months are not penalized.
    """
    data = Dataset(spark, data_dir)
    return power_curves.rank_turbine_performance(
        data.readings(), data.roster(), data.domains()
    )


def lost_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the energy lost to downtime and curtailment per turbine and month.

    A turbine is stopped when its power is below the declared range, and curtailed when it produces
    under 75% of its own median at that wind speed. The loss is the shortfall against that median.
    Time without readings is reported separately, as silent.
    """
    data = Dataset(spark, data_dir)
    return power_curves.estimate_energy_losses(data.readings(), data.domains())


def sensor_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in daily bearing temperature relative to the site median.

    Each row is a segment of days with a stable offset, ``mean_offset``, from the site median. A
    new segment for the same turbine suggests damage or a recalibration.
    """
    data = Dataset(spark, data_dir)
    return condition.segment_bearing_temperatures(
        data.readings(), data.roster(), data.domains()
    )


def gearbox_temperature_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Model each turbine's normal gearbox temperature and report monthly residuals.

    The features are power and air temperature. A later month that exceeds ``expected_mean``, or
    has a growing ``rmse``, suggests wear or a cooling fault.
    """
    data = Dataset(spark, data_dir)
    return condition.compute_gearbox_residuals(
        data.readings(), data.domains(), train_until
    )


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's anomaly score over load and temperatures, relative to its site.

    This detects unusual combinations of individually plausible values, such as a hot generator at
    low power. Sites with fewer than 30 usable readings are excluded.
    """
    data = Dataset(spark, data_dir)
    return condition.compute_anomaly_scores(
        data.readings(), data.roster(), data.domains()
    )


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all readings into five operating regimes for like-for-like comparison.

    The features are wind, power, generator speed and blade pitch. Regime 1 has the lowest power.
    """
    data = Dataset(spark, data_dir)
    return regimes.assign_regimes(data.readings(), data.domains())


def expected_power_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of expected power from wind and pitch, and score every reading.

    Every fifth minute is ``held_out`` of training, so those rows measure out-of-sample error.
    """
    data = Dataset(spark, data_dir)
    return power_models.score_expected_power(data.readings(), data.domains())


def power_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Forecast each turbine's mean power one minute ahead, for minutes after the training cutoff.

    Each row has the forecast, the actual value and ``previous_power``, which serves as the
    persistence baseline.
    """
    data = Dataset(spark, data_dir)
    return power_models.forecast_minute_ahead_power(
        data.readings(), data.domains(), train_until
    )
