"""Pushdown filters that let scans skip irrelevant data in large tables."""

import heapq
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.functions import clock

_MAX_RANGES = 16


def build_period_filter(
    periods: Iterable[int], period_seconds: int, ts_col: str = "ts"
) -> Column:
    """Build a ``ts_col`` filter matching the given period indices, and possibly some in between.

    The filter is a few range predicates that Parquet can check against its statistics. A single
    range would prune poorly, because one clock reset can stretch it over years.
    """
    periods = sorted(periods)
    gaps = [
        (before, after) for before, after in pairwise(periods) if after > before + 1
    ]
    largest_gaps = sorted(
        heapq.nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    range_starts = periods[:1] + [after for _, after in largest_gaps]
    range_ends = [before for before, _ in largest_gaps] + periods[-1:]
    predicates = [
        f"{ts_col} >= timestamp_seconds({first * period_seconds})"
        f" AND {ts_col} < timestamp_seconds({(last + 1) * period_seconds})"
        for first, last in zip(range_starts, range_ends)
    ]
    return F.expr(" OR ".join(predicates) or "false")


def collect_periods(
    events: DataFrame, period_seconds: int, ts_col: str = "ts"
) -> set[int | None]:
    """Collect the distinct period indices of ``events``. The date range bounds the result size."""
    periods_df = events.select(
        clock.period_index(ts_col, period_seconds).alias("period")
    ).distinct()
    return {row.period for row in periods_df.collect()}


def build_event_day_filter(events: DataFrame) -> Column:
    """Build a filter matching at least the UTC days in ``events``, and null ts if present there."""
    days = collect_periods(events, clock.DAY)
    day_filter = build_period_filter(days - {None}, clock.DAY)
    return day_filter | F.col("ts").isNull() if None in days else day_filter


def filter_to_event_days(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the readings that match ``build_event_day_filter``."""
    return readings.filter(build_event_day_filter(events))


def filter_to_id_range(records: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the readings whose id is between the minimum and maximum id of ``records``."""
    min_id, max_id = records.agg(F.min("id"), F.max("id")).first()
    return readings.filter(F.col("id").between(F.lit(min_id), F.lit(max_id)))
