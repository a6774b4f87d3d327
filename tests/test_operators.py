"""Test the skew-safe operators against brute-force implementations."""

import random
import statistics
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rotorline.operators.domains import Domains
from rotorline.operators.grid import cross_join_lookup
from rotorline.operators.ordered import number_rows, with_preceding
from rotorline.operators.positions import count_in_ranges, find_gaps
from rotorline.operators.pruning import filter_to_event_days
from rotorline.operators.quantiles import (
    compute_medians,
    nearest_rank,
    get_values_at_ranks,
)
from rotorline.operators.spans import merge_spans
from rotorline.sources.dataset import Dataset
from rotorline.workspace import materialize_lookup
from tests import samples
from tests.comparing import assert_same_rows, get_physical_plan
from tests.samples import MIDNIGHT, add_seconds, make_event

MAX_INT64 = 2**63 - 1


def frame(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows))))).repartition(
        3
    )


@pytest.fixture(scope="module")
def points() -> list[tuple[str, int]]:
    rng = random.Random(5)
    starts = [-200, (1 << 22) - 100, 1 << 40]
    candidates = [
        (key, start + step) for key in "ab" for start in starts for step in range(400)
    ]
    sampled = [
        point
        for point in candidates
        if rng.random() < (0.97 if point[0] == "a" else 0.3)
    ]
    return [*sampled, *sampled[:50], ("a", MAX_INT64), ("c", 63), ("c", 64), ("c", 128)]


def test_preceding_aggregates_carry_across_block_boundaries(spark):
    rng = random.Random(1)
    rows = [
        (key, pos, rng.randrange(99))
        for key in "ab"
        for pos in rng.sample(range(-99, 99), 70)
    ]
    value_col = F.col("value")
    actual = with_preceding(
        frame(spark, rows, "key", "at", "value"),
        ["key"],
        "at",
        block_bits=3,
        sums={"sum": value_col},
        maxima={"max": value_col},
        previous={"last": value_col},
    )
    expected = []
    for key, pos, current_value in rows:
        preceding = [
            value
            for k, other_pos, value in sorted(rows)
            if k == key and other_pos < pos
        ]
        previous_value = preceding[-1] if preceding else None
        expected.append(
            (
                key,
                pos,
                current_value,
                sum(preceding),
                max(preceding, default=None),
                previous_value,
            )
        )
    assert_same_rows(actual, expected)


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    count = 400_000
    df = spark.range(count).selectExpr(
        "id", "sha(string(id)) AS filler", "0 AS same_for_all"
    )
    numbered_df = number_rows(df.repartition(5), ["same_for_all", "id"], "no")
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.filter("no = id").count() == count


def test_finds_gaps_between_positions(spark, points):
    expected = [
        (key, low + 1, high - 1)
        for (key, low), (next_key, high) in pairwise(sorted(set(points)))
        if key == next_key and high - low > 1
    ]
    assert_same_rows(
        find_gaps(frame(spark, points, "key", "at"), ["key"], "at"), expected
    )


def test_positions_are_counted_in_overlapping_ranges(spark, points):
    rng = random.Random(6)
    endpoints = [pos + rng.randrange(-70, 1) for _, pos in points]
    ranges = {
        (rng.choice("abcd"), *sorted(rng.sample(endpoints, 2))) for _ in range(200)
    }
    ranges |= {
        ("a", -MAX_INT64 - 1, MAX_INT64),
        ("c", 63, 63),
        ("c", 64, 127),
        ("c", 65, 127),
    }
    actual = count_in_ranges(
        frame(spark, ranges, "key", "first", "last"),
        F.col("first"),
        F.col("last"),
        frame(spark, [*points, (None, 0), ("a", None)], "key", "at"),
        "at",
        ["key"],
        "count",
    )
    expected = [
        (
            key,
            first,
            last,
            sum(k == key and first <= pos <= last for k, pos in set(points)),
        )
        for key, first, last in ranges
    ]
    assert_same_rows(actual, expected)


def test_percentiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "one": [4.0],
        "two": [-1e9, 1e-9],
        "ties": [rng.choice([0.0, 50.0, 50.01]) for _ in range(300)],
        "wide": [rng.gauss(0, 1) * 10 ** rng.randrange(6) for _ in range(1001)],
    }
    df = frame(
        spark, [(key, x) for key, values in groups.items() for x in values], "key", "x"
    )
    assert_same_rows(
        compute_medians(df, ["key"], "x", "median"),
        [(key, statistics.median(values)) for key, values in groups.items()],
    )
    assert_same_rows(
        get_values_at_ranks(df, ["key"], "x", {"p95": nearest_rank(95)}),
        [
            (key, sorted(values)[(len(values) * 95 + 99) // 100 - 1])
            for key, values in groups.items()
        ],
    )


def test_spans_merge_across_multiple_days(spark):
    rng, max_gap = random.Random(4), 3000
    starts = [rng.randrange(0, 2_000_000, 100) for _ in range(250)]
    lengths = [0] * 20 + [2000] * 9 + [200_000]
    spans = sorted((start, start + rng.choice(lengths)) for start in starts)
    expected = []
    for start, end in spans:
        if expected and start <= expected[-1][1] + max_gap:
            prev_start, prev_end, weight = expected.pop()
            expected.append((prev_start, max(prev_end, end), weight + 1))
        else:
            expected.append((start, end, 1))

    def make_span_row(start, end, weight=1):
        return "key", add_seconds(MIDNIGHT, start), add_seconds(MIDNIGHT, end), weight

    df = frame(
        spark,
        [make_span_row(*span) for span in spans],
        "key",
        "span_start",
        "span_end",
        "weight",
    )
    assert_same_rows(
        merge_spans(df, ["key"], max_gap), [make_span_row(*span) for span in expected]
    )


def test_cross_join_is_complete_and_spans_multiple_partitions(spark):
    days = spark.range(100).selectExpr("id % 16 AS day").distinct()
    joined_df = cross_join_lookup(
        days, materialize_lookup(spark.range(1300).toDF("member"))
    )
    assert_same_rows(
        joined_df, [(day, member) for day in range(16) for member in range(1300)]
    )
    assert len(set(joined_df.select(F.spark_partition_id()).collect())) == 8


def test_day_pruning_keeps_all_event_days(spark):
    days = [day * day for day in range(40)]
    included = [
        make_event(ts=add_seconds(MIDNIGHT, day * 86_400 + 86_399)) for day in days
    ] + [make_event(ts=None)]
    excluded = [
        make_event(ts=add_seconds(MIDNIGHT, -1)),
        make_event(ts=add_seconds(MIDNIGHT, 1500 * 86_400)),
    ]
    events = samples.readings(spark, included)
    assert_same_rows(
        filter_to_event_days(events, samples.readings(spark, included + excluded)),
        events,
    )


def test_day_pruning_pushes_predicate_down_to_scan(spark, recorded_dir):
    pruned_df = filter_to_event_days(
        samples.readings(spark, [make_event()]), Dataset(spark, recorded_dir).readings()
    )
    assert "GreaterThanOrEqual(ts," in get_physical_plan(pruned_df)


def test_domains_reject_multiple_ranges_per_metric(spark):
    rows = [
        {"metric": "power", "min_value": 0.0, "max_value": max_value}
        for max_value in (1.0, 2.0)
    ]
    with pytest.raises(ValueError, match="more than one"):
        Domains.from_table(samples.create_df(spark, "metric_domains", rows))
