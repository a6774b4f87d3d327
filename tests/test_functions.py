"""Tests for timestamp, numeric, string and angle column expressions."""

import math
import random
import struct
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.functions.numbers import parse_decimal, plain_decimal, round_half_away
from rotorline.functions.statistics import mean_bearing, sample_stddev
from rotorline.functions.text import ascii_lower
from tests import plain_rules
from tests.comparing import collect_rows


def evaluate(spark, func, values) -> list:
    df = spark.createDataFrame(pa.table({"no": range(len(values)), "value": values}))
    return [
        result
        for _, result in sorted(collect_rows(df.select("no", func(F.col("value")))))
    ]


def aggregate(spark, func, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.agg(func(F.col("value"))).first()[0]


@pytest.mark.parametrize(
    "zone", ["America/Chicago", "Australia/Lord_Howe", "Asia/Kolkata"]
)
def test_converts_full_year_of_wall_times_to_and_from_utc(spark, zone):
    wall_times = [
        datetime(2025, 1, 1) + timedelta(minutes=30 * step) for step in range(365 * 48)
    ]
    instants = [
        max(
            wall_time.replace(tzinfo=ZoneInfo(zone), fold=fold).astimezone(UTC)
            for fold in (0, 1)
        )
        for wall_time in wall_times
    ]

    def parse_instant(text):
        return clock.to_latest_instant(clock.parse_wall_time(text), zone)

    assert (
        evaluate(spark, parse_instant, [str(wall_time) for wall_time in wall_times])
        == instants
    )
    assert evaluate(spark, lambda ts: clock.format_with_offset(ts, zone), instants) == [
        str(ts.astimezone(ZoneInfo(zone))).removesuffix(":00") for ts in instants
    ]


def test_parse_wall_time_rejects_invalid_values_and_formats(spark):
    texts = [
        "2025-02-29 00:00:00",
        "2025-01-01 23:59:60",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00.5",
        "2025-01-01 00:00:00\n",
        "2025-01-01",
        "0000-01-01 00:00:00",
    ]
    assert evaluate(spark, clock.parse_wall_time, texts) == [None] * len(texts)


def test_utc_day_before_and_after_epoch(spark):
    instants = [
        datetime(1969, 12, 31, 23, 59, 59, 500, UTC),
        datetime(2025, 3, 1, 1, tzinfo=UTC),
    ]
    assert evaluate(spark, clock.utc_day, instants) == [
        date(1969, 12, 31),
        date(2025, 3, 1),
    ]


def test_timestamp_literal_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="no time zone"):
        clock.timestamp_literal(datetime(2025, 7, 1))


def test_plain_decimal_uses_shortest_round_trip_representation(spark):
    rng = random.Random(3)
    values = [
        *(
            0.0,
            73.0,
            8.4,
            1e7,
            1e-4,
            2e23,
            5e-324,
            0.1 + 0.2,
            math.nan,
            -math.inf,
            None,
        ),
        *(round(rng.uniform(-2000, 2000), rng.randrange(16)) for _ in range(3000)),
        *(struct.unpack("d", rng.randbytes(8))[0] for _ in range(1000)),
    ]
    assert evaluate(spark, plain_decimal, values) == list(
        map(plain_rules.plain_decimal, values)
    )


def test_parse_decimal_rejects_nonstandard_number_formats(spark):
    texts = ["1.5d", "1f", " 1", "0x1p3", "inf", "nan", "+Infinity", "", "١"]
    assert evaluate(spark, parse_decimal, texts) == [None] * len(texts)


def test_round_half_away_tolerates_floating_point_error(spark):
    values = [
        147.8746875 - 136.948,
        147.87468750000002 - 136.948,
        -0.0000025,
        0.00000249,
        -1e-9,
    ]
    rounded = evaluate(spark, lambda value: round_half_away(value, 6), values)
    assert list(map(repr, rounded)) == [
        "10.926688",
        "10.926688",
        "-3e-06",
        "2e-06",
        "0.0",
    ]


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert evaluate(spark, ascii_lower, ["TURBINE_1", "TÜR\u212a"]) == [
        "turbine_1",
        "tÜr\u212a",
    ]


@pytest.mark.parametrize(
    ("angles", "mean"),
    [([350.0, 20.0], 5.0), ([350.0, 10.0], 0.0), ([90.0, 270.0], None)],
)
def test_mean_bearing_computes_circular_mean(spark, angles, mean):
    assert aggregate(spark, mean_bearing, angles) == mean


@pytest.mark.parametrize(
    ("values", "stddev"), [([0.1] * 7, 0.0), ([0.1], None), ([1, 2, 3.0], 1)]
)
def test_sample_stddev_handles_constant_and_single_values(spark, values, stddev):
    assert aggregate(spark, sample_stddev, values) == stddev
