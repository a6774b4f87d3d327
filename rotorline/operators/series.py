"""Each turbine's readings as a time series, in one shuffle and without a hot task.

Readings are partitioned by turbine and four-hour ``block``, so a busy turbine is spread over as
many tasks as it has blocks. One sort within the blocks finds the latest version of every moment.
Windows ``in_time_order`` and aggregates ``by_period`` then run in the same tasks.

Times are whole seconds, so a block can be large only through mass replays or a stuck clock. A
count over two columns finds such blocks first, and they are aggregated ahead of the shuffle.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.operators.domains import Domains
from rotorline.operators.events import has_reading_key
from rotorline.operators.pruning import build_period_filter
from rotorline.schema import READING_KEY

BLOCK_KEYS = ("block", "turbine_id")
BLOCK_SECONDS = 4 * clock.HOUR
MAX_BLOCK_ROWS = 4 * BLOCK_SECONDS


def get_latest_versions(
    readings: DataFrame, *columns: str, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """One row per turbine and time, the last to arrive: id, turbine_id, ts and ``columns``.

    A window that looks some seconds back or ahead must say so. Rows that near an edge are then
    lent to the neighbouring block as well, and ``is_own`` drops them again afterwards.
    """
    rows = deduplicate_skewed_blocks(
        readings.filter(has_reading_key()).select("id", *READING_KEY, *columns)
    )
    block = block_index("ts")
    if look_back or look_ahead:
        first = clock.add_seconds("ts", -look_ahead)
        last = clock.add_seconds("ts", look_back)
        block = F.explode(F.sequence(block_index(first), block_index(last)))
    return _mark_latest_in_blocks(rows, block).filter("is_latest").drop("is_latest")


def get_in_range_readings(
    readings: DataFrame,
    domains: Domains,
    *metrics: str,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """The ``latest_versions`` in which all of ``metrics`` are in range."""
    series = get_latest_versions(
        readings, *metrics, look_back=look_back, look_ahead=look_ahead
    )
    return series.filter(domains.in_range(*metrics))


def get_masked_readings(
    readings: DataFrame, domains: Domains, *metrics: str, look_back: int = 0
) -> DataFrame:
    """The ``latest_versions``, with null for each of ``metrics`` that is out of range."""
    return domains.mask(
        get_latest_versions(readings, *metrics, look_back=look_back), *metrics
    )


def mark_latest(readings: DataFrame) -> DataFrame:
    """Keep every row and add ``is_latest``, which is false for one without a turbine or a time."""
    crowded = has_reading_key() & _build_skew_filter(readings.filter(has_reading_key()))
    crowds = readings.filter(crowded)
    latest = crowds.groupBy(*READING_KEY).agg(
        F.max("id").alias("id"), F.lit(True).alias("is_latest")
    )
    crowds = crowds.join(latest.drop(*READING_KEY), "id", "left").fillna(
        {"is_latest": False}
    )

    # Rows that have no moment may be many, and are spread by their ids instead.
    block = F.when(has_reading_key(), block_index("ts")).otherwise(
        F.floor(F.col("id") / BLOCK_SECONDS)
    )
    calm = _mark_latest_in_blocks(readings.filter(~crowded), block).drop(
        "block", "micros"
    )
    return calm.withColumn(
        "is_latest", F.col("is_latest") & has_reading_key()
    ).unionByName(crowds)


def deduplicate_skewed_blocks(readings: DataFrame) -> DataFrame:
    """Drop superseded versions wherever a block would otherwise exceed ``MAX_BLOCK_ROWS``."""
    crowded = _build_skew_filter(readings)
    values = [name for name in readings.columns if name not in READING_KEY]
    latest = [F.expr(f"max_by({name}, id) AS {name}") for name in values]
    thinned = readings.filter(crowded).groupBy(*READING_KEY).agg(*latest)
    return readings.filter(~crowded).unionByName(thinned)


def block_index(ts: Column | str) -> Column:
    """The number of the block that holds the instant."""
    return clock.period_index(ts, BLOCK_SECONDS)


def is_in_own_block() -> Column:
    """Whether a row of a series belongs to its block, and was not merely lent to it."""
    return F.col("block") == block_index("ts")


def series_window(time: str = "micros") -> WindowSpec:
    """A window over a series. Its range frames count microseconds."""
    return Window.partitionBy(*BLOCK_KEYS).orderBy(time)


def group_by_period(series: DataFrame, seconds: int) -> GroupedData:
    """A series by turbine and ``period_start``. Periods that divide a block need no shuffle."""
    turbine = BLOCK_KEYS if BLOCK_SECONDS % seconds == 0 else ["turbine_id"]
    return series.groupBy(
        *turbine, clock.period_start("ts", seconds).alias("period_start")
    )


def _build_skew_filter(readings: DataFrame) -> Column:
    """A filter for the times at which some turbine's block is too large. This runs a job."""
    sizes = readings.groupBy("turbine_id", block_index("ts").alias("block")).count()
    crowded = sizes.filter(F.col("count") > MAX_BLOCK_ROWS).select("block").distinct()
    return build_period_filter([row.block for row in crowded.collect()], BLOCK_SECONDS)


def _mark_latest_in_blocks(readings: DataFrame, block: Column) -> DataFrame:
    blocked = readings.select(
        "*", block.alias("block"), F.unix_micros("ts").alias("micros")
    )
    next_time = F.lead("micros").over(
        Window.partitionBy(*BLOCK_KEYS).orderBy("micros", "id")
    )
    return (
        blocked.drop("ts")
        .withColumn("is_latest", ~next_time.eqNullSafe(F.col("micros")))
        .withColumn("ts", F.timestamp_micros("micros"))
    )
