"""Merge overlapping or nearby time spans without sorting all of a key's rows in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorline.functions import clock


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Merge rows of (keys, span_start, span_end, weight) at most ``max_gap`` seconds apart.

    Weights are summed. The first pass merges spans within each day. At most two results per day
    cross a day boundary, and only those are merged across the whole key in the second pass.
    """
    first_day = clock.period_index("span_start", clock.DAY)
    last_day = clock.period_index(clock.add_seconds("span_end", max_gap), clock.DAY)
    daily_df = spans.withColumn(
        "_day", F.explode(F.sequence(first_day, last_day))
    ).withColumn(
        "weight", F.when(F.col("_day") == first_day, F.col("weight")).otherwise(0)
    )
    daily_df = merge_spans_within_groups(daily_df, [*keys, "_day"], max_gap)
    single_day_key = F.when(first_day == last_day, F.col("_day"))
    merged_df = merge_spans_within_groups(
        daily_df.withColumn("_day", single_day_key), [*keys, "_day"], max_gap
    )
    return merged_df.drop("_day")


def merge_spans_within_groups(
    spans: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge spans like ``merge_spans``, but in a single pass. Groups must be of bounded size."""
    window = Window.partitionBy(*keys).orderBy("span_start", "span_end")

    def running_max(frame_end: int, value: Column) -> Column:
        return F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    merge_cutoff = clock.add_seconds(running_max(-1, F.col("span_end")), max_gap)
    new_span_start = F.when(F.col("span_start") <= merge_cutoff, None).otherwise(
        F.col("span_start")
    )
    return (
        spans.withColumn("_opening", new_span_start)
        .withColumn("_opened", running_max(Window.currentRow, F.col("_opening")))
        .groupBy(*keys, F.col("_opened").alias("span_start"))
        .agg(F.max("span_end").alias("span_end"), F.sum("weight").alias("weight"))
    )
