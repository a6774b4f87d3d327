"""Consecutive numbering of events: row ids in arrival order and offsets in a turbine-keyed topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorline.operators.ordered import number_rows
from rotorline.schema import ARRIVAL_ORDER, READING_KEY
from rotorline.workspace import materialize_lookup


def with_row_ids(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Add a consecutive ``id`` in arrival order, starting after the maximum id in ``readings``."""
    max_id = readings.agg(F.max("id")).first()[0] or 0
    return number_rows(events, ARRIVAL_ORDER, "id", start=max_id + 1)


def assign_partitions_by_turbine(events: DataFrame, num_partitions: int) -> DataFrame:
    """Add a per-turbine ``sequence_no``, a ``new_partition`` and a ``new_offset`` to each event.

    A single range-partitioned sort covers all new partitions, so a high-volume turbine is numbered
    across many tasks.
    """
    turbine_keys = ["new_partition", "turbine_id"]
    keyed_df = events.withColumn(
        "new_partition", F.pmod(F.hash("turbine_id"), F.lit(num_partitions))
    )
    numbered_df = number_rows(
        keyed_df, ["new_partition", *READING_KEY, *ARRIVAL_ORDER], "place"
    )
    start_positions = (
        numbered_df.groupBy(*turbine_keys)
        .agg(F.min("place").alias("turbine_start"))
        .withColumn(
            "partition_start",
            F.min("turbine_start").over(Window.partitionBy("new_partition")),
        )
    )
    return numbered_df.join(materialize_lookup(start_positions), turbine_keys).select(
        *events.columns,
        (F.col("place") - F.col("turbine_start") + 1).alias("sequence_no"),
        "new_partition",
        (F.col("place") - F.col("partition_start")).alias("new_offset"),
    )
