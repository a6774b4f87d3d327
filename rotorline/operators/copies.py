"""Event deduplication and reconciliation.

Two events are duplicates if all 14 typed fields match: strings exactly, null equal to null and
NaN equal to NaN. These are Spark's grouping semantics, and partial aggregation counts duplicates
before the shuffle, however many there are. Negative zero is normalised to zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorline.operators.events import has_reading_key
from rotorline.schema import FIELDS


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the lowest-id row of each group of duplicates, with the group size in ``copies``.

    Rows without turbine_id or ts cannot be identified as replays, so all of them are kept.
    """
    unidentified_row_id = F.when(~has_reading_key(), F.col("id")).alias("unidentified")
    deduplicated_df = readings.groupBy(*FIELDS, unidentified_row_id).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    return deduplicated_df.select("id", *FIELDS, "copies")


def count_copies(upstream_df: DataFrame, downstream_df: DataFrame) -> DataFrame:
    """Return each distinct event with its ``upstream`` and ``downstream`` row counts."""
    combined_df = upstream_df.select(*FIELDS, F.lit(True).alias("is_upstream")).union(
        downstream_df.select(*FIELDS, F.lit(False))
    )
    return combined_df.groupBy(*FIELDS).agg(
        F.count_if("is_upstream").alias("upstream"),
        F.count_if(~F.col("is_upstream")).alias("downstream"),
    )


def find_missing_events(downstream_df: DataFrame, upstream_df: DataFrame) -> DataFrame:
    """Return the 14 fields of each distinct event that is present upstream but not downstream."""
    return (
        count_copies(upstream_df, downstream_df)
        .filter(F.col("downstream") == 0)
        .select(*FIELDS)
    )
