"""Cross joins for reports that must include combinations with no data, such as offline turbines."""

from pyspark.sql import DataFrame


def cross_join_lookup(summary_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Cross join a summary with a lookup table, keeping the columns of both.

    The summary is first repartitioned to a fixed partition count. Because it is small, Spark would
    otherwise coalesce it and compute the whole Cartesian product in one task. ``lookup_df`` should
    be a workspace lookup, which is broadcast only if it is small enough.
    """
    num_partitions = int(
        summary_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return summary_df.repartition(num_partitions).crossJoin(lookup_df)
