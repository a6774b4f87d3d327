"""Audits of topic offsets: consumer lag, rewinds, gaps and partition skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.operators.events import payload_size
from rotorline.operators.grid import cross_join_lookup
from rotorline.operators.ordered import ID_BLOCK_BITS, with_preceding
from rotorline.operators.positions import count_in_ranges, find_gaps
from rotorline.workspace import materialize_lookup

_PARTITION_KEYS = ["partition_no"]
_GROUP_PARTITION_KEYS = ["group_name", "partition_no"]


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest (not the highest) ``committed_offset`` per consumer group and partition."""
    latest_offset = F.max_by("next_offset", "commit_id")
    return commits.groupBy(*_GROUP_PARTITION_KEYS).agg(
        latest_offset.alias("committed_offset")
    )


def get_start_offsets(commits: DataFrame, group_name: str) -> DataFrame:
    """Return a consumer group's committed offsets as start offsets for ``Topic.stream``."""
    latest_commits = get_latest_commits(
        commits.filter(F.col("group_name") == group_name)
    )
    return materialize_lookup(
        latest_commits.select(
            "partition_no", F.col("committed_offset").alias("start_offset")
        )
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the message lag and oldest pending timestamp per consumer group and partition.

    A single scan joins messages to their partition's committed offsets and aggregates them. Only
    the aggregates are then expanded to every combination of group and partition.
    """
    latest_commits = materialize_lookup(get_latest_commits(commits))
    committed_offset = F.col("committed_offset")
    is_unread = F.col("msg_offset") >= committed_offset
    lag_stats = materialize_lookup(
        messages.join(latest_commits, _PARTITION_KEYS, "left")
        .groupBy(*_GROUP_PARTITION_KEYS, committed_offset)
        .agg(
            F.min("msg_offset").alias("start_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
            F.count("*").alias("kept"),
            F.min("broker_ts").alias("oldest_kept"),
            F.count_if(is_unread).alias("unread"),
            F.min(F.when(is_unread, F.col("broker_ts"))).alias("oldest_unread"),
        )
    )
    retention_columns = ["start_offset", "end_offset", "kept", "oldest_kept"]
    groups = materialize_lookup(latest_commits.select("group_name").distinct())
    group_partitions = cross_join_lookup(
        lag_stats.select(*_PARTITION_KEYS, *retention_columns).distinct(), groups
    )
    return group_partitions.join(
        lag_stats.drop(*retention_columns), _GROUP_PARTITION_KEYS, "left"
    ).select(
        *_GROUP_PARTITION_KEYS,
        committed_offset,
        "start_offset",
        "end_offset",
        F.coalesce("unread", "kept").alias("lag_messages"),
        F.nvl2(committed_offset, "oldest_unread", "oldest_kept").alias(
            "oldest_pending_ts"
        ),
        F.coalesce(committed_offset < F.col("start_offset"), F.lit(False)).alias(
            "expired"
        ),
    )


def find_offset_rewinds(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Find commits that moved an offset backwards, and count the messages each one replayed."""
    from_offset = F.col("from_offset")
    to_offset = F.col("to_offset")
    offset_changes = with_preceding(
        commits.withColumnRenamed("next_offset", "to_offset"),
        _GROUP_PARTITION_KEYS,
        "commit_id",
        ID_BLOCK_BITS,
        previous={"from_offset": to_offset},
    )
    rewinds = offset_changes.filter(to_offset < from_offset).select(
        "commit_id", *_GROUP_PARTITION_KEYS, "commit_ts", from_offset, to_offset
    )
    return count_in_ranges(
        rewinds,
        to_offset,
        from_offset - 1,
        messages,
        "msg_offset",
        _PARTITION_KEYS,
        "replayed",
    )


def find_offset_gaps(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Find offset gaps in each partition, and count the missing offsets that were acknowledged."""
    first = F.col("first_missing")
    last = F.col("last_missing")
    gaps = find_gaps(messages, _PARTITION_KEYS, "msg_offset").withColumn(
        "missing_count", last - first + 1
    )
    delivered = reports.filter(F.col("error_text").isNull())
    return count_in_ranges(
        gaps, first, last, delivered, "msg_offset", _PARTITION_KEYS, "acknowledged"
    )


def compute_partition_skew(messages: DataFrame) -> DataFrame:
    """Compute messages, bytes and load relative to the daily mean per partition and UTC day.

    Each day with messages lists every non-empty partition, so those idle that day lower the mean.
    """
    day = clock.utc_day("broker_ts").alias("publish_day")
    daily_loads = materialize_lookup(
        messages.groupBy(day, *_PARTITION_KEYS).agg(
            F.count("*").alias("messages"), F.sum(payload_size()).alias("payload_bytes")
        )
    )
    partitions = materialize_lookup(daily_loads.select(*_PARTITION_KEYS).distinct())
    mean_messages = F.avg("messages").over(Window.partitionBy("publish_day"))
    return (
        cross_join_lookup(daily_loads.select("publish_day").distinct(), partitions)
        .join(daily_loads, ["publish_day", *_PARTITION_KEYS], "left")
        .fillna(0)
        .withColumn("load_factor", F.col("messages") / mean_messages)
    )
