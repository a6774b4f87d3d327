"""Starting offsets for a loader that takes over a topic from a consumer group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.audits.offsets import get_latest_commits
from rotorline.sources.tables import AppendTable, Step
from rotorline.sources.topics import Topic
from rotorline.workspace import read_lookup

_TAKEOVER_STEP = Step("takeover", 0)


class ConsumerGroupTakeover(AppendTable):
    """Records each partition's committed offset, its validity and the number of skipped offsets.

    ``position_state`` is valid, none, expired (before the earliest retained offset) or beyond_end.
    Unless it is valid, reading starts at the earliest offset. Starting offsets are computed once
    and persisted, so a restart uses the same ones even if the topic has advanced.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "group_name string, partition_no bigint, committed_offset bigint, "
            "position_state string, resumed_from bigint, skipped_offsets bigint"
        )
        super().__init__(spark, path, schema)

    def stream(self, topic: Topic, commits: DataFrame, group_name: str) -> DataFrame:
        """Stream the topic's retained messages, resuming from the group's committed offsets."""
        if not self.holds(_TAKEOVER_STEP):
            self.append(
                _compute_resume_offsets(topic.read(), commits, group_name),
                _TAKEOVER_STEP,
            )
        offsets = read_lookup(
            self.spark, f"{self.folder.path}/{_TAKEOVER_STEP.folder_name}", self.schema
        )
        return topic.stream(
            offsets.selectExpr("partition_no", "resumed_from AS start_offset")
        )

    def skipped_offsets(self) -> int:
        """Return the number of offsets that expired unconsumed, across all partitions."""
        return self.read().agg(F.sum("skipped_offsets")).first()[0] or 0


def _compute_resume_offsets(
    messages: DataFrame, commits: DataFrame, group_name: str
) -> DataFrame:
    offset_ranges = messages.groupBy("partition_no").agg(
        F.min("msg_offset").alias("oldest"), (F.max("msg_offset") + 1).alias("end")
    )
    latest_commits = get_latest_commits(
        commits.filter(F.col("group_name") == group_name)
    )
    committed = F.col("committed_offset")
    oldest = F.col("oldest")
    state = (
        F.when(committed.isNull(), "none")
        .when(committed < oldest, "expired")
        .when(committed > F.col("end"), "beyond_end")
        .otherwise("valid")
    )
    return offset_ranges.join(latest_commits, "partition_no", "left").withColumns(
        {
            "group_name": F.lit(group_name),
            "position_state": state,
            "resumed_from": F.when(state == "valid", committed).otherwise(oldest),
            "skipped_offsets": F.greatest(oldest - committed, F.lit(0)),
        }
    )
