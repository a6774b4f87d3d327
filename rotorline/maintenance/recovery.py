"""Recovers messages that a consumer group committed offsets for but never stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorline.audits.offsets import get_start_offsets
from rotorline.operators.admission import IDENTIFIED
from rotorline.operators.events import is_accepted, parse_events
from rotorline.operators.numbering import with_row_ids
from rotorline.operators.pruning import filter_to_event_days
from rotorline.schema import ARRIVAL_ORDER, FIELDS, READING_KEY, POSITION_KEY
from rotorline.sources.tables import AppendTable
from rotorline.workspace import materialize


def recover_skipped(
    messages: DataFrame,
    commits: DataFrame,
    group_name: str,
    table: AppendTable,
    quarantine: AppendTable,
    time_zone: str,
) -> DataFrame:
    """Append skipped events to ``table`` and return them with their ids, partitions and offsets.

    An event was skipped if it precedes the group's committed offset and the table has no row for
    its turbine and timestamp. This preserves corrections in the table and makes reruns idempotent.
    Duplicate events resolve to the first by partition and offset. Committed messages that fail
    parsing or lack a reading key are written to ``quarantine`` once each.
    """
    committed = messages.join(
        get_start_offsets(commits, group_name), "partition_no"
    ).filter("msg_offset < start_offset")
    validated = IDENTIFIED.apply(parse_events(committed, time_zone))
    validated = materialize(
        validated.withColumn("payload", F.when(~is_accepted(), F.col("payload")))
    )
    quarantine.append(
        validated.filter(~is_accepted()).join(
            quarantine.read(), list(POSITION_KEY), "anti"
        )
    )

    events = validated.filter(is_accepted())
    existing = table.read()
    skipped = (
        events.groupBy(*FIELDS)
        .agg(F.min(F.struct(*POSITION_KEY, "broker_ts")).alias("first"))
        .join(
            filter_to_event_days(events, existing).select(*READING_KEY).distinct(),
            list(READING_KEY),
            "anti",
        )
        .select(*(f"first.{name}" for name in ARRIVAL_ORDER), *FIELDS)
    )
    recovered = with_row_ids(skipped, existing)
    table.append(recovered)
    return recovered.select("id", *POSITION_KEY, *FIELDS)
