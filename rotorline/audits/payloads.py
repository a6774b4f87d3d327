"""Audits of raw message payloads and how the loader parses them."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.functions import clock, json_text
from rotorline.functions.once import bind, with_pushdown_barrier
from rotorline.functions.text import ascii_lower, full_match
from rotorline.operators.events import (
    PAYLOAD_SHAPES,
    get_accepted_events,
    payload_shape,
    payload_text,
)
from rotorline.schema import EVENT_KEYS, METRICS, POSITION_KEY

_KEYS = list(EVENT_KEYS.values())

# Canonical logger format: the 14 keys in order, with numeric metrics and plain ASCII strings.
_PLAIN_STRING = r'"[ -~&&[^"\\]]*+"'
_CANONICAL_MEMBERS_PATTERN = ", ?+".join(
    f'"{key}": ?+{json_text.NUMBER if name in METRICS else _PLAIN_STRING}'
    for name, key in EVENT_KEYS.items()
)
_CANONICAL_PAYLOAD = json.dumps(
    {key: 0 if name in METRICS else "" for name, key in EVENT_KEYS.items()}
)


def audit_payloads(messages: DataFrame) -> DataFrame:
    """Count messages by payload shape, and objects with missing or unknown keys, per partition."""
    actual_keys = F.col("members.key")
    expected_keys = F.lit(_KEYS)

    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("messages")).otherwise(0))

    return (
        _count_payload_patterns(messages, "partition_no")
        .groupBy("partition_no")
        .agg(
            F.sum("messages").alias("messages"),
            *(
                count_messages_if(F.col("shape") == shape).alias(shape)
                for shape in PAYLOAD_SHAPES
            ),
            count_messages_if(_has_extra_keys(expected_keys, actual_keys)).alias(
                "with_missing_keys"
            ),
            count_messages_if(_has_extra_keys(actual_keys, expected_keys)).alias(
                "with_unknown_keys"
            ),
        )
        .withColumnRenamed("object", "objects")
    )


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Count JSON objects per top-level key and value type, with first and last seen times."""
    value_type = json_text.value_type(F.col("value"))
    key_stats = (
        _count_payload_patterns(messages)
        .select("*", F.inline(_deduplicate_members(F.col("members"))))
        .groupBy(F.col("key").alias("json_key"), value_type.alias("value_type"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    is_expected = F.col("json_key").isin(_KEYS)
    key_lookup = F.map_from_arrays(F.lit([key.lower() for key in _KEYS]), F.lit(_KEYS))
    suggested_key = F.when(
        ~is_expected, F.try_element_at(key_lookup, ascii_lower(F.col("json_key")))
    )
    return key_stats.withColumns({"expected": is_expected, "resembles": suggested_key})


def find_dst_transition_events(messages: DataFrame, zone: str) -> DataFrame:
    """Find loadable messages whose local time is ambiguous or nonexistent in ``zone``.

    An event cannot be published before it happens, so an ambiguous time resolves to its later
    instant only if that is not after ``broker_ts``.
    """
    events = get_accepted_events(messages, zone)
    events = with_pushdown_barrier(
        events, wall=clock.parse_wall_time(F.col("timestamp_text"))
    )
    later_ts = F.col("ts")
    earlier_ts = clock.to_earliest_instant(F.col("wall"), zone)
    is_skipped = clock.to_wall_time(later_ts, zone) != F.col("wall")
    resolved_ts = F.when(later_ts <= F.col("broker_ts"), later_ts).otherwise(earlier_ts)
    return events.filter(is_skipped | (earlier_ts != later_ts)).select(
        *POSITION_KEY,
        "turbine_id",
        "timestamp_text",
        F.when(is_skipped, "skipped").otherwise("repeated").alias("kind"),
        later_ts.alias("loaded_ts"),
        F.when(~is_skipped, resolved_ts).alias("resolved_ts"),
    )


def _count_payload_patterns(messages: DataFrame, *group_keys: str) -> DataFrame:
    """Count messages per payload pattern, adding its ``shape`` and, for objects, its ``members``.

    Payloads in the canonical logger format all have the same keys and types. They are counted
    under one representative, so only that and the non-canonical payloads are shuffled and parsed.
    """
    flagged = with_pushdown_barrier(
        messages,
        is_usual=full_match(payload_text(), rf"\{{{_CANONICAL_MEMBERS_PATTERN}\}}"),
    )
    non_canonical = F.when(~F.col("is_usual"), F.col("payload"))
    patterns = flagged.groupBy(
        *group_keys, "is_usual", non_canonical.alias("payload")
    ).agg(
        F.count("*").alias("messages"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
    )
    representative = F.when(F.col("is_usual"), _CANONICAL_PAYLOAD).otherwise(
        payload_text()
    )
    patterns = with_pushdown_barrier(
        patterns.withColumn("payload", representative), shape=payload_shape()
    )
    members = F.when(
        F.col("shape") == "object", json_text.extract_all_members(payload_text())
    )
    return with_pushdown_barrier(patterns, members=members)


def _has_extra_keys(keys: Column, reference_keys: Column) -> Column:
    return F.array_size(F.array_except(keys, reference_keys)) > 0


def _deduplicate_members(members: Column) -> Column:
    def with_index(member: Column, index: Column) -> Column:
        value = member["value"].alias("value")
        return F.struct(member["key"].alias("key"), index.alias("place"), value)

    def keep_last_per_key(sorted_members: Column) -> Column:
        return F.filter(
            sorted_members,
            lambda member, i: ~member["key"].eqNullSafe(
                F.get(sorted_members, i + 1)["key"]
            ),
        )

    return bind(F.sort_array(F.transform(members, with_index)), keep_last_per_key)
