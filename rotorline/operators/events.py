"""Parsing and serialisation of event payloads, shared by batch and streaming jobs.

Nearly every payload is a flat object of plain numbers, which a single ``from_json`` call validates
and parses (the fast path). The rest fall back to field-by-field parsing (the slow path). Both
paths give the same result and run entirely in the JVM.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.functions import clock, json_text
from rotorline.functions.numbers import parse_decimal
from rotorline.functions.once import bind, with_pushdown_barrier
from rotorline.schema import EVENT_KEYS, FIELDS, METRICS

PAYLOAD_SHAPES = ("no_payload", "not_utf8", "not_json", "not_object", "object")

# DDL fields of the JSON event schema. The timestamp is still a string at this stage.
JSON_FIELDS = tuple(
    f"{key} {'double' if name in METRICS else 'string'}"
    for name, key in EVENT_KEYS.items()
)

RepairFn = Callable[[Column, Column], Column]


def parse_events(
    messages: DataFrame, zone: str, mend: RepairFn | None = None
) -> DataFrame:
    """Add the 14 typed fields, ``timestamp_text``, ``reason`` and ``bad_keys`` to every message.

    ``reason`` is null if the message can be loaded. Otherwise it is the payload's shape, or
    ``bad_number`` or ``bad_timestamp`` with the invalid keys in ``bad_keys``, and the field values
    must not be used: one invalid field rejects the whole message. Missing keys become null and
    unknown keys are ignored. Timestamps are interpreted as wall-clock times in ``zone``.

    The optional ``mend(field, text)`` callback repairs a value's raw text before validation.
    """
    df = messages.withColumn("plain", _parse_plain_event())
    df = df.select("*", F.inline(F.array(_parse_payload(mend))))
    df = df.withColumn("wall", clock.parse_wall_time(_event_field("ts")))
    return with_pushdown_barrier(df, **_verdict(zone)).selectExpr(
        *messages.columns,
        *(f"event.{EVENT_KEYS[name]} AS {name}" for name in ("turbine_id", *METRICS)),
        "ts",
        f"event.{EVENT_KEYS['ts']} AS timestamp_text",
        "reason",
        "bad_keys",
    )


def get_accepted_events(messages: DataFrame, zone: str) -> DataFrame:
    """Return the messages that can be loaded, with their typed fields."""
    return parse_events(messages, zone).filter(is_accepted()).drop("reason", "bad_keys")


def is_accepted() -> Column:
    """Return whether a parsed message has no rejection reason."""
    return F.col("reason").isNull()


def has_reading_key() -> Column:
    """Return whether turbine_id and ts are both non-null."""
    return F.col("turbine_id").isNotNull() & F.col("ts").isNotNull()


def payload_text() -> Column:
    """Cast the binary or string ``payload`` column to string, without validating UTF-8."""
    return F.col("payload").cast("string")


def payload_size() -> Column:
    """Return the size of a message's payload in bytes."""
    return F.octet_length("payload").cast("bigint")


def payload_shape() -> Column:
    """Classify a message's payload as the first matching entry of ``PAYLOAD_SHAPES``."""
    text = payload_text()
    return (
        F.when(text.isNull(), "no_payload")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(~json_text.is_json(text), "not_json")
        .when(~json_text.is_json_object(text), "not_object")
        .otherwise("object")
    )


def event_json(zone: str) -> Column:
    """Serialise a row's 14 fields as a JSON event, including null fields."""
    values = {name: F.col(name) for name in FIELDS}
    values["ts"] = clock.format_wall_time(clock.to_wall_time(F.col("ts"), zone))
    event = F.struct(*(value.alias(EVENT_KEYS[name]) for name, value in values.items()))
    return F.to_json(event, {"ignoreNullFields": "false"})


# Streaming jobs rebuild the plan for every micro-batch, so the larger expressions below are cached.


@cache
def _parse_plain_event() -> Column:
    return json_text.parse_plain_object(payload_text(), JSON_FIELDS)


@cache
def _parse_payload(mend: RepairFn | None) -> Column:
    """Parse a payload into ``shape``, ``event`` (``JSON_FIELDS``) and the ``bad_metrics`` keys."""
    slow_path = bind(payload_shape(), lambda shape: _parse_field_by_field(shape, mend))
    if mend:
        return slow_path
    plain = F.col("plain")
    fast_path = _content(F.lit("object"), plain, F.array().cast("array<string>"))
    # The fast path reformats a non-string turbine id unless it is a positive integer.
    id_reformatted = (
        plain[EVENT_KEYS["turbine_id"]]
        .rlike(r'\A(?:[-\["]|\d++\.|0\z)')
        .eqNullSafe(True)
    )
    return F.when(json_text.is_parsed(plain) & ~id_reformatted, fast_path).otherwise(
        slow_path
    )


def _parse_field_by_field(shape: Column, mend: RepairFn | None) -> Column:
    """Extract the 14 values as strings, regardless of JSON type, and convert each separately."""
    members = json_text.extract_members(payload_text(), list(EVENT_KEYS.values()))
    raw_values = F.transform(F.when(shape == "object", members), json_text.value_text)
    if mend:
        raw_values = F.zip_with(F.lit(list(FIELDS)), raw_values, mend)

    def parse_field(text: Column) -> Column:
        return F.struct(text.alias("text"), parse_decimal(text).alias("number"))

    def build_result(parsed_fields: Column) -> Column:
        values = [
            parsed_fields[index]["number" if name in METRICS else "text"].alias(
                EVENT_KEYS[name]
            )
            for index, name in enumerate(FIELDS)
        ]
        event = F.struct(*values, F.lit(None).cast("string").alias(json_text.UNPARSED))
        bad_metrics = F.zip_with(
            F.lit([EVENT_KEYS[metric] for metric in METRICS]),
            F.slice(parsed_fields, FIELDS.index(METRICS[0]) + 1, len(METRICS)),
            lambda key, field: F.when(
                field["text"].isNotNull() & field["number"].isNull(), key
            ),
        )
        return _content(
            shape, event, F.filter(bad_metrics, lambda key: key.isNotNull())
        )

    return bind(F.transform(raw_values, parse_field), build_result)


def _content(shape: Column, event: Column, bad_metrics: Column) -> Column:
    return F.struct(
        shape.alias("shape"), event.alias("event"), bad_metrics.alias("bad_metrics")
    )


def _event_field(field: str) -> Column:
    return F.col("event")[EVENT_KEYS[field]]


@cache
def _verdict(zone: str) -> dict[str, Column]:
    shape = F.col("shape")
    bad_metrics = F.col("bad_metrics")
    wall_time = F.col("wall")
    has_bad_number = F.array_size(bad_metrics) > 0
    has_bad_ts = _event_field("ts").isNotNull() & wall_time.isNull()
    reason = (
        F.when(shape != "object", shape)
        .when(has_bad_number, "bad_number")
        .when(has_bad_ts, "bad_timestamp")
    )
    bad_keys = F.array_append(bad_metrics, F.when(has_bad_ts, EVENT_KEYS["ts"]))
    return {
        "ts": clock.to_latest_instant(wall_time, zone),
        "reason": reason,
        "bad_keys": F.when(
            has_bad_number | has_bad_ts, F.array_join(F.sort_array(bad_keys), ",")
        ),
    }
