"""Tests for loader and publisher validation, using Python's JSON parser as the reference."""

import math
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from rotorline.audits.payloads import profile_payload_keys
from rotorline.operators.admission import (
    IDENTIFIED,
    LOADABLE,
    NOT_FUTURE_DATED,
    TIMELY,
    ValidationPolicy,
)
from rotorline.operators.events import (
    get_accepted_events,
    event_json,
    has_reading_key,
    parse_events,
)
from rotorline.operators.log_lines import validate_lines
from rotorline.schema import FIELDS, FLEET_ZONE
from rotorline.sources.dataset import Dataset
from tests import awkward, plain_rules, samples
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    collect_rows,
)
from tests.samples import NOON, add_seconds, make_event, event_text, make_message

NULL_FIELDS = (None,) * len(FIELDS)


def generate_corrupted_texts(count: int) -> list[str]:
    """Events made up for the test, with a few characters inserted, replaced or removed."""
    rng = random.Random(11)
    fragments = [
        *"{}[]\",:\\ \t-+.0e5'/é\0",
        "",
        "null",
        "true",
        "NaN",
        "Infinity",
        "INF",
        "\\u0041",
    ]
    seeds = [
        event_text(make_event()),
        '{"Power": 1.5, "Note": "a"}',
        '{"Power": "2", "Grid": [{}]}',
    ]
    texts = []
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice([rng.randrange(len(text)), len(text) - rng.randrange(3)])
            text = (
                text[:pos] + rng.choice(fragments) + text[pos + rng.choice([0, 1, 3]) :]
            )
        texts.append(text)
    return texts


def leave_as_is(field, text):
    return text


def select_parse_results(parsed_df):
    field_cols = [F.when(F.col("reason").isNull(), F.col(name)) for name in FIELDS]
    return parsed_df.select("msg_offset", "reason", "bad_keys", *field_cols)


@pytest.mark.parametrize("mend", [None, leave_as_is], ids=["quickly", "carefully"])
def test_payload_validation_matches_python_reference(spark, mend):
    texts = [*awkward.EDGE_CASE_TEXTS, *generate_corrupted_texts(6000)]
    payloads = [*awkward.EDGE_CASE_BYTES, *(text.encode() for text in texts)]
    expected = [
        (offset, reason, bad_keys, *(fields or NULL_FIELDS))
        for offset, (reason, bad_keys, fields) in enumerate(
            map(plain_rules.judge, payloads)
        )
    ]
    assert len({row[1] for row in expected}) == 7
    parsed_df = parse_events(samples.messages(spark, payloads), FLEET_ZONE, mend)
    assert_same_rows(select_parse_results(parsed_df), expected)


def test_line_validation_matches_python_reference(spark):
    lines = [*awkward.EDGE_CASE_TEXTS, *generate_corrupted_texts(6000)]
    rows = [{"file_id": 1, "line_no": i, "line": line} for i, line in enumerate(lines)]
    expected = [
        (
            i,
            text,
            "valid" if plain_rules.is_json(text) else "invalid" if text else "blank",
        )
        for i, text in enumerate(map(str.strip, lines))
    ]
    validated_df = validate_lines(samples.create_df(spark, "log_lines", rows))
    assert_same_rows(validated_df.select("line_no", "payload", "verdict"), expected)


def test_non_utf8_line_is_invalid(spark):
    # The invalid UTF-8 byte is intentional.
    lines_df = samples.messages(spark, [b'{"Note": "\xff"}']).selectExpr(
        "string(payload) AS line"
    )
    assert validate_lines(lines_df).first().verdict == "invalid"


def test_fields_are_cast_independently(spark):
    text = (
        '{"Turbine_ID": 7, "Power": "1.5e2", "GearTemp": 1, "GearTemp": -Infinity, "power": true,'
        ' "Wind_Speed": 0.123456789, "Hub_Speed": null, "Timestamp": "2026-01-02 19:00:00"}'
    )
    [row] = collect_records(
        get_accepted_events(samples.messages(spark, [text]), FLEET_ZONE).select(*FIELDS)
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "turbine_id": "7",
        "power": 150.0,
        "gear_temp": -math.inf,
        "wind_speed": 0.123456789,
        "ts": datetime(2026, 1, 3, 1, tzinfo=UTC),
    }


def test_large_payloads_are_parsed_without_truncation(spark):
    note = 'x\\"}' * 500_000
    texts = [f'{{"Note": "{note}", "Power": 70}}{suffix}' for suffix in ("", " more")]
    parsed_df = parse_events(samples.messages(spark, texts), FLEET_ZONE)
    assert collect_rows(parsed_df.select("msg_offset", "reason", "power")) == [
        (0, None, 70.0),
        (1, "not_json", None),
    ]


def test_non_string_turbine_id_preserves_raw_json_text(spark):
    nested = '[1.50,"n1",{"a":-1e3}]'
    ids = ["1.50", "12345678.5", "1e999", "-0", "1E2", "0." + "3" * 30, "NaN", nested]
    texts = [f'{{"Turbine_ID": {text}, "Power": 1.50}}' for text in [*ids, '"1.50"']]
    accepted_df = get_accepted_events(samples.messages(spark, texts), FLEET_ZONE)
    assert_same_rows(
        accepted_df.select("turbine_id", "power"),
        [(text, 1.5) for text in [*ids, "1.50"]],
    )


def test_validation_is_independent_of_nesting_depth_and_token_length(spark):
    nested = "[" * 5000 + '"]"' + "]" * 5000
    key = 'é\\"' * 40_000
    number = "70." + "0" * 5000
    members = [
        f'"Grid": {nested}',
        f'"{key}" : 1',
        f'"Note": "{key}"',
        f'"Power": {number}',
    ]
    texts = [f'{{"Power": 70, {member}, "Turbine_ID": {nested}}}' for member in members]
    # Deliberately malformed payloads with the same depth and token lengths.
    malformed = [
        f'{{"a": {nested}]}}',
        f'{{"{key}\\x": 1}}',
        f'["{key}": 1]',
        f'{{"a": 0{number}}}',
    ]
    messages_df = samples.messages(
        spark, [*texts, *malformed, f'{{"Power": {nested}}}', nested]
    )
    parsed_df = parse_events(messages_df, FLEET_ZONE).select(
        "msg_offset", "reason", *FIELDS
    )
    rows = sorted(collect_rows(parsed_df))
    reasons = [None] * 4 + ["not_json"] * 4 + ["bad_number", "not_object"]
    assert [row[1] for row in rows] == reasons
    assert all(set(row[2:]) == {nested, 70.0, None} for row in rows[:4])

    lines_df = validate_lines(messages_df.selectExpr("string(payload) AS line"))
    assert_same_rows(
        lines_df.groupBy("verdict").count(), [("valid", 6), ("invalid", 4)]
    )
    profile_df = (
        profile_payload_keys(messages_df)
        .filter("NOT expected")
        .select("json_key", "value_type")
    )
    assert_same_rows(
        profile_df, [("Grid", "array"), ('é"' * 40_000, "number"), ("Note", "string")]
    )


def test_events_round_trip_through_json(spark):
    events = [
        make_event(),
        make_event(
            'a "b",\n\\ é}', power=math.nan, gear_temp=-math.inf, wind_speed=1e-300
        ),
        dict.fromkeys(FIELDS),
    ]
    readings_df = samples.readings(spark, events)
    accepted_df = get_accepted_events(
        readings_df.select(event_json(FLEET_ZONE).alias("payload")), FLEET_ZONE
    )
    assert_same_rows(accepted_df.select(*FIELDS), readings_df.select(*FIELDS))


def test_filters_do_not_duplicate_json_parsing(spark, recorded_dir):
    parsed_df = parse_events(Dataset(spark, recorded_dir).messages(), FLEET_ZONE)
    filtered_df = parsed_df.filter(
        F.col("reason").isNull() & has_reading_key() & (F.col("power") > 0)
    )
    assert (
        0
        < get_physical_plan(filtered_df).count("from_json")
        == get_physical_plan(parsed_df).count("from_json")
        <= 3
    )


@pytest.mark.parametrize(
    ("admission", "reasons"),
    [
        (LOADABLE, [None, None, None, None, None, None]),
        (IDENTIFIED, ["unidentified", None, None, None, None, None]),
        (NOT_FUTURE_DATED, ["unidentified", "future_dated", None, None, None, None]),
        (TIMELY, ["unidentified", "future_dated", None, None, "late", None]),
        (ValidationPolicy(nul_free=True), [None, None, None, None, None, "unstorable"]),
    ],
)
def test_validation_policy_sets_reason_for_each_failed_rule(spark, admission, reasons):
    delays = enumerate([-1, 0, 3600, 3601], start=1)
    rows = [
        make_message(0, make_event(turbine_id=None)),
        *(
            make_message(offset, make_event(), add_seconds(NOON, delay))
            for offset, delay in delays
        ),
        make_message(5, make_event("Turbine\0")),
    ]
    parsed_df = parse_events(
        samples.create_df(spark, "topic_messages", rows), FLEET_ZONE
    )
    validated_df = admission.apply(parsed_df).select("msg_offset", "reason")
    assert collect_rows(validated_df) == list(enumerate(reasons))
