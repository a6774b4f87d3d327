"""A small dataset, made up for the tests, that sits on every edge the jobs know.

Series cross midnight, month ends, the training cutoff and both clock changes. Pauses and delays
hit their limits exactly, ids and offsets jump over many blocks, and one event has many copies.
"""

import math
import random
from datetime import UTC, datetime

from rotorline.schema import METRICS
from tests import plain_rules
from tests.samples import BOUNDS, add_seconds, make_event, event_text, make_message

_BOUNDARY_TIMESTAMPS = [
    datetime(2025, 3, 1, tzinfo=UTC),
    datetime(2025, 3, 9, 8, tzinfo=UTC),
    datetime(2025, 7, 1, tzinfo=UTC),
    datetime(2025, 11, 2, 7, tzinfo=UTC),
]
_EDGE_CASE_IDS = [
    None,
    "",
    " turbine_2 ",
    "TURBINE_3",
    "Türbine_4",
    'Turbine_5, "b"',
    "Turbine_77",
    "Turbine_07",
]
_EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -999.0, 1e-7, 2.5e21, 3.5]
_EVENT_INTERVALS = [8] * 50 + [0, 0, 1, 10, 30, 31, 59, 60, 61, 0.25]
_DELAYS = [45] * 10 + [-1, 0, 3600, 3600.5, 90_000]

# Synthetic malformed or unusual payloads.
EDGE_CASE_TEXTS = [
    "",
    " \t",
    "\u00a0{}\u3000",
    "{}",
    "[]",
    "null",
    "17",
    '"{text"',
    "1,2",
    '1,"end"] more',
    "{'Power': 1}",
    '{"Power": 1,}',
    '{"Power": 01}',
    '{"Power": +INF}',
    '{"Power": -INF}',
    '{"Power": +Infinity}',
    '{"Power": nan}',
    '{"Power": 1} more',
    '{"Power": 1}{"Power": 2}',
    '{"Power": 1}}',
    '{"Power": "a\tb"}',
    '{"Power": "\\x"}',
    "{Power: 1}",
    '{"Power": NaN, "GearTemp": -Infinity, "Wind_Speed": "Infinity"}',
    '{"Power": "\\"NaN\\""}',
    '{"Power": "+8.5e2", "Hub\\u005fSpeed": 2, "GearTemp": 1E2}',
    '{"Power": " 1"}',
    '{"Power": "1\\n"}',
    '{"Power": "1.5d", "GearTemp": true, "Bearing_Temp": [1], "Timestamp": 5}',
    '{"Power": "off", "Power": 70}',
    '{"Power": 70, "Power": null}',
    '{"Power": 70, "Power": "off"}',
    '{"Power": "456,46", "GearTemp": "n/a", "Wind_Speed": "", "Timestamp": "2025-10-14T09:58:58"}',
    '{"power": 1, "TIMESTAMP": null, "Grid": {"Power": "x"}, "": [], "Note": "a \\"b\\" }{"}',
    '{"Turbine_ID": 10, "Timestamp": "2025-03-09 02:30:00"}',
    '{"Turbine_ID": true, "Timestamp": "2025-11-02 01:30:00"}',
    '{"Turbine_ID": "s", "Timestamp": "2025-02-30 01:30:00"}',
    '{"Timestamp": "2025-02-03 24:00:00"}',
    '{"Timestamp": "2025-2-3 01:00:00"}',
    "\ufeff" + event_text(make_event()),
    "\x00\x00" + event_text(make_event("Turbine_2")),
    event_text(make_event("Turbine_3"))[:90] + event_text(make_event("Turbine_4")) * 2,
    event_text(make_event(ts="2025-13-01 00:00:00")),
    event_text(make_event("null"), separators=(",", ":")),
]
EDGE_CASE_BYTES = [
    None,
    b"\xff{}",
    b'{"Note": "\xc0\xaf"}',
    b'{"Note": "\xed\xa0\x80"}',
    b"\n{\n}\r\n",
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = list(_generate_events(rng))
    readings = _generate_readings(rng, events)
    messages = _generate_messages(rng, events)
    lines = _generate_log_lines(rng, events)
    roster = [
        {"turbine_id": f"Turbine_{n}", "site_id": 1 + n // 6} for n in range(1, 9)
    ]
    return {
        "turbine_readings": readings,
        "topic_messages": messages,
        "log_lines": lines,
        "delivery_reports": _reports(rng, lines, messages),
        "group_commits": _generate_commits(rng, messages),
        "export_lines": _generate_export_lines(rng, readings),
        "turbine_roster": [*roster, {"turbine_id": "TURBINE_3", "site_id": 9}],
    }


def _generate_events(rng: random.Random):
    for boundary in _BOUNDARY_TIMESTAMPS:
        for turbine in range(1, 7):
            ts, values, stuck_values = (
                add_seconds(boundary, -rng.randrange(300, 500)),
                make_event(),
                {},
            )
            for _ in range(200 if turbine == 1 else 70):
                ts = add_seconds(
                    ts, rng.choice(_EVENT_INTERVALS + [300, 301] * (turbine == 6))
                )
                if rng.random() < 0.05:
                    stuck_values = {
                        metric: values[metric] for metric in rng.sample(METRICS, 2)
                    }
                wind_speed = min(
                    25, max(2, values["wind_speed"] + rng.choice([-0.25, 0, 0.25]))
                )
                values = {
                    **{m: round(rng.gauss(sum(BOUNDS[m]) / 2, 1), 2) for m in METRICS},
                    "nacelle_position": rng.choice([0.0, 5.0, 350.0, 360.0]),
                    "wind_direction": rng.choice([0.0, 11.25, 170.0, 348.75, 360.0]),
                    "hub_speed": 3.0,
                    "wind_speed": wind_speed,
                    "power": round(wind_speed * 50 + rng.gauss(0, 20), 2),
                    "bearing_temp": round(
                        rng.gauss(20 + turbine * boundary.month / 2, 1), 2
                    ),
                    "generator_temp": rng.choice(
                        [100.0, 110.0, 120.0, 125.5, *[115.0] * 4]
                    ),
                    **stuck_values,
                }
                event = make_event(f"Turbine_{turbine}", ts, **values)
                yield event | _generate_dirty_fields(rng)


def _generate_dirty_fields(rng: random.Random) -> dict:
    metric = rng.choice(METRICS)
    overrides = [
        {metric: rng.choice(_EDGE_CASE_VALUES)},
        {metric: rng.choice(_EDGE_CASE_VALUES)},
        {metric: rng.choice(BOUNDS[metric])},
        {"turbine_id": rng.choice(_EDGE_CASE_IDS)},
        {"ts": rng.choice([None, datetime(2024, 1, 1, tzinfo=UTC)])},
    ]
    return rng.choice(overrides) if rng.random() < 0.15 else {}


def _generate_ascending_ids(rng: random.Random, start: int):
    while True:
        start += rng.choice([1] * 40 + [2, 7, 1 << 18, 1 << 33])
        yield start


def _generate_readings(rng: random.Random, events: list[dict]) -> list[dict]:
    sampled = [event for event in events if rng.random() < 0.95]
    corrected = [event | {"power": 77.0} for event in rng.sample(sampled, 30)]
    null_event = dict.fromkeys(make_event())
    rows = [
        *sampled,
        *rng.sample(sampled, 60),
        *corrected,
        *[sampled[3]] * 300,
        null_event,
        null_event,
    ]
    return [
        {"id": row_id, **event}
        for row_id, event in zip(_generate_ascending_ids(rng, 0), rows)
    ]


def _generate_messages(rng: random.Random, events: list[dict]) -> list[dict]:
    offsets = [_generate_ascending_ids(rng, start) for start in (-1, 900, 1 << 40)]
    sampled = [event for event in events if rng.random() < 0.7]
    rows = []
    for payload in [
        *sampled,
        *rng.sample(sampled, 50),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_BYTES,
    ]:
        partition_no = rng.choice([0, 0, 1, 2])
        event_ts = (
            isinstance(payload, dict) and payload["ts"] or _BOUNDARY_TIMESTAMPS[-1]
        )
        broker_ts = add_seconds(event_ts.replace(microsecond=0), rng.choice(_DELAYS))
        rows.append(
            make_message(next(offsets[partition_no]), payload, broker_ts, partition_no)
        )
    return rows


def _generate_log_lines(rng: random.Random, events: list[dict]) -> list[dict]:
    texts = [event_text(event) for event in events if rng.random() < 0.4]
    files = {
        -3: [*texts, *texts[:20]],
        5: EDGE_CASE_TEXTS,
        6: ["\ufeff" + texts[0], texts[1]],
        7: [""],
        8: ["\ufeff"],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=(1 << 18) - 100)
    ]


def _reports(rng: random.Random, lines: list[dict], messages: list[dict]) -> list[dict]:
    reports = []
    for run_id in (1, 2, 3):
        for line in rng.sample(lines, 350):
            message = rng.choice(messages)
            reports.append(
                {
                    **line,
                    "run_id": run_id,
                    "error_text": rng.choice(
                        [None, None, None, "timed out", "Zu spät", ""]
                    ),
                    "partition_no": rng.choice([message["partition_no"]] * 9 + [None]),
                    "msg_offset": rng.choice(
                        [message["msg_offset"] + rng.randrange(2)] * 9 + [None]
                    ),
                    "report_ts": add_seconds(
                        message["broker_ts"], rng.choice([2, 2, -300, 300, 300.5])
                    ),
                }
            )
    return reports + rng.sample(reports, 40)


def _generate_commits(rng: random.Random, messages: list[dict]) -> list[dict]:
    commits = []
    for commit_id, message in zip(
        _generate_ascending_ids(rng, 0), rng.sample(messages, 150)
    ):
        groups = ["checker", "Loader"] + ["loader"] * (message["partition_no"] != 1)
        offset = message["msg_offset"] + rng.choice([0, 1, 1, 5])
        commits.append((commit_id, rng.choice(groups), message["partition_no"], offset))
    commits += [
        (-1, "expired", 1, 3),
        (-2, "elsewhere", 44, 0),
        (-3, "elsewhere", 44, 9),
    ]
    columns = ("commit_id", "group_name", "partition_no", "next_offset")
    return [
        dict(zip(columns, commit), commit_ts=_BOUNDARY_TIMESTAMPS[0])
        for commit in commits
    ]


def _generate_export_lines(rng: random.Random, readings: list[dict]) -> list[dict]:
    valid_line = plain_rules.format_dump_line({"id": 5, **make_event()})
    # Synthetic malformed or unusual records.
    edge_cases = [
        "",
        "id,turbine_id",
        '"id"',
        valid_line.replace('"', ""),
        valid_line + ',"checked"',
        valid_line[:-9],
        valid_line[1:],
        '"9"' + valid_line[1:],
        "-" + valid_line,
        "9223372036854775807" + valid_line[1:],
        "9223372036854775808" + valid_line[1:],
        valid_line.replace('"180"', '""'),
        valid_line.replace('"180"', '"12,5"'),
        valid_line.replace('"180"', '"1e2"'),
        valid_line.replace("Turbine_1", 'Tur"bine'),
        valid_line.replace("-06", ""),
        valid_line.replace("-06", "+09"),
        valid_line.replace("03-04", "02-30"),
        "12" + "," * 14,
    ]

    def build_dump(rows: list[dict]) -> list[str]:
        overrides = [{}] * 6 + [{"power": 51.0}, {"id": rng.randrange(1 << 20)}]
        sampled = (row for row in rows if rng.random() < 0.9)
        return [
            plain_rules.format_dump_line(row | rng.choice(overrides)) for row in sampled
        ]

    files = {
        1: build_dump(readings[:300]),
        2: build_dump(readings[200:500] * 2),
        3: edge_cases,
        4: [""],
        5: ["x"],
    }
    return [
        {"export_id": export_id, "line_no": line_no, "line": line}
        for export_id, lines in files.items()
        for line_no, line in enumerate([plain_rules.DUMP_HEADER, *lines])
    ]
