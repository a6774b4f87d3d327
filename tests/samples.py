"""Builders for telemetry. Everything they make is made up for the tests."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rotorline.schema import EVENT_KEYS, FLEET_ZONE, METRICS

BOUNDS = {
    "nacelle_position": (0.0, 360.0),
    "wind_direction": (0.0, 360.0),
    "ambient_air_temp": (-30.0, 45.0),
    "bearing_temp": (10.0, 70.0),
    "blade_pitch_angle": (0.0, 210.0),
    "gearbox_sump_temp": (20.0, 130.0),
    "generator_speed": (40.0, 60.0),
    "hub_speed": (1.0, 5.0),
    "power": (50.0, 1500.0),
    "wind_speed": (2.0, 25.0),
    "gear_temp": (50.0, 350.0),
    "generator_temp": (25.0, 150.0),
}
NOON = datetime(2025, 3, 4, 12, tzinfo=UTC)
MIDNIGHT = datetime(2025, 3, 5, tzinfo=UTC)

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_REAL = pa.float64()
_POSITION = {"partition_no": _LONG, "msg_offset": _LONG}
SCHEMAS = {
    "log_lines": {"file_id": _LONG, "line_no": _LONG, "line": _TEXT},
    "topic_messages": {
        **_POSITION,
        "topic": _TEXT,
        "msg_key": pa.binary(),
        "payload": pa.binary(),
        "broker_ts": _TIME,
    },
    "delivery_reports": {
        **dict.fromkeys(["run_id", "file_id", "line_no"], _LONG),
        "error_text": _TEXT,
        **_POSITION,
        "report_ts": _TIME,
    },
    "group_commits": {
        "commit_id": _LONG,
        "group_name": _TEXT,
        "partition_no": _LONG,
        "next_offset": _LONG,
        "commit_ts": _TIME,
    },
    "turbine_readings": {
        "id": _LONG,
        "turbine_id": _TEXT,
        **dict.fromkeys(METRICS, _REAL),
        "ts": _TIME,
    },
    "export_lines": {"export_id": _LONG, "line_no": _LONG, "line": _TEXT},
    "turbine_roster": {"turbine_id": _TEXT, "site_id": _LONG},
    "metric_domains": {
        "metric": _TEXT,
        "json_key": _TEXT,
        "min_value": _REAL,
        "max_value": _REAL,
    },
}
_LOOKUPS = {
    "turbine_roster": [
        {"turbine_id": f"Turbine_{n}", "site_id": 1 + n // 7} for n in range(1, 10)
    ],
    "metric_domains": [
        {
            "metric": metric,
            "json_key": EVENT_KEYS[metric],
            "min_value": low,
            "max_value": high,
        }
        for metric, (low, high) in BOUNDS.items()
    ],
}


def add_seconds(start: datetime, seconds: float) -> datetime:
    return start + timedelta(seconds=seconds)


def make_event(turbine_id="Turbine_1", ts=NOON, **metrics) -> dict:
    """Build an event with all 14 fields. Each metric defaults to the midpoint of its range."""
    midpoints = {metric: (low + high) / 2 for metric, (low, high) in BOUNDS.items()}
    return {"turbine_id": turbine_id, **midpoints, **metrics, "ts": ts}


def event_text(fields: dict, **dumps_options) -> str:
    ts = fields["ts"]
    if isinstance(ts, datetime):
        ts = ts.astimezone(ZoneInfo(FLEET_ZONE)).strftime("%Y-%m-%d %H:%M:%S")
    values = {**fields, "ts": ts}
    return json.dumps(
        {key: values[name] for name, key in EVENT_KEYS.items()}, **dumps_options
    )


def make_message(offset: int, payload, broker_ts=None, partition_no=0) -> dict:
    """Build a topic message from an event dict, string or bytes.

    For an event, ``broker_ts`` defaults to one minute after the event time.
    """
    if isinstance(payload, dict):
        if broker_ts is None and isinstance(payload["ts"], datetime):
            broker_ts = add_seconds(payload["ts"], 60)
        payload = event_text(payload)
    return {
        "partition_no": partition_no,
        "msg_offset": offset,
        "topic": "telemetry",
        "payload": payload.encode() if isinstance(payload, str) else payload,
        "broker_ts": broker_ts or NOON,
    }


def assign_ids(events, first_id=1) -> list[dict]:
    return [{"id": row_id, **fields} for row_id, fields in enumerate(events, first_id)]


def create_arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def create_df(spark: SparkSession, name: str, rows=None) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(name, _LOOKUPS[name] if rows is None else rows)
    )


def readings(spark: SparkSession, events, first_id=1) -> DataFrame:
    return create_df(spark, "turbine_readings", assign_ids(events, first_id))


def messages(spark: SparkSession, payloads) -> DataFrame:
    return create_df(
        spark, "topic_messages", (make_message(*pair) for pair in enumerate(payloads))
    )


def write_dataset(folder: Path, **tables) -> str:
    """Write a Parquet dataset. Omitted tables are empty, except lookups, which use default rows."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, _LOOKUPS.get(name, []))
        pq.write_table(create_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)
