"""Row-by-row Python reference implementation of the payload and CSV dump rules, to verify Spark."""

import json
import math
import re
from datetime import UTC, datetime
from decimal import Decimal
from zoneinfo import ZoneInfo

from rotorline.schema import EVENT_KEYS, FLEET_ZONE, METRICS

DUMP_HEADER = ",".join(
    f'"{name}"' for name in ("id", "turbine_id", *METRICS, "timestamp")
)

_DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity", re.ASCII)
_FIELD = re.compile(r'("(?:[^"]|"")*"|[^",]*),')


def is_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def judge(payload: bytes | None) -> tuple[str | None, str | None, tuple | None]:
    """Validate a payload, returning its rejection reason and bad keys, or its 14 parsed fields."""
    if payload is None:
        return "no_payload", None, None
    try:
        document = json.loads(payload.decode())
    except UnicodeDecodeError:
        return "not_utf8", None, None
    except ValueError:
        return "not_json", None, None
    if not isinstance(document, dict):
        return "not_object", None, None

    fields, bad_keys = [], []
    for name, key in EVENT_KEYS.items():
        convert = {"turbine_id": _to_text, "ts": _parse_timestamp}.get(
            name, _parse_number
        )
        try:
            fields.append(None if document.get(key) is None else convert(document[key]))
        except (TypeError, ValueError):
            bad_keys.append(key)
    if not bad_keys:
        return None, None, tuple(fields)
    reason = "bad_timestamp" if bad_keys == ["Timestamp"] else "bad_number"
    return reason, ",".join(sorted(bad_keys)), None


def dump_record(line: str) -> tuple | None:
    """Parse a CSV dump line into 15 typed values, or return None if it is invalid."""
    raw = _FIELD.findall(line + ",")
    if len(raw) != 15 or ",".join(raw) != line:
        return None
    row_id, turbine_id, *metrics, ts = (
        field[1:-1].replace('""', '"') if field.startswith('"') else field or None
        for field in raw
    )
    if not re.fullmatch("[0-9]+", row_id or "") or int(row_id) >= 2**63:
        return None
    try:
        numbers = [None if text is None else _parse_number(text) for text in metrics]
        return (
            int(row_id),
            turbine_id,
            *numbers,
            None if ts is None else _parse_offset_timestamp(ts),
        )
    except ValueError:
        return None


def format_dump_line(reading: dict) -> str:
    ts = reading["ts"] and reading["ts"].astimezone(ZoneInfo(FLEET_ZONE))
    fields = [
        reading["turbine_id"],
        *(plain_decimal(reading[metric]) for metric in METRICS),
        ts and ts.isoformat(" ", "seconds").removesuffix(":00"),
    ]
    quoted = (
        "" if text is None else '"' + text.replace('"', '""') + '"' for text in fields
    )
    return ",".join([str(reading["id"]), *quoted])


def plain_decimal(value: float | None) -> str | None:
    if value is None:
        return None
    if not math.isfinite(value):
        return json.dumps(value)
    return format(Decimal(repr(value)).normalize(), "f")


def _to_text(value) -> str:
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def _parse_number(value) -> float:
    if (
        isinstance(value, bool)
        or isinstance(value, str)
        and not _DECIMAL.fullmatch(value)
    ):
        raise ValueError(value)
    return float(value)


def _parse_timestamp(text) -> datetime:
    wall_time = datetime.fromisoformat(text)
    if wall_time.tzinfo or wall_time.isoformat(" ", "seconds") != text:
        raise ValueError(text)
    zone = ZoneInfo(FLEET_ZONE)
    return max(
        wall_time.replace(tzinfo=zone, fold=fold).astimezone(UTC) for fold in (0, 1)
    )


def _parse_offset_timestamp(text: str) -> datetime:
    ts = datetime.fromisoformat(text)
    if ts.isoformat(" ", "seconds") != f"{text}:00" or not 0 <= int(text[20:]) <= 18:
        raise ValueError(text)
    return ts.astimezone(UTC)
