"""Reprocesses quarantined messages after applying formatting repairs that preserve their meaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.functions.text import BYTE_ORDER_MARK
from rotorline.operators.events import is_accepted, parse_events
from rotorline.schema import POSITION_KEY
from rotorline.sources.tables import AppendTable

_WRITER = "repair"
_REPAIRABLE = ("not_json", "bad_number", "bad_timestamp")


def repair_events(rejects: DataFrame, time_zone: str) -> DataFrame:
    """Repair rejected messages and return only those that now parse successfully.

    Strips one leading byte order mark, nulls empty or ``n/a`` metrics, converts decimal commas
    to points, and replaces a ``T`` between date and time with a space.
    """
    bom = BYTE_ORDER_MARK.encode()
    payload = F.col("payload")
    without_bom = F.when(
        F.startswith(payload, F.lit(bom)), F.substr(payload, F.lit(len(bom) + 1))
    )
    candidates = rejects.filter(F.col("reason").isin(*_REPAIRABLE)).select(
        *POSITION_KEY, without_bom.otherwise(payload).alias("payload")
    )
    return parse_events(candidates, time_zone, mend=_repair_field).filter(is_accepted())


def get_unresolved_rejects(quarantine: AppendTable, table: AppendTable) -> DataFrame:
    """Return the quarantined messages not yet repaired and loaded into ``table``."""
    repaired = table.read(step for step in table.steps() if step.writer == _WRITER)
    return quarantine.read().join(repaired, list(POSITION_KEY), "left_anti")


def reload_rejects(quarantine: AppendTable, table: AppendTable, time_zone: str) -> None:
    """Append the repairable unresolved rejects to ``table``, leaving ``quarantine`` unchanged."""
    step = table.next_step(_WRITER)
    table.append(
        repair_events(get_unresolved_rejects(quarantine, table), time_zone), step
    )


def _repair_field(field: Column, text: Column) -> Column:
    return (
        F.when(field == "turbine_id", text)
        .when(field == "ts", F.regexp_replace(text, r"\A(.{10})T", "$1 "))
        .when(
            ~text.isin("", "n/a"),
            F.regexp_replace(text, r"\A(-?\d++),(\d++)\z", "$1.$2"),
        )
    )
