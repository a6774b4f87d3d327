"""Schema evolution: adds columns for new producer fields and backfills them for existing rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.functions import json_text
from rotorline.functions.numbers import parse_decimal
from rotorline.functions.once import with_pushdown_barrier
from rotorline.operators.events import (
    get_accepted_events,
    has_reading_key,
    payload_text,
)
from rotorline.operators.pruning import build_event_day_filter
from rotorline.schema import ARRIVAL_ORDER, FIELDS
from rotorline.workspace import materialize_lookup

# JSON types accepted for each column type.
_JSON_TYPES = {
    "string": ("string", "number"),
    "double": ("string", "number"),
    "boolean": ("boolean",),
}


class NewColumn(NamedTuple):
    """Maps a top-level JSON ``key`` to a column ``name`` and type: string, double or boolean."""

    key: str
    name: str
    data_type: str

    def value(self, tagged_value: Column) -> Column:
        """Cast a JSON value to the column type, or null. String columns keep numbers verbatim."""
        is_compatible = json_text.value_type(tagged_value).isin(
            *_JSON_TYPES[self.data_type]
        )
        text = F.when(is_compatible, json_text.value_text(tagged_value))
        return (
            parse_decimal(text)
            if self.data_type == "double"
            else text.cast(self.data_type)
        )


def backfill_columns(
    readings: DataFrame,
    messages: DataFrame,
    columns: Sequence[NewColumn],
    time_zone: str,
) -> DataFrame:
    """Return all ``readings`` with ``columns`` set to the latest non-null values in their messages.

    Messages are matched to rows on all 14 fields. Previously backfilled values are preserved if
    the topic no longer has a value. Only payloads that may contain a requested key are parsed,
    and only rows from the same days are joined.
    """
    keys = [column.key for column in columns]
    names = [column.name for column in columns]
    # Keys appear verbatim in a payload unless escaped, so also keep payloads with a backslash.
    candidates = messages.filter(F.exists(F.lit([*keys, "\\"]), _payload_contains))
    events = get_accepted_events(candidates, time_zone).filter(has_reading_key())
    events = with_pushdown_barrier(
        events, members=json_text.extract_members(payload_text(), keys)
    )

    def get_latest_value(index: int) -> Column:
        value = columns[index].value(F.col("members")[index])
        value_by_arrival = F.when(
            value.isNotNull(), F.struct(*ARRIVAL_ORDER, value.alias("value"))
        )
        return F.max(value_by_arrival)["value"].alias(names[index])

    latest_values = F.struct(*map(get_latest_value, range(len(columns)))).alias(
        "_found"
    )
    value_lookup = materialize_lookup(
        events.groupBy(F.struct(*FIELDS).alias("_event")).agg(latest_values)
    )
    is_affected_day = build_event_day_filter(
        value_lookup.select("_event.ts")
    ).eqNullSafe(True)

    missing_columns = {
        name: F.lit(None).cast(data_type)
        for _, name, data_type in columns
        if name not in readings.columns
    }
    readings = readings.withColumns(missing_columns)
    backfilled = (
        readings.filter(is_affected_day)
        .join(value_lookup, F.struct(*FIELDS) == F.col("_event"), "left")
        .withColumns({name: F.coalesce(F.col("_found")[name], name) for name in names})
    )
    return backfilled.select(*readings.columns).union(readings.filter(~is_affected_day))


def _payload_contains(text: Column) -> Column:
    return payload_text().contains(text)
