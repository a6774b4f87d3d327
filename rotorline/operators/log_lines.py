"""The publisher's validation and parsing rules for JSON Lines logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.functions import json_text
from rotorline.functions.once import with_pushdown_barrier
from rotorline.functions.text import BYTE_ORDER_MARK, strip_white_space
from rotorline.operators.events import get_accepted_events, has_reading_key
from rotorline.schema import EVENT_KEYS, FIELDS

BLANK = "blank"
INVALID = "invalid"
VALID = "valid"

_EVENT_PREFIX = '{"' + EVENT_KEYS["turbine_id"] + '"'


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``payload`` (the ``line`` with surrounding whitespace trimmed) and a ``verdict``.

    A line is valid if it is UTF-8 and contains exactly one JSON value of any type. Validating the
    value's content is left to the loader.
    """
    payload = F.col("payload")
    df = _with_payload(lines).withColumn("plain", json_text.parse_plain_object(payload))
    verdict = (
        F.when(payload == "", BLANK)
        .when(json_text.is_parsed(F.col("plain")), VALID)
        .when(F.is_valid_utf8(payload) & json_text.is_json(payload), VALID)
        .otherwise(INVALID)
    )
    return with_pushdown_barrier(df, verdict=verdict).drop("plain")


def has_verdict(verdict: str) -> Column:
    """Return whether a validated line has the given verdict."""
    return F.col("verdict") == verdict


def classify_corruption() -> Column:
    """Return the first matching corruption type for an invalid line.

    NUL bytes and truncated lines suggest a logger lost power, concatenated records suggest
    concurrent writers to one file, and byte order marks suggest an edited or concatenated file.
    """
    text = F.col("payload")
    return (
        F.when(~F.is_valid_utf8(text), "not_utf8")
        .when(text.contains("\0"), "nul_bytes")
        .when(text.startswith(BYTE_ORDER_MARK), "byte_order_mark")
        .when(~text.contains("{"), "plain_text")
        .when(F.substr(text, F.lit(2)).contains(_EVENT_PREFIX), "glued")
        .when(~text.contains("}"), "cut_off")
        .when(~text.endswith("}"), "trailing_text")
        .otherwise("bad_syntax")
    )


def logged_events(lines: DataFrame, zone: str) -> DataFrame:
    """Return the lines that would be loaded into the table, with their typed fields."""
    return get_accepted_events(_with_payload(lines).drop("line"), zone).drop("payload")


def salvage_fragments(lines: DataFrame, zone: str) -> DataFrame:
    """Recover complete events from invalid lines concatenated or truncated by interrupted appends.

    A fragment runs from ``{`` to ``}`` with no braces in between. It is kept if the loader would
    accept it and it has a turbine_id and ts. Partial events are never completed or inferred.
    """
    fragments = F.regexp_extract_all("payload", F.lit(r"\{[^{}]*+\}"), 0)
    fragments_df = (
        validate_lines(lines)
        .filter(has_verdict(INVALID))
        .select("file_id", "line_no", F.posexplode(fragments).alias("place", "payload"))
    )
    return (
        get_accepted_events(fragments_df, zone)
        .filter(has_reading_key())
        .select(
            "file_id", "line_no", (F.col("place") + 1).alias("fragment_no"), *FIELDS
        )
    )


def _with_payload(lines: DataFrame) -> DataFrame:
    return lines.withColumn("payload", strip_white_space(F.col("line")))
