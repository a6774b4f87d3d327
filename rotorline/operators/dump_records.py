"""Parsing and serialisation of CSV dumps of the readings table.

A record has an unquoted id and 14 quoted fields. Null is an empty unquoted field, as opposed to
the empty string ``""``, and timestamps include their UTC offset. Spark's CSV reader cannot
distinguish null from ``""`` and tolerates malformed quoting, so records are validated against the
format's grammar before Spark parses them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.functions import clock
from rotorline.functions.numbers import DECIMAL, plain_decimal
from rotorline.functions.once import with_pushdown_barrier
from rotorline.functions.text import full_match
from rotorline.schema import METRICS

HEADER = ",".join(f'"{name}"' for name in ("id", "turbine_id", *METRICS, "timestamp"))

SKIPPED, GOOD, BAD = "skipped", "good", "bad"

_OTHER_FIELDS = ", ".join(
    ["id bigint", *(f"{metric} double" for metric in METRICS), "ts string"]
)
_NON_FINITE_CSV_OPTIONS = {
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def _maybe_quoted(pattern: str) -> str:
    return f'(?:"{pattern}"|{pattern})'


_TEXT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = ",".join(
    [
        _maybe_quoted(r"\d++"),
        _TEXT_FIELD_PATTERN,
        *[_maybe_quoted(DECIMAL) + "?+"] * len(METRICS),
        _maybe_quoted(clock.WALL_TIME + r"[+-]\d\d") + "?+",
    ]
)


def parse_records(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each ``line``, plus the typed ``READING_SCHEMA`` columns if valid.

    Empty lines and headers are skipped wherever they occur. One invalid field rejects the record.
    """
    line = F.col("line")
    is_skipped = (line == "") | line.rlike(r'\A(?:id|"id")(?:,|\z)')
    # Only turbine_id can contain commas or quotes, so locate the other fields from either end.
    trailing_fields = F.substring_index(line, ",", -len(METRICS) - 1)
    other_fields = F.concat_ws(",", F.substring_index(line, ",", 1), trailing_fields)
    is_well_formed = F.col("well_formed")
    df = with_pushdown_barrier(
        with_pushdown_barrier(lines, well_formed=full_match(line, _RECORD_PATTERN)),
        turbine=F.when(
            is_well_formed, F.regexp_extract(line, f",({_TEXT_FIELD_PATTERN})", 1)
        ),
        others=F.when(
            is_well_formed,
            F.from_csv(other_fields, _OTHER_FIELDS, _NON_FINITE_CSV_OPTIONS),
        ),
    )
    df = df.select("*", "others.*", _unquote(F.col("turbine")).alias("turbine_id"))
    df = df.withColumn("ts", F.col("ts").try_cast("timestamp"))

    # The regex cannot catch two errors: an id that overflows and a nonexistent date.
    is_valid = F.col("id").isNotNull() & (F.col("ts").isNotNull() | line.endswith(","))
    verdict = F.when(is_skipped, SKIPPED).when(is_valid, GOOD).otherwise(BAD)
    return df.select(
        *lines.columns, verdict.alias("verdict"), "id", "turbine_id", *METRICS, "ts"
    )


def is_valid_record() -> Column:
    """Return whether a parsed line is a record with 15 valid fields."""
    return F.col("verdict") == GOOD


def is_malformed_record() -> Column:
    """Return whether a parsed line is a malformed record."""
    return F.col("verdict") == BAD


def clear_valid_raw_lines(records: DataFrame) -> DataFrame:
    """Set the raw ``line`` to null unless the record is malformed, to reduce cache size."""
    return records.withColumn("line", F.when(is_malformed_record(), F.col("line")))


def render_records(readings: DataFrame, zone: str) -> DataFrame:
    """Serialise each reading as a CSV ``line`` with no terminator. Times are local to ``zone``."""
    # Java's default formatting works once ".0" is stripped, except for the rare values that it
    # writes in scientific notation.
    fast_path = F.concat_ws(
        ",", *(_quote(F.col(metric).cast("string")) for metric in METRICS)
    )
    slow_path = F.transform(
        F.array(*METRICS), lambda value: _quote(plain_decimal(value))
    )
    metrics_csv = F.col("numbers")
    fields = (
        F.col("id").cast("string"),
        _quote(F.replace("turbine_id", F.lit('"'), F.lit('""'))),
        F.when(metrics_csv.contains("E"), F.array_join(slow_path, ",")).otherwise(
            F.replace(metrics_csv, F.lit('.0"'), F.lit('"'))
        ),
        _quote(clock.format_with_offset(F.col("ts"), zone)),
    )
    return readings.withColumn("numbers", fast_path).select(
        F.concat_ws(",", *fields).alias("line")
    )


def _quote(text: Column) -> Column:
    return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit(""))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)
