"""Audits of the log lines that the publisher rejects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorline.operators.log_lines import (
    INVALID,
    has_verdict,
    validate_lines,
    classify_corruption,
)


def summarize_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the count and line number range of invalid lines per file and corruption type."""
    return (
        validate_lines(lines)
        .filter(has_verdict(INVALID))
        .groupBy("file_id", classify_corruption().alias("damage"))
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )
