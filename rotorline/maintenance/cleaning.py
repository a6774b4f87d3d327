"""Publishes a cleaned table for analysis, along with the rejected rows and rejection reasons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.functions.text import ascii_lower
from rotorline.operators.domains import Domains
from rotorline.operators.series import mark_latest
from rotorline.schema import FIELDS, METRICS, READING_SCHEMA
from rotorline.workspace import materialize_lookup

_SCHEMA = (
    f"{READING_SCHEMA}, site_id bigint, masked_count int, reason string, output string"
)


class CleanTable:
    """Clean and rejected rows, written in one pass to ``output=clean`` and ``output=set_aside``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, readings: DataFrame, roster: DataFrame, domains: Domains) -> None:
        """Write each reading to one of the two partitions. The output path must not exist yet."""
        flagged = mark_latest(_join_roster(readings, roster))
        is_latest = F.col("is_latest")
        reason = (
            F.when(F.col("turbine_id").isNull(), "not_in_roster")
            .when(F.col("ts").isNull(), "no_time")
            .when(~is_latest, "superseded")
        )
        should_mask = {
            metric: is_latest & ~domains.in_range(metric) for metric in METRICS
        }
        output_df = flagged.select(
            "id",
            "site_id",
            F.when(is_latest, F.col("turbine_id"))
            .otherwise(F.col("stored_id"))
            .alias("turbine_id"),
            *(
                F.when(should_mask[m], None).otherwise(F.col(m)).alias(m)
                for m in METRICS
            ),
            "ts",
            sum(F.when(should_mask[m], 1).otherwise(0) for m in METRICS).alias(
                "masked_count"
            ),
            reason.alias("reason"),
            F.when(is_latest, "clean").otherwise("set_aside").alias("output"),
        )
        output_df.write.partitionBy("output").parquet(self.path)

    def read(self) -> DataFrame:
        """Return one row per roster turbine and timestamp, with out-of-range values nulled."""
        return self._output("clean").select("id", "site_id", *FIELDS, "masked_count")

    def set_aside(self) -> DataFrame:
        """Return the rejected rows unchanged, with reason not_in_roster, no_time or superseded."""
        return self._output("set_aside").select("id", *FIELDS, "reason")

    def _output(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(_SCHEMA)
            .parquet(self.path)
            .filter(F.col("output") == name)
        )


def _join_roster(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Left join the roster's turbine_id and site_id, keeping the original turbine id as stored_id."""
    roster_lookup = roster.groupBy(_normalized_id()).agg(
        F.min("turbine_id").alias("turbine_id"),
        F.min_by("site_id", "turbine_id").alias("site_id"),
    )
    keyed_readings = readings.select("*", _normalized_id()).withColumnRenamed(
        "turbine_id", "stored_id"
    )
    return keyed_readings.join(
        materialize_lookup(roster_lookup), "folded_id", "left"
    ).drop("folded_id")


def _normalized_id() -> Column:
    """Build the join key: turbine_id trimmed and ASCII-lowercased, with no other normalization."""
    return ascii_lower(F.trim("turbine_id")).alias("folded_id")
