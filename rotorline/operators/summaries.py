"""Partial aggregates of metrics that can be merged without rescanning the readings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.operators.domains import Domains

# Maps each per-metric statistic to its data type and the aggregate function that merges it.
_AGGREGATES = {
    "count": ("bigint", "sum"),
    "sum": ("double", "sum"),
    "min": ("double", "min"),
    "max": ("double", "max"),
}


@dataclass(frozen=True)
class Summary:
    """Aggregates by ``keys``: ``row_count`` and each metric's in-range count, sum, min and max."""

    keys: Sequence[str]
    metrics: Sequence[str]

    @property
    def schema(self) -> str:
        """The DDL schema of the non-key columns."""
        fields = (
            f"{metric}_{stat} {data_type}"
            for metric in self.metrics
            for stat, (data_type, _) in _AGGREGATES.items()
        )
        return ", ".join(["row_count bigint", *fields])

    def of_each(self, readings: DataFrame, domains: Domains) -> DataFrame:
        """Convert each reading to a single-row summary."""
        stat_exprs = (
            (
                f"bigint({m} IS NOT NULL) AS {m}_count"
                if stat == "count"
                else f"{m} AS {m}_{stat}"
            )
            for m in self.metrics
            for stat in _AGGREGATES
        )
        masked_df = domains.mask(readings, *self.metrics)
        return masked_df.selectExpr(*self.keys, "1L AS row_count", *stat_exprs)

    def combine(self, summaries: DataFrame) -> DataFrame:
        """Merge partial summaries into one row per group."""
        agg_exprs = (
            F.expr(f"{merge_fn}({m}_{stat}) AS {m}_{stat}")
            for m in self.metrics
            for stat, (_, merge_fn) in _AGGREGATES.items()
        )
        return summaries.groupBy(*self.keys).agg(
            F.sum("row_count").alias("row_count"), *agg_exprs
        )

    @staticmethod
    def mean(metric: str) -> Column:
        """Return the metric's mean from a summary, or null if it has no values."""
        return F.try_divide(f"{metric}_sum", f"{metric}_count").alias(f"{metric}_mean")
