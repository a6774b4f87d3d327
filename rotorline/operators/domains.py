"""Range checks based on each metric's declared bounds."""

import operator
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.schema import METRICS

INTEGER_METRICS = ("hub_speed",)


@dataclass(frozen=True)
class Domains:
    """Inclusive (low, high) bounds per metric, inlined as literals to avoid a join."""

    bounds: Mapping[str, tuple[float, float]]

    @classmethod
    def from_table(cls, bounds_df: DataFrame) -> "Domains":
        """Load (metric, min_value, max_value) rows, at most one for each of the 12 metrics."""
        rows = bounds_df.filter(F.col("metric").isin(*METRICS)).head(len(METRICS) + 1)
        bounds = {row.metric: (row.min_value, row.max_value) for row in rows}
        if len(bounds) < len(rows):
            raise ValueError("a metric has more than one declared range")
        return cls({metric: bounds[metric] for metric in METRICS if metric in bounds})

    @property
    def metrics(self) -> list[str]:
        """The metrics that have a declared range, in table order."""
        return list(self.bounds)

    def in_range(self, *metrics: str) -> Column:
        """Return whether all given metrics are within bounds. NaN and infinities never are."""
        return reduce(operator.and_, map(self._within_bounds, metrics))

    def masked(self, metric: str) -> Column:
        """Return the metric's value if it is in range, otherwise null."""
        return F.when(self._within_bounds(metric), F.col(metric))

    def mask(self, df: DataFrame, *metrics: str) -> DataFrame:
        """Replace out-of-range values of the given metrics with null."""
        return df.withColumns({metric: self.masked(metric) for metric in metrics})

    def hundredths(self, metric: str) -> Column:
        """Centre an in-range value on its range midpoint and scale by 100, for sums of products.

        Sensors report two decimals, so the results are small integers. Doubles add and multiply
        these without the rounding error that would dominate a small variance. Higher-precision
        values keep 8 decimals.
        """
        return F.rint(F.col(metric) * 1e8) / 1e6 - self.middle(metric) * 100

    def middle(self, metric: str) -> int:
        """Return the midpoint of the metric's range, rounded to the nearest integer."""
        return round(sum(self.bounds[metric]) / 2)

    def _within_bounds(self, metric: str) -> Column:
        low, high = self.bounds[metric]
        return F.col(metric).between(
            max(low, -sys.float_info.max), min(high, sys.float_info.max)
        )
