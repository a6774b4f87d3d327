"""Event-time partitioning for streaming tables.

Each batch appends to the partitions its events fall in, and each partition is compacted
independently. Daily partitions suit backfills and small fleets. Hourly partitions keep compactions
smaller for large fleets.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from rotorline.functions import clock
from rotorline.operators.pruning import build_period_filter
from rotorline.sources.tiered import TieredTable


@dataclass(frozen=True)
class TimePartitioning:
    """A partition ``column`` that indexes periods of ``seconds`` (whole hours) since the epoch."""

    column: str
    seconds: int

    def of(self, ts: Column | str) -> Column:
        """Return the partition value for a timestamp."""
        return clock.period_index(ts, self.seconds)

    def assign(self, df: DataFrame, ts_col: str) -> DataFrame:
        """Add the partition column, derived from ``ts_col``."""
        return df.withColumn(self.column, self.of(ts_col))

    def extend(self, schema: str) -> str:
        """Append the partition column to a DDL schema."""
        return f"{schema}, {self.column} bigint"

    def read_periods(
        self, table: TieredTable, periods: Collection[int], ts_col: str
    ) -> DataFrame:
        """Read a superset of the rows whose ``ts_col`` falls in the given ten-minute periods."""
        partitions = {
            str(period * clock.TEN_MINUTES // self.seconds) for period in periods
        }
        return table.read(partitions).filter(
            build_period_filter(periods, clock.TEN_MINUTES, ts_col)
        )


DAILY = TimePartitioning("day_no", clock.DAY)
HOURLY = TimePartitioning("hour_no", clock.HOUR)
