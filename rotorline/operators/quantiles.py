"""Exact percentiles for groups of any size.

Spark's ``percentile`` and ``median`` collect all distinct values of a group in one buffer. Here
a coarse histogram locates the bins containing the target ranks, and only those bins are sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorline.workspace import materialize_lookup

# Maps a group's row count to a 1-based rank in ascending order.
RankFn = Callable[[Column], Column]

# Bins are under 2 percent wide, so a few thousand cover any real data.
_BINS_PER_LOG_UNIT = 64


def nearest_rank(percent: int) -> RankFn:
    """Return a function that computes the rank ``ceiling(percent * n / 100)``."""
    return lambda count: F.call_function("div", count * percent + 99, F.lit(100))


def get_values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, RankFn]
) -> DataFrame:
    """Return the value at each named rank per group. Keys must be non-null and values finite.

    ``df`` is read twice, so it should be materialized.
    """
    bin_keys = [*keys, "bin"]
    binned_df = df.select(
        *keys, F.floor(F.asinh(value_col) * _BINS_PER_LOG_UNIT).alias("bin"), value_col
    )

    window = Window.partitionBy(*keys)
    bin_count = F.col("held")
    rank_offset = F.col("before")
    histogram = (
        binned_df.groupBy(*bin_keys)
        .agg(F.count("*").alias("held"))
        .withColumn("before", F.sum(bin_count).over(window.orderBy("bin")) - bin_count)
        .withColumns(
            {
                name: rank_fn(F.sum(bin_count).over(window))
                for name, rank_fn in ranks.items()
            }
        )
    )
    contains_rank = F.exists(
        F.array(*ranks), lambda rank: (rank - rank_offset).between(1, bin_count)
    )
    target_bins = materialize_lookup(histogram.filter(contains_rank))

    # From here on, the ``before`` column identifies the bin. Grouping by the join keys would
    # prevent Spark from splitting a skewed bin in the join.
    running_count = rank_offset + F.sum("count").over(
        Window.partitionBy(*keys, rank_offset).orderBy(value_col)
    )
    agg_exprs = [
        F.min(F.when(F.col("reached") >= F.col(name), F.col(value_col))).alias(name)
        for name in ranks
    ]
    return (
        binned_df.join(target_bins, bin_keys)
        .groupBy(*keys, rank_offset, *ranks, value_col)
        .count()
        .withColumn("reached", running_count)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group, averaging the two middle values for an even count."""
    middle_ranks = {
        "lower": nearest_rank(50),
        "upper": lambda count: F.shiftright(count, 1) + 1,
    }
    middle_values = get_values_at_ranks(df, keys, value_col, middle_ranks)
    return middle_values.select(
        *keys, ((F.col("lower") + F.col("upper")) / 2).alias(output_col)
    )
