"""Running aggregates and row numbering that stay parallel under key skew.

``Window.partitionBy(key)`` sends all of a key's rows to one task. These operators instead split
the rows into bounded blocks and give each block one aggregate of the preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorline.session import cached
from rotorline.workspace import materialize

# A block spans 2 ** bits positions: 262,144 ids or offsets, or 4.8 hours of microseconds.
ID_BLOCK_BITS = 18
TIME_BLOCK_BITS = 34


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    block_bits: int,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over each key's preceding rows, ordered by a unique ``position_col``.

    ``sums``, ``maxima`` and ``previous`` map output column names to the expressions to sum, take
    the maximum of, or lag by one row. For a key's first row, sums are 0 and the others are null.
    Keys and ``previous`` values must not be null. ``df`` is read twice and shuffled once.
    """
    sums, maxima, previous = sums or {}, maxima or {}, previous or {}
    block_keys = [*keys, "_block"]
    # Filter null keys up front so the join infers no extra filters and both reads can share a scan.
    blocked_df = df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in [*keys, position_col])
    )
    blocked_df = blocked_df.withColumn(
        "_block", F.zeroifnull(F.shiftright(position_col, block_bits))
    )

    block_aggs = blocked_df.groupBy(*block_keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
        *(
            F.max_by(value, position_col).alias(name)
            for name, value in previous.items()
        ),
    )
    block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggs = block_aggs.select(
        *block_keys,
        *(F.sum(name).over(preceding_blocks).alias(name) for name in sums),
        *(F.max(name).over(preceding_blocks).alias(name) for name in maxima),
        *(F.lag(name).over(block_window).alias(name) for name in previous),
    )

    row_window = Window.partitionBy(*block_keys).orderBy(position_col)
    preceding_rows = row_window.rowsBetween(Window.unboundedPreceding, -1)
    agg_cols = {}
    for name, value in sums.items():
        agg_cols[name] = F.zeroifnull(name) + F.zeroifnull(
            F.sum(value).over(preceding_rows)
        )
    for name, value in maxima.items():
        agg_cols[name] = F.greatest(name, F.max(value).over(preceding_rows))
    for name, value in previous.items():
        agg_cols[name] = F.coalesce(F.lag(value).over(row_window), name)
    return (
        blocked_df.join(prefix_aggs, block_keys)
        .withColumns(agg_cols)
        .select(*df.columns, *agg_cols)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Number rows from ``start`` without a global window. The ``order_by`` key must be unique.

    Rows are evenly range-partitioned, sorted and materialized, so task retries cannot move them
    between partitions. Only each partition's row count and first id are collected to the driver.
    """
    with cached(df):
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        id_cols = {
            "_range": F.spark_partition_id(),
            "_place": F.monotonically_increasing_id(),
        }
        indexed_df = materialize(sorted_df.withColumns(id_cols))
    partition_stats = (
        indexed_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = {}
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = start - first_id
        start += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return indexed_df.selectExpr(
        *df.columns, f"_place + array({offsets_sql})[_range] AS {output_col}"
    )
