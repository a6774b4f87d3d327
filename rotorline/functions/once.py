"""Helpers that prevent Catalyst from evaluating an expensive expression more than once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def with_pushdown_barrier(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns so that downstream filters read them instead of recomputing them.

    Predicate pushdown inlines projected expressions into the filter, which would reparse every
    payload for each predicate. Catalyst never pushes down a filter on a generator's output, and
    a generator that emits one row per input row is cheap.
    """
    passthrough_cols = [name for name in input_df.columns if name not in columns]
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return input_df.select(*passthrough_cols, F.inline(F.array(record)))
