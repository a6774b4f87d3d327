"""Helpers for adding results to a documents DataFrame, regardless of its other columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.workspace import materialize_lookup


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return F.regexp_count(sanitized_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def document_key() -> Column:
    """Return a composite key of document id and text hash that sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def columns_except(docs: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return the columns of ``docs``, excluding ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in docs.columns if name.lower() not in excluded
    )
    return [F.col(f"`{name}`") for name in escaped_names]


def unused_column_name(docs: DataFrame) -> str:
    """Return a name that does not collide with any column of ``docs``."""
    return "_" * (1 + max(map(len, docs.columns)))


def with_struct_fields(
    docs: DataFrame, struct_col: Column, joined_df: DataFrame | None = None
) -> DataFrame:
    """Add the fields of ``struct_col`` to ``docs`` as columns, evaluating it once per row.

    ``joined_df`` is ``docs`` joined with any other inputs the struct needs. The fields are expanded
    with a generator because Catalyst would copy a projected expression into every later filter.
    """
    joined_df = docs if joined_df is None else joined_df
    fields = F.inline(F.array(struct_col))
    return joined_df.select(
        *columns_except(docs, joined_df.select(fields).columns), fields
    )


def join_lookup(
    docs: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, Column]:
    """Join ``lookup_df`` on its ``key`` column. Return the result and the lookup row as a struct."""
    name = unused_column_name(docs)
    packed_df = lookup_df.select(
        F.col("key").alias(f"{name}key"), F.struct("*").alias(name)
    )
    return docs.join(packed_df, join_key == F.col(f"{name}key"), how), F.col(name)


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return a lookup table of the ``key`` values that occur in more than one row."""
    return materialize_lookup(
        df.groupBy("key").count().filter("count > 1").select("key")
    )


def deduplicate_by_key(
    docs: DataFrame, key: Column, duplicate_keys: DataFrame
) -> DataFrame:
    """Keep one row per ``key``, choosing the row whose JSON representation sorts first.

    Only rows matching ``duplicate_keys`` (from ``find_duplicate_keys``) are grouped.
    """
    if duplicate_keys.isEmpty():
        return docs
    unique_df, _ = join_lookup(docs, key, duplicate_keys, "left_anti")
    duplicates_df, _ = join_lookup(docs, key, duplicate_keys, "left_semi")
    row = F.struct(*columns_except(docs))
    deduplicated_df = duplicates_df.groupBy(key).agg(
        F.min_by(row, F.to_json(row)).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def get_valid_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``key`` (document id) and ``label`` (0 or 1), ignoring null and conflicting labels."""
    raw_labels = labels.select(
        F.col("doc_id").alias("key"), F.col(column).cast("int").alias("label")
    )
    return (
        raw_labels.filter("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
