"""Gap detection and range counts over sets of offsets or ids.

Positions are mostly contiguous, so they are encoded as bitmaps of 64-bit words, which Spark merges
before any shuffle. This shuffles up to 64 times fewer rows and counts duplicate positions once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.operators.ordered import with_preceding
from rotorline.workspace import materialize

_WORD_BITS = 6
_WORD_SIZE = 1 << _WORD_BITS
_WORD_BLOCK_BITS = 16


def single_bit(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``bit_index`` (0 to 63) set."""
    return _shift_mask(1, bit_index)


def find_gaps(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Return first_missing and last_missing for each gap between a key's existing positions."""
    bits = F.col("bits")
    prev_bits = F.shiftleft(bits, 1)
    next_bits = F.shiftrightunsigned(bits, 1)
    boundary_bits = bits.bitwiseAND(F.bitwise_not(prev_bits.bitwiseAND(next_bits)))
    boundaries_df = (
        _merge_bitmap_words(_to_bitmap_words(df, keys, position_col), keys)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(_WORD_SIZE - 1))))
        .filter(F.getbit(boundary_bits, "place") == 1)
        .select(
            *keys,
            (F.shiftleft("word", _WORD_BITS) + F.col("place")).alias("end"),
            (F.getbit(prev_bits, "place") == 0).alias("opens_run"),
        )
    )
    position = F.col("end")
    prev_position = F.col("before")
    block_bits = _WORD_BLOCK_BITS + _WORD_BITS
    return (
        with_preceding(
            boundaries_df, keys, "end", block_bits, previous={"before": position}
        )
        .filter(F.col("opens_run") & (prev_position + 1 < position))
        .select(
            *keys,
            (prev_position + 1).alias("first_missing"),
            (position - 1).alias("last_missing"),
        )
    )


def count_in_ranges(
    ranges_df: DataFrame,
    first: Column,
    last: Column,
    positions_df: DataFrame,
    position_col: str,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    """For each distinct range, count its key's positions from ``first`` to ``last`` inclusive.

    The count is the difference between two prefix sums, which avoids a range join regardless of
    how long the ranges are or how much they overlap.
    """

    def build_bound(position: Column, exclude_mask: int, sign: int) -> Column:
        count_mask = F.bitwise_not(_shift_mask(exclude_mask, position))
        return F.struct(
            _word_index(position),
            count_mask.alias("counted"),
            F.lit(sign).alias("sign"),
        )

    # Shifted left to a position, -1 sets that bit and all higher bits; -2 sets only the higher bits.
    bounds = F.inline(
        F.array(build_bound(first, -1, sign=-1), build_bound(last, -2, sign=1))
    )
    bounds = materialize(ranges_df).select("*", bounds)
    empty_words = bounds.select(*keys, "word", F.lit(0).alias("bits"))
    words = _merge_bitmap_words(
        _to_bitmap_words(positions_df, keys, position_col).union(empty_words), keys
    )
    prefix_sums = with_preceding(
        words, keys, "word", _WORD_BLOCK_BITS, sums={"before": F.bit_count("bits")}
    )
    rank = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(F.col("counted")))
    return (
        bounds.join(prefix_sums, [*keys, "word"])
        .groupBy(*ranges_df.columns)
        .agg(F.sum(F.col("sign") * rank).alias(output_col))
    )


def _to_bitmap_words(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    non_null_df = df.dropna(subset=[*keys, position_col])
    return non_null_df.select(
        *keys,
        _word_index(F.col(position_col)),
        single_bit(F.col(position_col)).alias("bits"),
    )


def _merge_bitmap_words(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    return words.groupBy(*keys, "word").agg(F.bit_or("bits").alias("bits"))


def _word_index(position: Column) -> Column:
    return F.shiftright(position, _WORD_BITS).alias("word")


def _shift_mask(mask: int, position: Column) -> Column:
    bit_index = position.bitwiseAND(_WORD_SIZE - 1).cast("int")
    return F.call_function("shiftleft", F.lit(mask).cast("bigint"), bit_index)
