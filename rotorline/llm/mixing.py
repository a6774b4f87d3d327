"""Mixes sources to target weights, keeping every contiguous range close to those weights too.

Each source's documents are shuffled, concatenated for as many epochs as its target needs, and
split into blocks of equal word count. A van der Corput sequence interleaves the sources: slot
``t`` maps to the point given by reversing its bits, which falls in one source's interval of the
cumulative weights. A source's n-th slot holds its n-th block.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.llm.documents import (
    columns_except,
    document_key,
    join_lookup,
    find_duplicate_keys,
    with_struct_fields,
    deduplicate_by_key,
    word_count,
)
from rotorline.operators.ordered import ID_BLOCK_BITS, number_rows, with_preceding
from rotorline.workspace import materialize, materialize_lookup

# A source's shuffled documents and its slots are each ranked in up to 2 ** 12 partitions.
_PART_BITS = 12
_POINTS_PER_TASK = 1 << 16


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    ``placed`` has one row per input row. ``pieces`` maps document spans to slots: ``n_words``
    words of ``doc_id``, starting at ``first_word``, go at offset ``place`` in ``slot`` for a given
    ``epoch``. Slot numbers define the order of the mix and are not contiguous. ``repeated`` holds
    the keys of duplicate rows.
    """

    placed: DataFrame
    pieces: DataFrame
    repeated: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, words ``taken``, and source size and ``target``."""
        join_keys = ["source_no", "offset", "size"]
        sampled_words = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        rows = self.placed.join(sampled_words, join_keys, "left").fillna({"taken": 0})
        return rows.select("doc_id", "size", "source_size", "target", "taken", "source")

    def documents(self, docs: DataFrame, with_places: bool = False) -> DataFrame:
        """Return sampled ``docs`` once per epoch, optionally with ``epoch``, ``slot``, ``place``.

        Texts are never truncated. The document that crosses a source's target is included if at
        least half of it is sampled. Rows with the same id, text and source are all returned as
        copies of one representative row.
        """
        doc_epochs = (
            self.pieces.groupBy("key", "offset", "size", "epoch")
            .agg(
                F.sum("n_words").alias("taken"),
                F.min(F.struct("slot", "place")).alias("start"),
            )
            .filter("2 * taken >= size")
            .select("key", "epoch", "start.*")
        )
        unique_docs = deduplicate_by_key(docs, _row_key(), self.repeated)
        joined, placement = join_lookup(
            unique_docs, _row_key(), materialize(doc_epochs), "inner"
        )
        if with_places:
            return with_struct_fields(docs, placement.dropFields("key"), joined)
        return joined.select(*columns_except(docs))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, which needs a ``source`` column.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no``, the source's
    zero-based rank in code point order. Each source is capped at ``max_epochs`` times its size,
    and any shortfall is redistributed by weight. Targets are rounded to the nearest word.

    Null is treated as a separate source and ranks last. A null or negative weight counts as 0.
    Texts without words are never sampled. Duplicate rows count as separate documents. The result
    depends only on the rows and ``seed``, regardless of any other columns. A very long text
    spans several blocks, and empty input produces an empty mix.
    """
    doc_sizes = docs.select(
        _row_key().alias("key"), "doc_id", "source", word_count().alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row_no", F.monotonically_increasing_id())
    )
    source_sizes = doc_sizes.groupBy("source", F.isnull("source").alias("unnamed")).agg(
        F.sum("size").alias("source_size")
    )
    weighted = number_rows(source_sizes, ["unnamed", "source"], "source_no").withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    sources = materialize_lookup(
        _with_targets(weighted, share, max_epochs).selectExpr(
            "source AS name",
            "source_no",
            "source_size",
            "target",
            "bigint(round(target)) AS quota",
        )
    )

    duplicate_keys = find_duplicate_keys(doc_sizes)
    shuffled = (
        _with_duplicate_index(doc_sizes, duplicate_keys)
        .join(sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("turn", F.xxhash64(F.lit(seed), "key", "copy_no"))
    )
    doc_offsets = materialize(
        with_preceding(
            shuffled,
            ["source_no"],
            "turn",
            64 - _PART_BITS,
            sums={"offset": F.col("size")},
        ).drop("name", "turn", "row_no", "copy_no")
    )
    blocks = _split_into_blocks(doc_offsets, max_epochs, block_words)
    spans = blocks.join(
        schedule_blocks(sources, block_words), ["source_no", "block_no"]
    )
    return MixPlan(doc_offsets, spans, duplicate_keys)


def schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``slot`` to each (``source_no``, ``block_no``), given each source's word ``quota``.

    Weights are measured in blocks, so the first ``2 ** num_bits`` points hit every block exactly
    once, and slots whose points lie beyond the last source stay empty. Bit reversal is its own
    inverse, so each source's slots are derived from its interval of points without a range join.
    """
    block_counts = sources.selectExpr(
        "source_no", f"(quota + {block_words - 1}) div {block_words} AS n"
    )
    num_bits = (block_counts.agg(F.sum("n")).first()[0] or 1).bit_length()
    intervals = with_preceding(
        block_counts, [], "source_no", ID_BLOCK_BITS, sums={"low": F.col("n")}
    )
    slots = materialize(
        intervals.filter("n > 0")
        .selectExpr(
            "*", f"explode(sequence(low, low + n - 1, {_POINTS_PER_TASK})) AS first"
        )
        .repartition("first")
        .selectExpr(
            "source_no",
            f"explode(sequence(first, least(first + {_POINTS_PER_TASK}, low + n) - 1)) AS point",
        )
        .selectExpr(
            "source_no",
            f"bigint(conv(reverse(lpad(bin(point), {num_bits}, '0')), 2, 10)) AS slot",
        )
    )
    partition_bits = max(num_bits - _PART_BITS, 0)
    return with_preceding(
        slots, ["source_no"], "slot", partition_bits, sums={"block_no": F.lit(1)}
    )


def _row_key() -> Column:
    return F.struct(document_key().alias("document"), "source")


def _with_duplicate_index(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Number duplicate rows from 0, salting the shuffle so they do not all land in one task."""
    zero = F.lit(0).cast("long")
    if duplicate_keys.isEmpty():
        return df.withColumn("copy_no", zero)
    duplicates = df.join(duplicate_keys, "key", "left_semi")
    numbered = with_preceding(
        duplicates, ["key"], "row_no", ID_BLOCK_BITS, sums={"copy_no": F.lit(1)}
    )
    return (
        df.join(duplicate_keys, "key", "left_anti")
        .withColumn("copy_no", zero)
        .unionByName(numbered)
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    word_budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(0)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * F.col("weight")
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, words_per_weight * F.col("weight"))
            )
        words_per_weight = (word_budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _split_into_blocks(
    doc_offsets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split documents into spans at their source's block boundaries, up to the source's quota."""
    block_start = F.col("block_no") * block_words
    start = F.greatest("begin", block_start)
    end = F.least("end", block_start + block_words)
    return (
        doc_offsets.selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + offset AS begin")
        .selectExpr("*", "least(begin + size, quota) AS end")
        .filter("end > begin")
        .selectExpr(
            "*",
            f"explode(sequence(begin div {block_words}, (end - 1) div {block_words})) AS block_no",
        )
        .select(
            *(
                "key",
                "doc_id",
                "source",
                "source_no",
                "offset",
                "size",
                "epoch",
                "block_no",
            ),
            (start - block_start).alias("place"),
            (start - F.col("begin")).alias("first_word"),
            (end - start).alias("n_words"),
        )
    )
