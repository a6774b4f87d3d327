"""Removes exact and near-duplicate lines across a corpus.

Lines are normalized by lowercasing, stripping ASCII punctuation and joining words with single
spaces. Exact deduplication runs first, so a line that occurs in a third of all documents is
searched for only once. Candidates come from two searches: pigeonhole blocking on word-level SimHash
fingerprints, and LSH banding on MinHash sketches of character n-grams. Connected candidates form
a cluster. Only clustered lines are read again, to verify their edit similarity.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.functions.once import bind
from rotorline.llm.arrays import (
    counts_by_row,
    hash_binary_values,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_struct_array,
)
from rotorline.llm.components import find_connected_components
from rotorline.llm.documents import (
    sanitized_text,
    document_key,
    join_lookup,
    with_struct_fields,
)
from rotorline.llm.hamming import MAX_CELL_SIZE, link_fingerprints, majority_bits
from rotorline.llm.line_links import (
    link_pivot_groups,
    to_normal_forms,
    tokenize_lines,
    are_lines_similar,
)
from rotorline.llm.parcels import (
    PackedRecords,
    build_structured_array,
    partition_by_field,
    coalesce_batches,
    apply_per_bucket,
    pack_records,
)
from rotorline.llm.sketches import (
    SKETCH_DTYPE,
    find_candidate_groups,
    build_sketch_records,
    sketch_texts,
)
from rotorline.llm.word_hashes import hash_words
from rotorline.llm.words import slices
from rotorline.workspace import materialize, materialize_lookup

_FORM_KEYS = ["fingerprint", "digest"]
_DOCUMENT_KEY_DTYPE = np.dtype(
    [("unnamed", "?"), ("doc_id", "i8"), ("text_hash", "i8")]
)
_LINE_DTYPE = np.dtype(
    [
        ("fingerprint", "i8"),
        ("digest", "i8"),
        *_DOCUMENT_KEY_DTYPE.descr,
        ("line_no", "i4"),
    ]
)
_TEXT_BATCH_BYTES = 1 << 19
_DEDUP_BATCH_BYTES = 8 << 20
_PIVOTS_PER_CLUSTER = 2

# Edit distance is far more expensive than Hamming distance, so line cells have a lower size limit.
_MAX_LINES_PER_CELL = 256


def drop_near_duplicate_lines(
    docs: DataFrame,
    max_distance: int = 3,
    min_similarity: float = 0.8,
    max_cell: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Remove duplicate lines from ``text``; add ``n_lines`` and ``removed_lines`` (0-based indices).

    Text is split on line feeds. Two lines are candidates if their fingerprints differ in at most
    ``max_distance`` bits or their sketches collide, which is likely unless edits are dense
    throughout the line. Candidates are linked if the edit similarity of their normalized forms is
    at least ``min_similarity``. A cluster's pivots (its earliest lines) are also linked to any
    line in the cluster that meets this threshold. The first line of each connected component is
    kept, ordered by id (nulls last), text hash and line number.

    Lines without words are always kept. Null or empty text has no lines and is returned empty.
    Rows with the same id and text count as one document and all get the same result.
    Empty input gives an empty result. Existing columns with an output name are overwritten.
    """
    fingerprinted = materialize(
        docs.select(
            document_key().alias("key"), sanitized_text().alias("text")
        ).mapInArrow(
            partial(_fingerprint_batches, min_similarity),
            "firsts binary, copies binary, sketches binary",
        )
    )
    batch_deduped = PackedRecords(fingerprinted, "firsts", _LINE_DTYPE)
    num_buckets = batch_deduped.buckets()
    parcels = batch_deduped.parcels(partition_by_field("digest"), num_buckets)
    deduped = materialize(
        apply_per_bucket(_deduplicate_and_pack, "firsts binary, copies binary", parcels)
    )
    unique_lines = PackedRecords(deduped, "firsts", _LINE_DTYPE)
    exact_duplicates = PackedRecords(
        fingerprinted.select("copies").union(deduped.select("copies")),
        "copies",
        _LINE_DTYPE,
    )

    lsh_candidates = materialize(
        find_candidate_groups(
            PackedRecords(fingerprinted, "sketches", SKETCH_DTYPE), num_buckets
        )
    )
    clusters = _build_candidate_clusters(
        link_fingerprints(unique_lines, num_buckets, max_distance, max_cell),
        lsh_candidates,
    )
    members = _with_line_text(
        _unpack_line_locations(unique_lines).join(clusters, "fingerprint"), docs
    )
    pivot_groups = _group_by_pivot(members, min_similarity)
    merged_groups = _merge_pivot_groups(
        pivot_groups, lsh_candidates, max_distance, min_similarity, max_cell
    )

    duplicates = (
        merged_groups.filter("place != keeper")
        .select("place")
        .union(_unpack_line_locations(exact_duplicates).select("place"))
    )
    removals = _aggregate_by_document(
        duplicates, "line_nos", F.sort_array(F.collect_set("place.line_no"))
    )
    joined, removal = join_lookup(docs, document_key(), materialize_lookup(removals))
    removed = F.coalesce(removal.line_nos, F.array().cast("array<int>"))
    return with_struct_fields(
        docs,
        bind(F.split(sanitized_text(), "\n"), partial(_rebuild_text, removed)),
        joined,
    )


def fingerprint_lines(texts: pa.Array, min_similarity: float = 0.8) -> pa.Array:
    """Return the line number, SimHash, digest and sketches of each normalized line, per text.

    Lines without words are skipped. Each distinct word counts once in the SimHash. Otherwise a
    language's most frequent words would dominate and give all long lines similar fingerprints.
    """
    lines = pc.split_pattern(texts, "\n")
    words = tokenize_lines(lines.flatten())
    hashes = hash_words(words.spaced, words.offsets)
    distinct_mask = _first_occurrence_mask(hashes, words.rows)
    distinct_offsets = lengths_to_offsets(counts_by_row(distinct_mask, words.rows))

    nonempty = np.flatnonzero(words.counts())
    line_offsets = lines.offsets.to_numpy()
    row_offsets = np.searchsorted(nonempty, line_offsets)
    line_features = to_struct_array(
        line_no=(nonempty - line_offsets[offsets_to_row_indices(row_offsets)]).astype(
            np.int32
        ),
        fingerprint=majority_bits(hashes.compress(distinct_mask), distinct_offsets)[
            nonempty
        ],
        digest=hash_binary_values(words.by_text()).view(np.int64)[nonempty],
        sketches=sketch_texts(to_normal_forms(words).take(nonempty), min_similarity),
    )
    return to_list_array(line_features, row_offsets)


def _first_occurrence_mask(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each hash within its row."""
    salts = np.arange(len(offsets) - 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    salted = hashes + np.repeat(salts, np.diff(offsets))
    # Pack indices into the low bits for a plain sort; fall back to argsort if the high bits collide.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = np.sort(salted & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    ties = np.flatnonzero(packed[1:] ^ packed[:-1] <= index_mask)
    earlier, later = (
        (packed.take(positions) & index_mask).view(np.int64)
        for positions in (ties, ties + 1)
    )
    if not np.array_equal(salted.take(earlier), salted.take(later)):
        order = np.argsort(salted, kind="stable")
        later = order[1:][np.diff(salted[order]) == 0]
    is_first = np.ones(len(hashes), bool)
    is_first[later] = False
    return is_first


def _fingerprint_batches(
    min_similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fingerprint document lines and deduplicate them within each batch before any shuffle."""

    def build_line_records(docs: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        line_features = fingerprint_lines(docs["text"], min_similarity)
        line_nos, fingerprints, digests, sketches = line_features.flatten().flatten()
        keys = docs["key"].take(line_features.value_parent_indices()).flatten()
        lines = build_structured_array(
            _LINE_DTYPE, *map(np.asarray, (fingerprints, digests, *keys, line_nos))
        )
        sketch_counts = sketches.value_lengths().to_numpy()
        return (
            lines,
            sketch_counts,
            build_sketch_records(lines["digest"], lines["fingerprint"], sketches),
        )

    chunks = (
        docs[row_slice]
        for docs in batches
        for row_slice in slices(docs["text"], _TEXT_BATCH_BYTES)
    )
    for lines, sketch_counts, sketches in coalesce_batches(
        map(build_line_records, chunks), _DEDUP_BATCH_BYTES
    ):
        is_first, duplicates = _deduplicate_lines(lines)
        sketches = sketches.compress(np.repeat(is_first, sketch_counts))
        yield pack_records(
            firsts=lines.compress(is_first), copies=duplicates, sketches=sketches
        )


def _deduplicate_and_pack(parcels: np.ndarray) -> pa.RecordBatch:
    lines = parcels.view(_LINE_DTYPE)
    is_first, duplicates = _deduplicate_lines(lines)
    return pack_records(firsts=lines.compress(is_first), copies=duplicates)


def _deduplicate_lines(lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each normalized line's first occurrence, and duplicates at other locations."""
    _, inverse, counts = np.unique(
        lines["digest"], return_inverse=True, return_counts=True
    )
    is_first = counts[inverse] == 1
    indices = np.flatnonzero(~is_first)
    indices = indices[
        np.lexsort([lines[name][indices] for name in reversed(_LINE_DTYPE.names)])
    ]
    repeated = lines.take(indices)
    is_run_start = np.ones(len(indices), bool)
    is_run_start[1:] = repeated[_FORM_KEYS][1:] != repeated[_FORM_KEYS][:-1]
    is_first[indices[is_run_start]] = True
    return is_first, repeated.compress(
        repeated != repeated.compress(is_run_start).take(np.cumsum(is_run_start) - 1)
    )


def _unpack_line_locations(lines: PackedRecords) -> DataFrame:
    """Return one row per line with its fingerprint, digest and location (``place``)."""
    key = F.struct(*_DOCUMENT_KEY_DTYPE.names).alias("key")
    return lines.rows().select(*_FORM_KEYS, F.struct(key, "line_no").alias("place"))


def _build_candidate_clusters(
    simhash_edges: DataFrame, lsh_candidates: DataFrame
) -> DataFrame:
    """Build a ``fingerprint`` to ``cluster`` lookup for lines that have a duplicate candidate.

    Candidates' fingerprints are equal, linked in ``simhash_edges`` or share an ``lsh_candidates`` cell.
    """
    star_edges = lsh_candidates.filter("fingerprint != least").selectExpr(
        "fingerprint AS a", "least AS b"
    )
    edges = materialize(simhash_edges.union(star_edges).distinct())
    roots = (
        find_connected_components(edges)
        .union(edges.filter("a = b"))
        .toDF("fingerprint", "root")
    )
    return materialize_lookup(
        roots.groupBy("fingerprint").agg(F.min("root").alias("cluster"))
    )


def _aggregate_by_document(
    lines: DataFrame, output_col: str, agg_expr: Column
) -> DataFrame:
    """Aggregate lines by document, returning the document ``key`` and ``output_col``."""
    # Spark sorts groups much faster by a leading numeric column than by a struct.
    group_cols = (f"place.key.{field}" for field in reversed(_DOCUMENT_KEY_DTYPE.names))
    grouped = lines.groupBy(*group_cols).agg(agg_expr.alias(output_col))
    return grouped.select(F.struct(*_DOCUMENT_KEY_DTYPE.names).alias("key"), output_col)


def _with_line_text(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each member's ``line`` text, with one row per member even if its document is duplicated."""
    member_list = F.collect_list(F.struct(*_FORM_KEYS, "cluster", "place.line_no"))
    members_by_doc = materialize_lookup(
        _aggregate_by_document(members, "members", member_list)
    )
    joined, lookup = join_lookup(docs, document_key(), members_by_doc, "inner")
    members_with_text = bind(
        F.split(sanitized_text(), "\n"),
        lambda lines: F.transform(
            lookup.members,
            lambda member: member.withField("line", lines[member.line_no]),
        ),
    )
    line_texts = materialize(
        joined.select(lookup.key.alias("key"), F.inline(members_with_text)).select(
            *_FORM_KEYS, "cluster", F.struct("key", "line_no").alias("place"), "line"
        )
    )
    expected_count = members_by_doc.agg(F.sum(F.size("members"))).first()[0] or 0
    return (
        line_texts
        if line_texts.count() == expected_count
        else materialize(line_texts.distinct())
    )


def _group_by_pivot(members: DataFrame, min_similarity: float) -> DataFrame:
    """Add ``family``, the pivot group key: a similar pivot's location, or else the line's own.

    This takes one comparison per variant of a line, however many variants there are.
    """
    matched_dfs, unmatched = [], members
    for _ in range(_PIVOTS_PER_CLUSTER):
        pivots = unmatched.groupBy("cluster").agg(
            F.min(F.struct("place", "line")).alias("pivot")
        )
        group_key = F.when(
            are_lines_similar("line", "pivot.line", min_similarity),
            F.col("pivot.place"),
        )
        compared = materialize(
            unmatched.join(materialize_lookup(pivots), "cluster").select(
                *members.columns, group_key.alias("family")
            )
        )
        matched_dfs.append(compared.filter("family IS NOT NULL"))
        unmatched = compared.filter("family IS NULL").drop("family")
    return reduce(
        DataFrame.union, matched_dfs, unmatched.withColumn("family", F.col("place"))
    )


def _merge_pivot_groups(
    members: DataFrame,
    lsh_candidates: DataFrame,
    max_distance: int,
    min_similarity: float,
    max_cell: int,
) -> DataFrame:
    """Merge pivot groups linked by verified candidate pairs and map each ``place`` to its ``keeper``.

    Every cross-group pair has a line outside its cluster's largest group, so only those lines probe.
    """
    group_sizes = members.groupBy("cluster", "family").count()
    largest_groups = materialize_lookup(
        group_sizes.groupBy("cluster")
        .agg(
            F.max(F.struct("count", "family")).family.alias("largest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    if largest_groups.isEmpty():
        return members.select("place", F.col("family").alias("keeper"))
    merge_candidates = members.join(largest_groups, "cluster").selectExpr(
        "cluster", "family", *_FORM_KEYS, "line", "family != largest AS probes"
    )
    cell_limit = min(max_cell, _MAX_LINES_PER_CELL)
    cells = lsh_candidates.select("cell", "digest")
    edges = materialize(
        link_pivot_groups(
            merge_candidates, max_distance, min_similarity, cell_limit, cells
        )
    )
    joined = members.join(
        find_connected_components(edges).toDF("family", "root"), "family", "left"
    )
    return joined.select("place", F.coalesce("root", "family").alias("keeper"))


def _rebuild_text(removed: Column, lines: Column) -> Column:
    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return F.struct(
        F.array_join(
            F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        ).alias("text"),
        F.when(F.col("text") != "", F.size(lines))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        removed.alias("removed_lines"),
    )
