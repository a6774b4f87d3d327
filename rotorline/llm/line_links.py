"""Verifies the edit similarity of lines, against a pivot or within a cell of candidates.

Cell size is unbounded, since all lines with the same set of words share a fingerprint. Each cell's
comparisons are therefore split into bounded tiles, which emit spanning forests instead of pairs.
Lines that quote the same passage co-occur in dozens of cells. Such cells are shuffled as one
bundle, and a pair is verified only in the first bundle in which it shares a cell.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from rotorline.llm.components import union_components
from rotorline.llm.edit_distance import allowed_edits, similar_among
from rotorline.llm.hamming import assign_pigeonhole_cells
from rotorline.llm.parcels import coalesce_batches
from rotorline.llm.sketches import MIN_EQUAL_BINS, build_similarity_scorer
from rotorline.llm.words import ALPHANUMERIC, Words, slices, text_udf
from rotorline.workspace import materialize, materialize_lookup

# Spark sorts fastest with a selective leading key, so the low-cardinality cluster key goes last.
_CELL_KEYS = ["cell", "cluster"]
_LINE_KEYS = ["digest", "cluster"]

_BYTES_PER_TILE_SIDE = 4 << 20
_TILE_BATCH_BYTES = 32 << 20
_ENUMERATED_PAIRS_PER_BATCH = 1 << 19
_CANDIDATE_BATCH_BYTES = 8 << 20
_PAIRS_PER_BATCH = 16_384

# A family with more candidates verifies its top few first. Once linked, it can skip most others.
_LOW_DEGREE_THRESHOLD = 8
_CANDIDATES_PER_ROUND = (2, 4)

# Treat a cluster of up to this many cells' worth of lines as one cell, to avoid a copy per band.
_CELLS_PER_WHOLE_CLUSTER = 8

# Each line is replicated across a row and a column of tiles, so fewer tiles mean less shuffle.
_CELLS_PER_TILE_SIDE = 4


def tokenize_lines(lines: pa.Array) -> Words:
    """Split lines into lowercase words for comparison, dropping ASCII punctuation."""
    return Words.split(pc.utf8_lower(lines), ALPHANUMERIC)


def to_normal_forms(words: Words) -> pa.Array:
    """Join the words of each line with single spaces."""
    return pc.ascii_rtrim(words.by_text().view(pa.large_string()), " ")


def are_lines_similar(first: str, second: str, min_similarity: float) -> Column:
    """Return whether two columns' normalized lines meet the edit similarity threshold."""

    def compare_lines(left: pa.Array, right: pa.Array) -> pa.Array:
        forms, form_ids = _distinct_forms(pa.concat_arrays([left, right]))
        return pa.array(similar_among(forms, form_ids.reshape(2, -1), min_similarity))

    return text_udf(compare_lines, "boolean", _BYTES_PER_TILE_SIDE)(first, second)


def link_pivot_groups(
    members: DataFrame,
    max_distance: int,
    min_similarity: float,
    max_cell: int,
    extra_cells: DataFrame | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the same families as all similar candidate pairs.

    ``members`` has ``cluster``, ``family``, ``fingerprint``, ``digest``, ``line`` and ``probes``.
    Two lines are compared only if one of them probes, so a non-probing family costs one pass.
    Large clusters are searched by pigeonhole cell and by ``extra_cells`` (``cell``, ``digest``).
    """

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _batch_tiles(rebatch_by_key(batches, "tile")):
            yield from _spanning_forest(
                tiles, max_distance, min_similarity
            ).to_batches()

    cluster_sizes = members.groupBy("cluster").count()
    large_clusters = materialize_lookup(
        cluster_sizes.filter(F.col("count") > _CELLS_PER_WHOLE_CLUSTER * max_cell)
    )
    cells = members.join(large_clusters, "cluster", "left_anti").selectExpr(
        "*",
        "0L AS cell",
        "array(0L) AS here",
        "CAST(array() AS array<long>) AS earlier",
    )
    if not large_clusters.isEmpty():
        large_cluster_members = members.join(large_clusters, "cluster", "left_semi")
        line_keys = large_cluster_members.select("cluster", "fingerprint", "digest")
        assignments = assign_pigeonhole_cells(line_keys, max_distance).drop("free")
        if extra_cells is not None:
            assignments = assignments.unionByName(line_keys.join(extra_cells, "digest"))
        cells = cells.unionByName(
            assign_bundles(large_cluster_members, materialize(assignments))
        )
    family_type = members.schema["family"].dataType.simpleString()
    return (
        assign_tiles(cells, _CELLS_PER_TILE_SIDE * max_cell)
        .withColumn("tile", F.xxhash64(*_CELL_KEYS, "across", "down"))
        .repartition("tile")
        .sortWithinPartitions("tile")
        .withColumn("family_name", F.col("family").cast("string"))
        .mapInArrow(link_tiles, f"a {family_type}, b {family_type}")
        .distinct()
    )


def assign_bundles(members: DataFrame, seats: DataFrame) -> DataFrame:
    """Return one row per member and bundle, a group of cells with the same minimum ``digest``.

    ``seats`` assigns lines to cells. In the result, ``cell`` is the bundle id, ``here`` lists the
    member's cells in that bundle, and ``earlier`` lists its cells in preceding bundles.
    """
    bundles = seats.groupBy(*_CELL_KEYS).agg(
        F.min("digest").alias("bundle"), F.count("*").alias("n")
    )
    cells_by_line = (
        seats.join(bundles.filter("n > 1"), _CELL_KEYS)
        .groupBy(*_LINE_KEYS)
        .agg(F.collect_list(F.struct("bundle", "cell")).alias("seats"))
    )
    return materialize(
        members.join(cells_by_line, _LINE_KEYS)
        .withColumn("cell", F.explode(F.array_distinct("seats.bundle")))
        .withColumn("here", F.filter("seats", lambda x: x.bundle == F.col("cell")).cell)
        .withColumn(
            "earlier", F.filter("seats", lambda x: x.bundle < F.col("cell")).cell
        )
        .drop("seats")
    )


def assign_tiles(cells: DataFrame, max_cell: int) -> DataFrame:
    """Split cells into tiles (``across``, ``down``) of at most about ``max_cell`` lines per side.

    Each probing line (flagged ``asks``) is paired with each line of its cell in exactly one tile.
    """

    def num_splits(condition: Column) -> Column:
        total_bytes = F.sum(F.when(condition, F.octet_length("line")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / max_cell, total_bytes / _BYTES_PER_TILE_SIDE
            )
        )

    grid_shapes = cells.groupBy(*_CELL_KEYS).agg(
        num_splits(F.col("probes")).alias("height"),
        num_splits(F.lit(True)).alias("width"),
        F.count("*").alias("lines"),
    )
    with_grid = cells.join(
        materialize_lookup(grid_shapes.filter("height > 0 AND lines > 1")), _CELL_KEYS
    )
    probe_side = with_grid.filter("probes").selectExpr(
        *cells.columns,
        "true AS asks",
        "pmod(digest, height) AS down",
        "explode(sequence(0, width - 1)) AS across",
    )
    build_side = with_grid.selectExpr(
        *cells.columns,
        "false AS asks",
        "pmod(digest, width) AS across",
        "explode(sequence(0, height - 1)) AS down",
    )
    return probe_side.unionByName(build_side)


def _batch_tiles(tiles: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Combine tiles into large batches, so that even rare long lines are compared in bulk."""
    buffer, buffered_bytes = [], 0
    for table in tiles:
        buffer = [*buffer, table]
        buffered_bytes = buffered_bytes + table.nbytes
        if buffered_bytes >= _TILE_BATCH_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _spanning_forest(
    tiles: pa.Table, max_distance: int, min_similarity: float
) -> pa.Table:
    """Link similar families, verifying top-scoring pairs first and skipping connected ones."""
    family_codes = (
        tiles["family_name"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    _, first_rows, families = np.unique(
        family_codes, return_index=True, return_inverse=True
    )
    forms, form_ids = _distinct_forms(tiles["line"].combine_chunks())
    lengths = np.fromiter(map(len, forms), np.int64, len(forms))[form_ids]
    fingerprints = tiles["fingerprint"].to_numpy().view(np.uint64)
    count_equal_bins = build_similarity_scorer(forms, min_similarity)
    shares_current_cell, shares_earlier_cell = (
        _build_shared_cell_predicate(tiles, name) for name in ("here", "earlier")
    )

    def filter_candidates(pairs: np.ndarray) -> tuple[np.ndarray, ...]:
        pairs = pairs.compress(~shares_earlier_cell(*pairs), axis=1)
        pairs = pairs.compress(
            shares_current_cell(*pairs) & np.not_equal(*roots[families[pairs]]), axis=1
        )
        is_near = (
            np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]])
            <= max_distance
        )
        scores = count_equal_bins(*form_ids[pairs])
        mask = is_near | (scores >= MIN_EQUAL_BINS)
        return pairs[0][mask], pairs[1][mask], scores[mask]

    roots = np.arange(len(first_rows))
    candidates = map(
        filter_candidates,
        _generate_candidate_pairs(tiles, families, lengths, min_similarity),
    )
    for left, right, scores in coalesce_batches(candidates, _CANDIDATE_BATCH_BYTES):
        pairs = np.stack([left, right]).take(np.argsort(-scores, kind="stable"), axis=1)
        for top_k in (*_CANDIDATES_PER_ROUND, len(scores)):
            pairs = pairs.compress(np.not_equal(*roots[families[pairs]]), axis=1)
            is_selected = _first_pairs_per_node_mask(roots[families[pairs]], top_k)
            selected, pairs = pairs[:, is_selected], pairs[:, ~is_selected]
            selected = selected[
                :, np.argsort(np.frexp(lengths[selected].max(0))[1], kind="stable")
            ]
            for start in range(0, selected.shape[1], _PAIRS_PER_BATCH):
                batch = selected[:, start : start + _PAIRS_PER_BATCH]
                batch = batch[:, np.not_equal(*roots[families[batch]])]
                is_similar = similar_among(forms, form_ids[batch], min_similarity)
                roots = union_components(roots, *families[batch[:, is_similar]])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    endpoints = (first_rows[non_roots], first_rows[roots[non_roots]])
    return pa.table(
        [tiles["family"].take(rows) for rows in endpoints], names=["a", "b"]
    )


def _first_pairs_per_node_mask(pairs: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of each node's first ``count`` pairs, plus all pairs of low-degree nodes."""
    endpoints = pairs.T.ravel()
    order = np.sort(endpoints << 32 | np.arange(len(endpoints))) & 0xFFFFFFFF
    offsets = run_offsets(endpoints[order])
    degrees = np.diff(offsets)
    limits = np.where(
        degrees > _LOW_DEGREE_THRESHOLD, np.minimum(degrees, count), degrees
    )
    mask = np.zeros(pairs.shape[1], bool)
    mask[order[concat_ranges(offsets[:-1], limits)] // 2] = True
    return mask


def _distinct_forms(lines: pa.Array) -> tuple[list[str], np.ndarray]:
    """Return the normal forms of the distinct lines, and each line's index into that list."""
    encoded = lines.dictionary_encode()
    chunks = (
        tokenize_lines(encoded.dictionary[chunk])
        for chunk in slices(encoded.dictionary)
    )
    forms = [
        form
        for words in chunks
        for form in to_normal_forms(words).to_numpy(zero_copy_only=False)
    ]
    return forms, encoded.indices.to_numpy()


def _generate_candidate_pairs(
    tiles: pa.Table, families: np.ndarray, lengths: np.ndarray, min_similarity: float
) -> Iterator[np.ndarray]:
    """Pair each probing line with the compatible-length lines of other families in its tile.

    Yields bounded batches, each a ``(2, n)`` array of row indices.
    """
    tile_ids, is_probe_side, probes, digests = (
        tiles[name].to_numpy() for name in ("tile", "asks", "probes", "digest")
    )
    length_keys = offsets_to_row_indices(run_offsets(tile_ids)) << 32 | lengths
    min_length_keys = length_keys - np.clip(
        allowed_edits(lengths, min_similarity), 0, lengths
    )
    order = np.argsort(length_keys, kind="stable")
    probe_rows = order[is_probe_side[order]]
    build_rows = order[~is_probe_side[order]]
    starts = np.searchsorted(length_keys[build_rows], min_length_keys[probe_rows])
    counts = (
        np.searchsorted(min_length_keys[build_rows], length_keys[probe_rows], "right")
        - starts
    )
    batch_offsets = run_offsets(np.cumsum(counts) // _ENUMERATED_PAIRS_PER_BATCH)
    for batch in map(slice, batch_offsets, batch_offsets[1:]):
        left = np.repeat(probe_rows[batch], counts[batch])
        right = build_rows[concat_ranges(starts[batch], counts[batch])]
        is_canonical_pair = ~probes[right] | (digests[right] <= digests[left])
        mask = is_canonical_pair & (families[right] != families[left])
        yield np.stack([left[mask], right[mask]])


def _build_shared_cell_predicate(
    tiles: pa.Table, column: str
) -> Callable[..., np.ndarray]:
    """Build a vectorized test of whether two rows of the same tile share a cell in ``column``.

    Cells are numbered within each tile, so each cell list fits in a bitset of a few 64-bit words.
    """
    cells = tiles[column].combine_chunks()
    rows = cells.value_parent_indices().to_numpy()
    tile_prefixes = (
        offsets_to_row_indices(run_offsets(tiles["tile"].to_numpy()))[rows] << 32
    )
    cell_codes = cells.flatten().dictionary_encode().indices.to_numpy()
    unique_keys, bit_indices = np.unique(
        tile_prefixes | cell_codes, return_inverse=True
    )
    bit_indices -= np.searchsorted(unique_keys, tile_prefixes)
    bitsets = np.zeros((bit_indices.max(initial=-1) // 64 + 1, len(cells)), np.int64)
    np.bitwise_or.at(bitsets, (bit_indices // 64, rows), 1 << bit_indices % 64)

    def shares_cell(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.zeros(len(left), np.int64)
        for word in bitsets:
            overlap |= word.take(left) & word.take(right)
        return overlap != 0

    return shares_cell
