"""Computes 64-bit SimHash fingerprints and links those within a small Hamming distance.

The search works on cells: sets of candidate fingerprints that share a blocking key. A membership
DataFrame has the columns ``cell``, ``free`` (the bits not used in that key) and ``fingerprint``.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    scramble,
)
from rotorline.llm.components import union_components
from rotorline.llm.parcels import (
    PackedRecords,
    build_structured_array,
    apply_per_bucket,
)
from rotorline.workspace import materialize, materialize_lookup

ALL_BITS = -1
MAX_CELL_SIZE = 2048

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_COUNTER_MAX = 255
_CELL_MEMBER_DTYPE = np.dtype([("fingerprint", "i8"), ("block", "u2")])


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, per row, a signed integer of the bits set in more than half of its hashes.

    Each 64-bit addition updates eight one-byte counters, so hashes are summed in chunks of 255.
    """
    counts = np.diff(offsets)
    chunk_counts = -(-counts // _BYTE_COUNTER_MAX)
    starts = np.repeat(offsets[:-1], chunk_counts) + _BYTE_COUNTER_MAX * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    sums = [
        np.add.reduceat((hashes >> bit) & _BYTE_LSB_MASK, starts) for bit in range(8)
    ]
    chunk_bit_counts = np.stack(
        [packed.view(np.uint8) for packed in sums], axis=1
    ).reshape(-1, 64)
    nonempty = np.flatnonzero(counts)
    row_bit_counts = np.add.reduceat(
        chunk_bit_counts, lengths_to_offsets(chunk_counts)[nonempty], dtype=np.int32
    )
    bits = np.packbits(
        row_bit_counts > counts[nonempty, None] // 2, axis=1, bitorder="little"
    )
    fingerprints = np.zeros(len(counts), np.int64)
    fingerprints[nonempty] = bits.view("<i8")[:, 0]
    return fingerprints


def split_bit_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the set bits of ``mask`` into ``num_blocks`` signed masks of consecutive set bits."""
    bits = [
        -(1 << bit) if bit == 63 else 1 << bit for bit in range(64) if mask >> bit & 1
    ]
    bounds = [len(bits) * block // num_blocks for block in range(num_blocks + 1)]
    return [sum(bits[start:stop]) for start, stop in zip(bounds, bounds[1:])]


def assign_pigeonhole_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to ``max_distance + 1`` cells; near duplicates share at least one."""
    initial_cols = {"cell": F.lit(0), "free": F.lit(ALL_BITS).cast("long")}
    return _split_cells(
        fingerprints.withColumns(initial_cols), [ALL_BITS], max_distance
    )


def link_cells(
    members: DataFrame, max_distance: int, max_cell: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as all near-duplicate pairs within cells.

    Each cell emits a spanning forest rather than all pairs. Cells with more than ``max_cell``
    members are repeatedly split on pigeonhole blocks of their free bits, which misses no pair.
    """
    edge_dfs = []
    while True:
        sizes = members.groupBy("cell", "free").count()
        too_large = (F.col("count") > max_cell) & (
            F.bit_count("free") > max(max_distance, 1)
        )
        oversized_cells = materialize_lookup(sizes.filter(too_large).drop("count"))
        forests = (
            members.join(oversized_cells, ["cell", "free"], "left_anti")
            .select("cell", "fingerprint")
            .repartition("cell")
            .sortWithinPartitions("cell")
            .mapInArrow(partial(_link_sorted_cells, max_distance), "a long, b long")
        )
        edge_dfs.append(materialize(forests))
        if oversized_cells.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        masks = [
            row.free for row in oversized_cells.select("free").distinct().collect()
        ]
        remaining = members.join(oversized_cells, ["cell", "free"], "left_semi")
        members = materialize(_split_cells(remaining, masks, max_distance))


def link_fingerprints(
    records: PackedRecords,
    num_buckets: int,
    max_distance: int,
    max_cell: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as all near-duplicate fingerprint pairs.

    A ``fingerprint`` shared by several records gets a self-loop. Pigeonhole cells with up to
    ``max_cell`` members are searched within their shuffle bucket; larger ones go to ``link_cells``.
    """
    blocks = np.array(split_bit_mask(ALL_BITS, max_distance + 1), np.int64)
    packed_members = records.parcels(partial(_assign_to_cells, blocks), num_buckets)
    search_bucket = partial(_link_bucket, blocks, max_distance, max_cell)
    results = materialize(
        apply_per_bucket(
            search_bucket, "a long, b long, cell long, free long", packed_members
        )
    )
    edges = results.filter("cell IS NULL").select("a", "b")
    oversized = results.filter("cell IS NOT NULL").selectExpr(
        "a AS fingerprint", "cell", "free"
    )
    return (
        edges
        if oversized.isEmpty()
        else edges.union(link_cells(oversized, max_distance, max_cell))
    )


def _compute_cell_ids(fingerprints: np.ndarray, masks: np.ndarray) -> np.ndarray:
    return scramble((fingerprints & masks).view(np.uint64)).view(np.int64) ^ masks


def _assign_to_cells(
    blocks: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = np.tile(records["fingerprint"], len(blocks))
    block_ids = np.repeat(np.arange(len(blocks)), len(records))
    return _compute_cell_ids(fingerprints, blocks[block_ids]), build_structured_array(
        _CELL_MEMBER_DTYPE, fingerprints, block_ids
    )


def _link_bucket(
    blocks: np.ndarray, max_distance: int, max_cell: int, parcels: np.ndarray
) -> pa.Table:
    """Return edges, plus each member ``a`` of an oversized cell with its ``cell`` and ``free`` bits."""
    members = parcels.view(_CELL_MEMBER_DTYPE)
    distinct = []
    duplicated = []
    for block_id in range(len(blocks)):
        values = np.sort(members["fingerprint"][members["block"] == block_id])
        offsets = run_offsets(values)
        distinct.append(values[offsets[:-1]])
        duplicated.append(distinct[-1][np.diff(offsets) > 1])
    fingerprints = np.concatenate(distinct)
    masks = np.repeat(blocks, list(map(len, distinct)))
    cells = _compute_cell_ids(fingerprints, masks)
    order = np.argsort(cells)
    sizes = np.diff(run_offsets(cells[order]))
    is_oversized = np.repeat(sizes > max_cell, sizes)
    small_idx = order[~is_oversized]
    oversized_idx = order[is_oversized]
    results = (
        _spanning_forest(cells[small_idx], fingerprints[small_idx], max_distance),
        {"a": duplicated[0], "b": duplicated[0]},
        {
            "a": fingerprints[oversized_idx],
            "cell": cells[oversized_idx],
            "free": ~masks[oversized_idx],
        },
    )
    return pa.concat_tables(map(pa.table, results), promote_options="default")


def _split_cells(
    members: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    def format_map_entry(mask: int) -> str:
        blocks = ", ".join(
            f"{block}L" for block in split_bit_mask(mask, max_distance + 1)
        )
        return f"{mask}L, array({blocks})"

    blocks_by_mask = f"map({', '.join(map(format_map_entry, masks))})"
    exploded = members.selectExpr("*", f"explode({blocks_by_mask}[free]) AS block")
    subcell_exprs = {
        "cell": "xxhash64(cell, block, fingerprint & block)",
        "free": "free & ~block",
    }
    return exploded.withColumns(
        {name: F.expr(sql) for name, sql in subcell_exprs.items()}
    ).drop("block")


def _link_sorted_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cells = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        cells = np.concatenate([cells, batch["cell"]])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"]])
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield _spanning_forest(
            cells[:last_cell_start], fingerprints[:last_cell_start], max_distance
        )
        cells = cells[last_cell_start:]
        fingerprints = fingerprints[last_cell_start:]
    yield _spanning_forest(cells, fingerprints, max_distance)


def _spanning_forest(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    # Sort cells by descending size so that those larger than a given gap form a prefix.
    offsets = run_offsets(cells)
    order = np.argsort(-np.diff(offsets))
    sizes = np.diff(offsets)[order]
    fingerprints = fingerprints[concat_ranges(offsets[order], sizes)]
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    gaps = np.arange(1, sizes.max(initial=0))
    for gap, end in zip(
        gaps, lengths_to_offsets(sizes)[np.searchsorted(-sizes, -gaps)]
    ):
        match_idx = np.flatnonzero(
            np.bitwise_count(bits[: end - gap] ^ bits[gap:end]) <= max_distance
        )
        roots = union_components(roots, match_idx, match_idx + gap)
    is_linked = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"a": fingerprints[is_linked], "b": fingerprints[roots[is_linked]]}
    )
