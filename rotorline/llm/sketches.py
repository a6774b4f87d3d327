"""MinHash sketches of character shingles, with LSH banding to find near-duplicate candidates.

Two texts collide if their sketches match in all three bins of any band. Texts that share half of
their shingles collide about 97% of the time, regardless of length. Unrelated texts rarely do.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rotorline.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    scramble,
)
from rotorline.llm.components import union_components
from rotorline.llm.edit_distance import allowed_edits
from rotorline.llm.parcels import (
    PACKED_BUCKET_SCHEMA,
    PackedRecords,
    build_structured_array,
    partition_by_field,
    apply_per_bucket,
    pack_records,
    pack_by_key,
)
from rotorline.workspace import materialize

MIN_EQUAL_BINS = 16

_NUM_BINS = 64
_EMPTY_BIN = np.uint32(0xFFFFFFFF)
_HASH_BASE = 0x9E3779B1

# Shingle width by minimum text length. One edit changes as many shingles as the shingle width, so
# short texts need narrow shingles. Unrelated long texts would share most narrow shingles.
_SHINGLE_WIDTHS = {0: 2, 10: 3, 20: 5, 64: 8}

# No two bands have more than one bin in common.
_BANDS = (np.arange(0, _NUM_BINS, 2)[:, None] + [0, 1, 5]) % _NUM_BINS
_DENSIFICATION_ORDER = np.argsort(
    scramble(np.arange(_NUM_BINS**2, dtype=np.uint64)).reshape(_NUM_BINS, _NUM_BINS),
    axis=0,
)

# Process bands in rounds to limit how many band keys are on disk at once.
_NUM_ROUNDS = 2
_PAIR_GENERATION_BATCH_SIZE = 1 << 17
_PAIRS_PER_BATCH = 4096
_CHARS_PER_BATCH = 1 << 16

# A text may have several sketches, distinguished by ``sketch_no``.
_ID_FIELDS = [("digest", "i8"), ("fingerprint", "i8"), ("sketch_no", "u1")]
SKETCH_DTYPE = np.dtype(
    [*_ID_FIELDS, ("low", "u1", _NUM_BINS), ("high", "u1", _NUM_BINS)]
)
_LOW_SKETCH_DTYPE = np.dtype([*_ID_FIELDS, ("low", "u1", _NUM_BINS)])
_BAND_DTYPE = np.dtype([("key", "u4"), ("digest", "i8")])
_MEMBERSHIP_DTYPE = np.dtype([("cell", "i8"), ("digest", "i8")])
_MEMBER_SKETCH_DTYPE = np.dtype(
    [*_MEMBERSHIP_DTYPE.descr, ("fingerprint", "i8"), ("low", "u1", _NUM_BINS)]
)


def sketch_texts(texts: pa.Array, min_similarity: float) -> pa.Array:
    """Sketch each text at its own shingle width and at any that a shorter, similar text may use."""
    sketches, _, row_offsets = _compute_sketches(texts, min_similarity)
    return to_list_array(_pack_sketches(sketches), row_offsets)


def build_sketch_records(
    digests: np.ndarray, fingerprints: np.ndarray, sketches: pa.Array
) -> np.ndarray:
    """Flatten the output of ``sketch_texts`` into ``SKETCH_DTYPE`` records with their id fields."""
    row_offsets = lengths_to_offsets(sketches.value_lengths().to_numpy())
    text_indices = offsets_to_row_indices(row_offsets)
    ids = (
        digests[text_indices],
        fingerprints[text_indices],
        np.arange(row_offsets[-1]) - row_offsets[text_indices],
    )
    byte_planes = to_byte_buffers(sketches.flatten())[0].reshape(-1, 2, _NUM_BINS)
    return build_structured_array(
        SKETCH_DTYPE, *ids, byte_planes[:, 0], byte_planes[:, 1]
    )


def build_similarity_scorer(
    texts: list[str], min_similarity: float
) -> Callable[..., np.ndarray]:
    """Return a function that counts equal bins per pair, given two index arrays into ``texts``.

    The texts in each pair must be close enough in length to reach ``min_similarity``.
    """
    sketches, levels, row_offsets = _compute_sketches(
        pa.array(texts, pa.large_string()), min_similarity
    )
    low_bytes = sketches.astype(np.uint8)
    max_levels = levels[row_offsets[1:] - 1]
    base_offsets = row_offsets[1:] - 1 - max_levels

    def score_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shared_levels = np.minimum(max_levels[left], max_levels[right])
        return _count_equal_bins(
            low_bytes,
            base_offsets[left] + shared_levels,
            base_offsets[right] + shared_levels,
        )

    return score_pairs


def find_candidate_groups(sketches: PackedRecords, buckets: int) -> DataFrame:
    """Return candidate groups as rows of ``cell`` (the group id), ``digest`` and ``fingerprint``.

    Texts in a group share a band and are connected by sketches that match in at least a quarter of
    their bins. ``least`` is the group's minimum fingerprint. The output lists members rather than
    pairs and may contain duplicate rows. Duplicates in ``sketches`` are counted once.
    """

    def find_collisions(bands: np.ndarray) -> DataFrame:
        band_keys = sketches.parcels(partial(_compute_band_keys, bands), buckets)
        return materialize(
            apply_per_bucket(_find_band_collisions, "seats binary", band_keys)
        )

    collisions_df = reduce(
        DataFrame.union, map(find_collisions, np.array_split(_BANDS, _NUM_ROUNDS))
    )
    memberships = PackedRecords(collisions_df, "seats", _MEMBERSHIP_DTYPE).parcels(
        partition_by_field("digest"), buckets
    )
    low_sketches = sketches.parcels(_extract_low_bytes, buckets)
    members_df = apply_per_bucket(
        partial(_join_member_sketches, buckets),
        PACKED_BUCKET_SCHEMA,
        memberships,
        low_sketches,
    )
    return apply_per_bucket(
        _refine_candidate_groups,
        "cell long, digest long, fingerprint long, least long",
        members_df,
    )


def _compute_sketches(texts: pa.Array, min_similarity: float) -> tuple[np.ndarray, ...]:
    """Return the sketches, their levels (positions in ``_SHINGLE_WIDTHS``) and per-text offsets."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    min_lengths = np.clip(lengths - allowed_edits(lengths, min_similarity), 0, lengths)
    first, last = (
        np.searchsorted(list(_SHINGLE_WIDTHS), [min_lengths, lengths], "right") - 1
    )
    row_offsets = lengths_to_offsets(last - first + 1)
    levels = concat_ranges(first, last - first + 1)
    sketches = np.empty((len(levels), _NUM_BINS), np.uint32)
    text_indices = offsets_to_row_indices(row_offsets)
    for level, width in enumerate(_SHINGLE_WIDTHS.values()):
        sketch_indices = np.flatnonzero(levels == level)
        sizes = lengths[text_indices[sketch_indices]]
        padded = pc.binary_replace_slice(
            texts.take(text_indices[sketch_indices]), 0, 0, "\0" * (width - 1)
        )
        data, offsets = to_byte_buffers(padded)
        batch_offsets = run_offsets(np.cumsum(sizes) // _CHARS_PER_BATCH)
        for start, stop in zip(batch_offsets, batch_offsets[1:]):
            batch_text = str(data[offsets[start] : offsets[stop]], "utf-8")
            sketches[sketch_indices[start:stop]] = _compute_minhashes(
                batch_text, sizes[start:stop], width
            )
    return _densify(sketches), levels, row_offsets


def _compute_minhashes(batch_text: str, lengths: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum shingle hash per bin for texts each prefixed with ``width - 1`` NULs."""
    code_points = np.frombuffer(
        (batch_text + "\0" * (width - 1)).encode("utf-32-le"), np.uint32
    )
    hashes = _compute_rolling_hashes(code_points, width)
    hashes *= np.uint32(_HASH_BASE)
    for factor in (0x85EBCA6B, 0xC2B2AE35):
        hashes ^= hashes >> 15
        hashes *= np.uint32(factor)

    minhashes = np.full(len(lengths) * _NUM_BINS, _EMPTY_BIN)
    bin_indices = np.repeat(
        np.arange(0, len(minhashes), _NUM_BINS, np.uint32), lengths + width - 1
    )
    bin_indices += hashes >> 26
    hashes >>= 1
    np.minimum.at(minhashes, bin_indices.astype(np.intp), hashes)
    return minhashes.reshape(-1, _NUM_BINS)


def _compute_rolling_hashes(code_points: np.ndarray, width: int) -> np.ndarray:
    """Recursively compute the polynomial hash (base ``_HASH_BASE``) of each ``width``-gram."""
    if width == 1:
        return code_points
    suffix_width = 1 if width % 2 else width // 2
    prefix_hashes = _compute_rolling_hashes(code_points, width - suffix_width)
    hashes = prefix_hashes[:-suffix_width] * np.uint32(
        pow(_HASH_BASE, suffix_width, 1 << 32)
    )
    hashes += (code_points if width % 2 else prefix_hashes)[width - suffix_width :]
    return hashes


def _densify(sketches: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in a fixed probe order."""
    minhashes = sketches.ravel()
    filled = minhashes.copy()
    empty_bins = np.flatnonzero(minhashes == _EMPTY_BIN)
    for probe_offsets in _DENSIFICATION_ORDER - np.arange(_NUM_BINS):
        filled[empty_bins] = probed = minhashes.take(
            empty_bins + probe_offsets.take(empty_bins & _NUM_BINS - 1)
        )
        empty_bins = empty_bins.compress(probed == _EMPTY_BIN)
    return filled.reshape(-1, _NUM_BINS)


def _pack_sketches(sketches: np.ndarray) -> pa.Array:
    """Pack two bytes per bin. All low bytes come first and are enough to count equal bins."""
    byte_planes = np.hstack(
        [sketches.astype(np.uint8), (sketches >> 8).astype(np.uint8)]
    )
    return to_binary_array(
        byte_planes.ravel(), np.arange(len(byte_planes) + 1) * 2 * _NUM_BINS
    ).cast(pa.binary())


def _compute_band_keys(
    bands: np.ndarray, sketches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each band. The hash selects the bucket, and its low 32 bits are the key within it."""
    bins = np.ascontiguousarray(
        (sketches["high"].astype(np.uint16) << 8 | sketches["low"]).T
    )
    digests = sketches["digest"].copy()
    shape = (len(bands), len(sketches))
    keys = np.empty(shape, np.uint64)
    records = np.empty(shape, _BAND_DTYPE)
    for i, band in enumerate(bands):
        band_values = np.stack(
            [*bins[band], np.full(len(sketches), band[0], np.uint16)], axis=1
        )
        keys[i] = scramble(band_values.view(np.uint64)[:, 0])
        records["key"][i], records["digest"][i] = keys[i], digests
    return keys.ravel(), records.ravel()


def _find_band_collisions(parcels: np.ndarray) -> pa.RecordBatch:
    """Return group membership records for texts that share a band key with another text."""
    bands = parcels.view(_BAND_DTYPE)
    # Sorting keys packed with their row indices is several times faster than an argsort.
    indexed_keys = np.sort(bands["key"].astype(np.int64) << 32 | np.arange(len(bands)))
    keys = indexed_keys >> 32
    collisions = np.flatnonzero(keys[1:] == keys[:-1])
    digests = bands["digest"][
        indexed_keys[np.stack([collisions, collisions + 1])] & 0xFFFFFFFF
    ]
    non_self_pairs = np.flatnonzero(np.not_equal(*digests))
    keys = np.tile(keys[collisions[non_self_pairs]], 2)
    digests = digests[:, non_self_pairs].ravel()
    unique_rows = _deduplicate_pairs(keys, digests)
    group_ids, rows, _ = _group_by_label(keys[unique_rows], digests[unique_rows])
    return pack_records(
        seats=build_structured_array(
            _MEMBERSHIP_DTYPE, group_ids, digests[unique_rows[rows]]
        )
    )


def _deduplicate_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return one row index per distinct pair, sorted by pair."""
    left_ranks, right_ranks = (
        np.unique(values, return_inverse=True)[1] for values in (left, right)
    )
    pairs = left_ranks << 32 | right_ranks
    order = np.argsort(pairs)
    return order[run_offsets(pairs[order])[:-1]]


def _group_by_label(labels: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group texts by label, drop singletons, and return group ids, row indices and group offsets.

    A group id is the sum of its members' digests, so identical groups can be deduplicated by id.
    """
    order = np.argsort(labels)
    runs = run_offsets(labels[order])
    non_singletons = np.flatnonzero(np.diff(runs) > 1)
    sizes = np.diff(runs)[non_singletons]
    rows = order[concat_ranges(runs[non_singletons], sizes)]
    offsets = lengths_to_offsets(sizes)
    return np.repeat(np.add.reduceat(digests[rows], offsets[:-1]), sizes), rows, offsets


def _extract_low_bytes(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    fields = (sketches[name] for name in _LOW_SKETCH_DTYPE.names)
    return sketches["digest"], build_structured_array(_LOW_SKETCH_DTYPE, *fields)


def _join_member_sketches(
    buckets: int, seats: np.ndarray, sketches: np.ndarray
) -> pa.RecordBatch:
    """Join distinct memberships (``seats``) to distinct sketches on digest and bucket by group."""
    seats, sketches = seats.view(_MEMBERSHIP_DTYPE), sketches.view(_LOW_SKETCH_DTYPE)
    seats = seats.take(_deduplicate_pairs(seats["digest"], seats["cell"]))
    order = _deduplicate_pairs(sketches["digest"], sketches["sketch_no"])
    digests = sketches["digest"][order]
    starts, stops = (
        np.searchsorted(digests, seats["digest"], side) for side in ("left", "right")
    )
    matched = sketches.take(order[concat_ranges(starts, stops - starts)])
    fields = (matched[name] for name in _MEMBER_SKETCH_DTYPE.names[1:])
    group_ids = np.repeat(seats["cell"], stops - starts)
    return pack_by_key(
        group_ids,
        build_structured_array(_MEMBER_SKETCH_DTYPE, group_ids, *fields),
        buckets,
    )


def _refine_candidate_groups(parcels: np.ndarray) -> pa.RecordBatch:
    members = parcels.view(_MEMBER_SKETCH_DTYPE)
    members = members.take(np.argsort(members["cell"].copy()))
    components = _cluster_similar_sketches(members["cell"], members["low"].copy())
    group_ids, rows, offsets = _group_by_label(components, members["digest"])
    columns = {name: members[name][rows] for name in ("digest", "fingerprint")}
    min_fingerprints = np.minimum.reduceat(columns["fingerprint"], offsets[:-1])
    return pa.record_batch(
        {
            "cell": group_ids,
            **columns,
            "least": np.repeat(min_fingerprints, np.diff(offsets)),
        }
    )


def _cluster_similar_sketches(
    group_ids: np.ndarray, sketches: np.ndarray
) -> np.ndarray:
    """Link similar sketches within each group and return each member's connected component root.

    Members that match their group's first member are not compared with each other, so any number
    of near-duplicates of one text cost only one comparison each.
    """
    offsets = run_offsets(group_ids)
    members = np.arange(len(group_ids))
    group_starts, group_ends = (
        np.repeat(bounds, np.diff(offsets)) for bounds in (offsets[:-1], offsets[1:])
    )
    matches_first = _count_equal_bins(sketches, members, group_starts) >= MIN_EQUAL_BINS
    roots = np.where(matches_first, group_starts, members)
    order = np.lexsort((matches_first, group_starts))
    unmatched = np.flatnonzero(~matches_first[order])
    pair_counts = group_ends[unmatched] - unmatched - 1
    batch_offsets = run_offsets(np.cumsum(pair_counts) // _PAIR_GENERATION_BATCH_SIZE)
    for batch in map(slice, batch_offsets, batch_offsets[1:]):
        left = np.repeat(order[unmatched[batch]], pair_counts[batch])
        right = order[concat_ranges(unmatched[batch] + 1, pair_counts[batch])]
        is_similar = _count_equal_bins(sketches, left, right) >= MIN_EQUAL_BINS
        roots = union_components(roots, left[is_similar], right[is_similar])
    return roots


def _count_equal_bins(
    low_bytes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(left), np.int8)
    for start in range(0, len(left), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        is_equal = low_bytes.take(left[batch], axis=0) == low_bytes.take(
            right[batch], axis=0
        )
        counts[batch] = np.bitwise_count(np.packbits(is_equal).view(np.uint64))
    return counts
