"""Ragged arrays stored as flat NumPy arrays: row ``i`` is ``values[offsets[i]:offsets[i+1]]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def counts_by_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of each sliding window of ``width`` values that fits in one row."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that group each run of equal values into a row."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], boundaries, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key_col`` so that no key is split across output tables."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_run_start = np.searchsorted(keys, keys[-1])
        if last_run_start or (buffered and buffered[-1][key_col][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*buffered, batch[:last_run_start]])
            buffered = []
        buffered.append(batch[last_run_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of 31-bit integers."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def hash_binary_values(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each binary value."""
    byte_strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string array that has no nulls."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()
