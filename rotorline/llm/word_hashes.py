"""Vectorized 64-bit XXH3 hashing of words.

Nearly all words are at most 16 bytes long, where XXH3 reduces to a few arithmetic operations on
the first and last bytes. Running these on arrays is much cheaper than one hash call per word.
"""

import numpy as np

from rotorline.llm.arrays import to_binary_array, hash_binary_values


def hash_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the bytes between consecutive ``offsets``. Results match ``hash_binary_values``."""
    lengths = np.diff(offsets)
    hashes = np.empty(len(lengths), np.uint64)
    for min_len, max_len, hash_func in (
        (1, 3, _hash_tiny),
        (4, 8, _hash_short),
        (9, 16, _hash_medium),
    ):
        if len(indices := np.flatnonzero((lengths >= min_len) & (lengths <= max_len))):
            hashes[indices] = hash_func(
                data, offsets.take(indices), lengths.take(indices)
            )
    fallback_indices = np.flatnonzero((lengths == 0) | (lengths > 16))
    hashes[fallback_indices] = hash_binary_values(
        to_binary_array(data, offsets).take(fallback_indices)
    )
    return hashes


def _read_uints(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    strided_view = np.ndarray(len(data) - size + 1, f"V{size}", data, strides=1)
    return strided_view[offsets].view(f"<u{size}").astype(np.uint64, copy=False)


def _hash_tiny(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    parts = (
        data.take(starts + lengths - 1),
        lengths.astype(np.uint8),
        data.take(starts),
    )
    combined = np.stack([*parts, data.take(starts + (lengths >> 1))], axis=1).view(
        "<u4"
    )[:, 0]
    hashes = (combined ^ np.uint64(0x87275A9B)) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> 29
    hashes *= np.uint64(0x165667B19E3779F9)
    return hashes ^ hashes >> 32


def _hash_short(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = _read_uints(data, starts, 4) << 32 | _read_uints(
        data, starts + lengths - 4, 4
    )
    hashes ^= np.uint64(0xC73AB174C5ECD5A2)
    hashes ^= (hashes << 49 | hashes >> 15) ^ (hashes << 24 | hashes >> 40)
    hashes *= np.uint64(0x9FB21C651E98DF25)
    hashes ^= (hashes >> 35) + lengths.view(np.uint64)
    hashes *= np.uint64(0x9FB21C651E98DF25)
    return hashes ^ hashes >> 28


def _hash_medium(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    first = _read_uints(data, starts, 8) ^ np.uint64(0x6782737BEA4239B9)
    last = _read_uints(data, starts + lengths - 8, 8) ^ np.uint64(0xAF56BC3B0996523A)
    hashes = first * last ^ _multiply_high(first, last)
    hashes += lengths.view(np.uint64) + first.byteswap() + last
    hashes ^= hashes >> 37
    hashes *= np.uint64(0x165667919E3779F9)
    return hashes ^ hashes >> 32


def _multiply_high(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    (a_high, a_low), (b_high, b_low) = (
        (values >> 32, values & 0xFFFFFFFF) for values in (a, b)
    )
    middle = a_high * b_low + (a_low * b_low >> 32)
    return (
        a_high * b_high
        + (middle >> 32)
        + (a_low * b_high + (middle & 0xFFFFFFFF) >> 32)
    )
