"""Brute-force Python reference implementations of the jobs, over (doc_id, text, source) rows."""

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def windows(sequence, width: int) -> list[tuple]:
    return [tuple(sequence[i : i + width]) for i in range(len(sequence) - width + 1)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def groups(nodes, edges) -> dict:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def simhash(text: str | None) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = windows(words, min(len(words), 3)) if words else []
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def simhash_groups(docs) -> list[tuple]:
    fingerprints = [simhash(text) for _, text, _ in docs]
    components = groups(fingerprints, find_near_duplicate_pairs(fingerprints, 3))
    doc_ids = defaultdict(list)
    for (doc_id, _, _), fingerprint in zip(docs, fingerprints):
        doc_ids[min(components[fingerprint])] += [] if doc_id is None else [doc_id]
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(doc_ids[min(components[fingerprint])], default=None),
        )
        for (doc_id, _, _), fingerprint in zip(docs, fingerprints)
    ]


def find_duplicate_word_positions(docs, width: int) -> list[set[int]]:
    doc_ids_by_ngram = defaultdict(list)
    for doc_id, text, *_ in docs:
        for ngram in windows(split_words(text), width):
            doc_ids_by_ngram[ngram] += [] if doc_id is None else [doc_id]
    min_doc_ids = {ngram: min(ids) for ngram, ids in doc_ids_by_ngram.items() if ids}
    return [
        {
            start + offset
            for start, ngram in enumerate(windows(split_words(text), width))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
            for offset in range(width)
        }
        for doc_id, text, *_ in docs
    ]


def substring_dedup(docs) -> list[tuple]:
    rows = []
    for (doc_id, text, _), duplicate_positions in zip(
        docs, find_duplicate_word_positions(docs, 13)
    ):
        retained_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in duplicate_positions
        ]
        rows.append(
            (
                doc_id,
                len(split_words(text)),
                len(duplicate_positions),
                sha256(" ".join(retained_words)),
            )
        )
    return rows


def benchmark_contamination(docs, items) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for ngram in windows(words, min(len(words), 10)) if words else []:
            item_ids_by_ngram[ngram].add(item_id)
    rows = []
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text, _ in docs:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for start, ngram in enumerate(windows(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids.update(item_ids_by_ngram[ngram] - {None})
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    return rows


def license_scan(docs) -> list[tuple]:
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    rows = []
    for doc_id, text, _ in docs:
        words = split_normalized_words(text)
        matches = [
            (start, label)
            for label, phrase in phrases.items()
            for start, ngram in enumerate(windows(words, phrase.count(" ") + 1))
            if " ".join(ngram) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        start_bounds = min(starts, default=None), max(starts, default=None)
        rows.append((doc_id, len(words), len(matches), *start_bounds, labels))
    return rows


def secret_scan(docs) -> list[tuple]:
    key_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (
            key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    rows = []
    for doc_id, text, _ in docs:
        spans = [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, min_length)) in enumerate(rules.items())
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        ]
        counts = Counter(rank for _, rank, _ in spans)
        digest = sha256(",".join(span for _, _, span in sorted(spans)))
        rows.append((doc_id, counts[0], counts[1], counts[2], digest))
    return rows


def quality_verdicts(docs) -> list[tuple]:
    rows = []
    for doc_id, text, _ in docs:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        counts = Counter(trigrams := windows(words, 3))
        repeated_positions = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
        sizes = len(words), sum(map(len, words))
        rows.append(
            (
                doc_id,
                *sizes,
                symbol_count,
                len(lines) - len(set(lines)),
                len(repeated_positions),
                failed,
            )
        )
    return rows


def source_mix(docs) -> list[tuple]:
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped = {
            name: 3 * sizes[name]
            for name in weights
            if words_per_weight * weights[name] > 3 * sizes[name]
        }
        targets |= capped or {
            name: words_per_weight * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return [
        (doc_id, len(split_words(text)), sizes[name], float(targets[name]))
        for doc_id, text, name in docs
    ]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
