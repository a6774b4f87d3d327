"""Groups near-duplicate documents by SimHash Hamming distance, using multi-index hashing.

Fingerprints within distance ``d`` have at least one of their ``m`` segments within ``d // m``
(Norouzi, Punjani and Fleet, 2012). Each segment therefore has a table that is probed with every
value in that small Hamming ball, and the resulting candidates are verified on all 64 bits.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorline.llm.arrays import lengths_to_offsets, concat_ranges
from rotorline.llm.components import find_connected_components
from rotorline.llm.documents import (
    sanitized_text,
    document_key,
    join_lookup,
    find_duplicate_keys,
    deduplicate_by_key,
)
from rotorline.llm.hamming import (
    ALL_BITS,
    MAX_CELL_SIZE,
    split_bit_mask,
    link_cells,
    majority_bits,
)
from rotorline.llm.words import Words, text_udf
from rotorline.workspace import materialize, materialize_lookup

SHINGLE_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, signed ``fingerprint`` and ``component_id``, the component's minimum id.

    Shingles are runs of ``shingle_words`` words with A-Z lowercased; a shorter text is a single
    shingle. Null and empty texts have fingerprint zero and are matched like any other. Every row
    is returned, including duplicates. Rows with a null id are matched, but ``component_id`` is
    null only if the component has no other id. Other columns are dropped, and empty input
    produces an empty result.
    """
    canonical_key = F.col("leader")
    return _with_canonical_keys(docs, shingle_words, max_distance).select(
        "doc_id",
        "fingerprint",
        F.when(~canonical_key.unnamed, canonical_key.doc_id).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Ties are broken by text hash. Duplicate rows collapse to one, as do all texts without words.
    """
    keyed = _with_canonical_keys(docs, shingle_words, max_distance)
    non_canonical_keys = materialize_lookup(
        keyed.filter("key != leader").select("key").distinct()
    )
    canonical_docs, _ = join_lookup(
        docs, document_key(), non_canonical_keys, "left_anti"
    )
    return deduplicate_by_key(
        canonical_docs,
        document_key(),
        find_duplicate_keys(keyed.filter("key = leader")),
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell: int = MAX_CELL_SIZE
) -> DataFrame:
    """Group distinct ``fingerprint`` values into connected components by Hamming distance."""
    segments = split_bit_mask(ALL_BITS, max(2, max_distance // 3 + 1))
    radius = max_distance // len(segments)
    cells = _probe_segments(fingerprints, [(segment, 0) for segment in segments])
    flip_masks = [
        (segment, sum(flipped_bits))
        for segment in segments
        for num_flips in range(1, radius + 1)
        for flipped_bits in combinations(
            split_bit_mask(segment, (segment % 2**64).bit_count()), num_flips
        )
    ]
    if flip_masks:
        matched_probes = _probe_segments(fingerprints, flip_masks).join(
            cells, "cell", "left_semi"
        )
        cells = materialize(cells.unionByName(matched_probes))
    return find_connected_components(link_cells(cells, max_distance, max_cell))


def _probe_segments(
    fingerprints: DataFrame, flip_masks: list[tuple[int, int]]
) -> DataFrame:
    """Emit probes for each segment and flip mask. Only the greater of two values needs to probe."""
    structs_sql = ", ".join(
        f"struct({segment}L AS segment, {flip}L AS flip)"
        for segment, flip in flip_masks
    )
    return (
        fingerprints.selectExpr("fingerprint", f"inline(array({structs_sql}))")
        .filter("(fingerprint ^ flip) <= fingerprint")
        .selectExpr(
            "xxhash64(segment, (fingerprint ^ flip) & segment) AS cell",
            "~segment AS free",
            "fingerprint",
        )
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and its group's canonical key, ``leader``.

    Fingerprints are deduplicated first, so each is searched only once.
    """
    fingerprint = text_udf(partial(_compute_simhashes, shingle_words), "long")(
        sanitized_text()
    )
    keyed = materialize(
        docs.select(
            "doc_id", document_key().alias("key"), fingerprint.alias("fingerprint")
        )
    )
    distinct = materialize(
        keyed.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("copies")
        )
    )
    clusters = cluster_fingerprints(distinct.select("fingerprint"), max_distance)
    duplicates = materialize(
        distinct.join(
            clusters.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    min_keys = materialize_lookup(
        duplicates.groupBy("root").agg(F.min("first").alias("leader"))
    )
    canonical_keys = materialize_lookup(
        duplicates.join(min_keys, "root").select("fingerprint", "leader")
    )
    return keyed.join(canonical_keys, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "key")
    )


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.split(pc.ascii_lower(texts))
    widths = np.minimum(words.counts(), shingle_words)
    shingle_counts = np.where(widths > 0, words.counts() - widths + 1, 0)
    first_words = concat_ranges(words.rows[:-1], shingle_counts)
    starts = words.offsets[first_words]
    stops = words.offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    data = words.spaced.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = [
        hash_fn(data[a:b], SHINGLE_SEED)
        for a, b in zip(starts.tolist(), stops.tolist())
    ]
    return pa.array(
        majority_bits(np.array(hashes, np.uint64), lengths_to_offsets(shingle_counts))
    )
