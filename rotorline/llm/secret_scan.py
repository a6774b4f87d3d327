"""Incremental secret scanning of all file versions. Each rule scans identical content only once.

Each text is identified by its SHA-256 hash (``blob``). A scan log records which rule versions have
been applied to each blob and the positions of their matches. Secret values are never stored.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.llm.documents import (
    sanitized_text,
    columns_except,
    join_lookup,
    with_struct_fields,
)
from rotorline.llm.secret_rules import RULES, SecretRule
from rotorline.llm.words import text_udf
from rotorline.sources.folders import Folder
from rotorline.workspace import (
    materialize,
    materialize_lookup,
    prefilter_by_keys,
    write_table_atomically,
)

_MATCHES_TYPE = "array<struct<version string, start int, end int>>"
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct({"version": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class SecretScanStore:
    """A scan log stored as one Parquet table per scan, each committed by an atomic rename."""

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        """Return the applied rule ``versions`` and their ``hits`` for each scan and ``blob``."""
        Folder(self.spark, self.path).create()
        reader = self.spark.read.schema(
            f"blob binary, versions array<string>, hits {_MATCHES_TYPE}"
        )
        return reader.option("recursiveFileLookup", True).parquet(self.path)

    def scan(self, files: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
        """Update the scan log and add ``blob`` and ``findings`` columns to each row.

        ``files`` has a ``text`` column, which is dropped from the result, and any metadata columns,
        such as path and commit. Findings are (``kind``, ``start``, ``end``) with end-exclusive code
        point offsets, sorted by start and then by position in ``rules``. Identical texts are
        scanned once, and null text is treated as empty. Duplicate rows are preserved.
        Empty input returns an empty result. Existing columns with output names are overwritten.
        """
        blob = F.unhex(F.sha2(sanitized_text(), 256)).alias("blob")
        metadata_df = materialize(
            files.select(*columns_except(files, ["text", "blob"]), blob)
        )
        versions = F.lit([rule.version for rule in rules]).cast("array<string>")

        pending_df = materialize(self._unseen(metadata_df.select("blob"), versions))
        if not pending_df.isEmpty():
            texts_df = prefilter_by_keys(
                files.select(blob, sanitized_text().alias("text")), pending_df, "blob"
            )
            pending_versions = F.coalesce("missing", versions)
            matches = text_udf(partial(_find_secrets, tuple(rules)), _MATCHES_TYPE)(
                "text", "missing"
            )
            to_scan_df = texts_df.dropDuplicates(["blob"]).join(pending_df, "blob")
            self._append(
                to_scan_df.select(
                    "blob", pending_versions.alias("versions"), matches.alias("hits")
                )
            )

        joined_df, lookup = join_lookup(
            metadata_df, F.col("blob"), self._findings(rules, versions)
        )
        findings = F.coalesce(lookup.findings, F.array()).alias("findings")
        return with_struct_fields(metadata_df, F.struct(findings), joined_df)

    def _unseen(self, blobs: DataFrame, versions: Column) -> DataFrame:
        """Return blobs to scan. ``missing`` lists the unapplied rule versions; null means all."""
        missing_per_scan = F.collect_set(F.array_except(versions, "versions"))
        missing = F.aggregate(
            missing_per_scan, versions, lambda acc, x: F.array_intersect(acc, x)
        )
        scanned_df = self.entries().groupBy("blob").agg(missing.alias("missing"))
        status_df = blobs.distinct().join(scanned_df, "blob", "left")
        return status_df.filter("missing IS NULL OR size(missing) > 0")

    def _append(self, entries: DataFrame) -> None:
        write_table_atomically(
            entries, Folder(self.spark, self.path), f"scan-{uuid.uuid4().hex}"
        )

    def _findings(self, rules: Sequence[SecretRule], versions: Column) -> DataFrame:
        """Aggregate findings by blob across all scans, keeping only current rule versions."""
        rule_position = (
            F.array_position(versions, F.col("version")).cast("int").alias("rule_no")
        )
        hits_df = (
            self.entries().select("blob", F.inline("hits")).select("*", rule_position)
        )
        kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
        findings = F.transform(
            F.array_sort(F.collect_set(F.struct("start", "rule_no", "end"))),
            lambda hit: F.struct(
                F.element_at(kinds, hit.rule_no).alias("kind"),
                hit.start.alias("start"),
                hit.end.alias("end"),
            ),
        )
        hits_by_blob = hits_df.filter("rule_no > 0").groupBy(F.col("blob").alias("key"))
        return materialize_lookup(hits_by_blob.agg(findings.alias("findings")))


def _find_secrets(
    rules: Sequence[SecretRule], texts: pa.Array, missing: pa.Array
) -> pa.Array:
    """Prefilter texts with RE2 for each pending rule, then extract the match spans in Python."""
    hits = [[] for _ in range(len(texts))]
    is_new = missing.is_null().to_numpy(zero_copy_only=False)
    missing_versions = missing.flatten()
    parent_rows = missing.value_parent_indices()
    for rule in rules:
        version, needs_scan = rule.version, is_new.copy()
        needs_scan[
            parent_rows.filter(pc.equal(missing_versions, version)).to_numpy()
        ] = True
        has_match = pc.match_substring_regex(texts.filter(needs_scan), rule.pattern)
        for row in np.flatnonzero(needs_scan)[np.flatnonzero(has_match)]:
            hits[row] += [(version, *span) for span in rule.spans(texts[row].as_py())]
    return pa.array(hits, _ARROW_MATCHES_TYPE)
