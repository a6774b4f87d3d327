"""Predefined jobs that each apply one operator to a corpus and return per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.llm.corpus import END_ID, Corpus, cyclic_weights, tokenizer_file
from rotorline.llm.decontamination import find_contamination
from rotorline.llm.fuzzy_lines import drop_near_duplicate_lines
from rotorline.llm.license_rules import BASE_SIGNATURES, signatures
from rotorline.llm.licenses import scan_licenses
from rotorline.llm.mixing import mix_sources
from rotorline.llm.near_duplicates import find_near_duplicate_groups
from rotorline.llm.quality import QualityFilter
from rotorline.llm.secret_rules import BASE_RULES
from rotorline.llm.secret_scan import SecretScanStore
from rotorline.llm.substrings import drop_repeated_passages
from rotorline.llm.token_store import TokenStore
from rotorline.llm.toxicity import ToxicityModel
from rotorline.workspace import new_workspace

TOXICITY_THRESHOLD = 0.7


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus.

    Source weights cycle through 1, 2, 3, and no source is repeated more than three times.
    """
    return mix_sources(Corpus(spark, data_dir).documents(), cyclic_weights()).usage()


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the highest detection confidence.

    The ``base`` columns and both word positions cover only the plain MIT, Apache and GPL names.
    """
    base_rule_nos = [signatures().index(signature) for signature in BASE_SIGNATURES]
    base_matches = F.filter("matches", lambda match: match.rule_no.isin(base_rule_nos))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        "n_words",
        _size_as_long(base_matches).alias("n_base"),
        F.array_min(base_matches.start).cast("long").alias("first_word"),
        F.array_max(base_matches.start).cast("long").alias("last_word"),
        format_labels(base_matches.label).alias("base_labels"),
        format_labels(F.concat(base_matches.label, "detections.label")).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return the spans of secrets found in each document, as ``kind:start:end``.

    Also returns counts and a digest for the three base kinds. With a persistent ``ledger_dir``,
    later runs are incremental and scan only what is new.
    """
    scan_store = SecretScanStore(spark, ledger_dir or new_workspace(spark, "ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    return scan_store.scan(
        Corpus(spark, data_dir).documents().select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            _size_as_long(filter_findings(kind)).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return drop_near_duplicate_lines(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        "n_lines",
        _size_as_long(F.col("removed_lines")).alias("n_removed"),
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a third of the ids out of training for evaluation."""
    corpus = Corpus(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    model = ToxicityModel.fit(corpus.documents(), corpus.labels().filter(~held_out))
    return model.score(corpus.documents()).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
        "n_flagged",
    )


def token_shards(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token ids and read back each document's location, length and checksum."""
    store = TokenStore(spark, store_dir or new_workspace(spark, "tokens"))
    store.write(Corpus(spark, data_dir).documents(), tokenizer_file(), END_ID)
    return store.checksums()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        _size_as_long(F.col("hit_words")).alias("n_hit"),
        _size_as_long(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(Corpus(spark, data_dir).documents())
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passages seen in earlier documents; return word counts and a digest of the kept words."""
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return drop_repeated_passages(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality filter."""
    corpus = Corpus(spark, data_dir)
    scored = QualityFilter.fit(corpus.documents(), corpus.labels()).judge(
        corpus.documents()
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "score")


def _size_as_long(values: Column) -> Column:
    return F.size(values).cast("long")
