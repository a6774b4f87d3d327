"""From raw documents to token ids: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the corpus,
labels and benchmark. All but the last return rows of ``docs`` with the schema unchanged.
Every stage tolerates empty input, nulls and extra columns.
"""

import argparse
import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rotorline.llm.corpus import END_ID, Corpus, cyclic_weights, tokenizer_file
from rotorline.llm.decontamination import drop_contaminated
from rotorline.llm.mixing import mix_sources
from rotorline.llm.near_duplicates import drop_near_duplicates
from rotorline.llm.quality import QualityFilter
from rotorline.llm.token_store import TokenStore
from rotorline.session import build_session, tune_shuffle_partitions
from rotorline.sources.folders import Folder
from rotorline.workspace import materialize, new_workspace, write_table_atomically

log = logging.getLogger(__name__)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality filter, including null and empty texts.

    The filter is always fitted on the labelled corpus, regardless of ``docs``. Duplicate rows
    get the same result.
    """
    corpus = Corpus(spark, sf_dir)
    return QualityFilter.fit(corpus.documents(), corpus.labels()).apply(docs)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, returning each zero to three times.

    Texts with no words are dropped, null is treated as a separate source, and duplicate rows
    are counted individually.
    """
    return mix_sources(docs, cyclic_weights()).documents(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Tokenize all rows, write them as shards, and return their locations and checksums.

    Duplicate rows are preserved. A null or empty text is encoded as just ``END_ID``.
    Shards are written to ``store_dir``, or to the shared workspace by default. The write is
    skipped if a complete store already exists.
    """
    store = TokenStore(spark, store_dir or new_workspace(spark, "tokens"))
    if not store.exists():
        store.write(docs, tokenizer_file(), END_ID)
        log.info("token ids written to %s", store.path)
    return store.checksums()


STAGES = [
    ("quality_rules", keep_good),
    ("simhash_near_dedup", keep_originals),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each result as Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, int]:
    """Like ``run``, but checkpoint each stage in ``output``, with the shards under ``tokens``.

    A rerun resumes from the first stage without a checkpoint. Raises ``ValueError`` if ``output``
    was created for a corpus with a different path or size. Returns each stage's row count.
    """
    output_folder = Folder(spark, output)
    docs_folder = Folder(spark, f"{sf_dir}/documents.parquet")
    corpus_id = hashlib.sha256(
        f"{docs_folder.uri()} {docs_folder.size()}".encode()
    ).hexdigest()
    if output_folder.remember("corpus", corpus_id) != corpus_id:
        raise ValueError(f"{output} holds the stages of another corpus")

    docs = Corpus(spark, sf_dir).documents()
    row_counts = {}
    for name, stage in STAGES:
        if not output_folder.holds(name):
            options = (
                {"store_dir": f"{output}/tokens"} if stage is write_token_ids else {}
            )
            write_table_atomically(
                stage(spark, docs, sf_dir, **options), output_folder, name
            )
        docs = spark.read.parquet(f"{output}/{name}")
        row_counts[name] = docs.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder, or that of a run to be resumed")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    tune_shuffle_partitions(
        spark, Folder(spark, f"{args.corpus}/documents.parquet").size()
    )
    for name, row_count in run_with_checkpoints(
        spark, args.corpus, args.output
    ).items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
