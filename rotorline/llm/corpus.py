"""Readers for a corpus and its related tables, and the settings used to prepare it."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorline.sources.folders import Folder

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2

_SMALL_BYTES_PER_CORE = 4 << 20


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path to the tokenizer file in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def cyclic_weights() -> Column:
    """Return the weights 1, 2, 3, 1, 2, 3, ... for sources ordered by name."""
    return F.col("source_no") % 3 + 1


@dataclass(frozen=True)
class Corpus:
    """The tables under ``path``, each stored as a file or folder named ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Read the documents (``doc_id``, ``text``, ``source`` and other columns).

        A table too small to be split on read is repartitioned across all cores.
        """
        path = f"{self.path}/documents.parquet"
        docs = self.spark.read.parquet(path)
        cores = self.spark.sparkContext.defaultParallelism
        is_small = Folder(self.spark, path).size() < cores * _SMALL_BYTES_PER_CORE
        return docs.repartition(cores, "doc_id") if is_small else docs

    def labels(self) -> DataFrame:
        """Read the labels (``doc_id``, ``quality``, ``toxic``) for a subset of the documents."""
        return self.spark.read.parquet(f"{self.path}/labels.parquet")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items (``item_id``, ``text``) that must be excluded from training."""
        return self.spark.read.parquet(f"{self.path}/benchmark.parquet")
