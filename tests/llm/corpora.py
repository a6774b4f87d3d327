"""Builders for corpora. Every text, insult and credential in them is made up for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "label",
    "count",
    "size",
    "Fingerprint",
    "_",
    "__key",
    "a.b",
    "it`s",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zä".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_word(text: str, index: int, word: str) -> str:
    words = text.split(" ")
    return " ".join([*words[:index], word, *words[index + 1 :]])


def table(name: str, rows) -> pa.Table:
    records = [dict(zip(SCHEMAS[name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def create_df(spark: SparkSession, rows, name: str = "documents") -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def with_conflicting_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(
        "*",
        *(F.lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)),
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    arrow_table = result.toArrow()
    assert {
        value for name in CONFLICTING_COLUMNS for value in arrow_table[name].to_pylist()
    } == {"extra"}


def write_corpus(folder: Path, **tables) -> str:
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(SCHEMAS[name])
    )
    return list(zip(*arrow_table.to_pydict().values()))


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, empty and long texts, ties, duplicates and special characters."""
    benchmark_text = generate_text(1, 30)
    passage = generate_text(2, 60)
    essay = generate_text(3, 900)
    texts = [
        *(None, "", " \t\r\n\v\f", "one", "two words", "\0 \x1f \x85    😀 İ ẞ"),
        *(essay, essay, essay.replace("ba", "BA"), replace_word(essay, 400, "changed")),
        f"{generate_text(4, 40_000)}\n{passage}\r\n{benchmark_text}",
        f"{generate_text(5, 70)}\t{passage}  {generate_text(6, 5)}",
        f"{generate_text(7, 60)} {benchmark_text.upper().replace(' ', ', ')[:150]}; The-Answer is 42",
        "la " * 700,
        "same line\n\n \nsame line\nsame line \n \nsame line",
        " ".join(f"{word}###" for word in generate_text(8, 90).split()),
        "MIT\nLicense; not ÉMIT license, mit licenses. GNU Lesser General Public License v2.1",
        "Apache-License, Version 2.0 or the mit license. MİT license",
        f"😀 Token: token: abcdefg API_KEY = 'AKIA{'Q7' * 8}' ſecret=abcdefg passwd={'c0de' * 7}",
        f"AKIA{'A' * 15} {'f' * 23} ghp_{'x9' * 18} <|endoftext|> it's  .,a. \n\n b",
        *(generate_text(seed, 50 + seed) for seed in range(10, 40)),
    ]
    sources = ["web", "Zeit", None, "é", "", "web", "web", "￿", "😀"]
    documents = [(i * 7 - 20, text, sources[i % 9]) for i, text in enumerate(texts)]
    duplicate_doc = (500, generate_text(50, 80), "web")
    documents += [
        duplicate_doc,
        duplicate_doc,
        (500, generate_text(51, 80), "web"),
        (600, "", "hollow"),
    ]
    documents += [
        (None, essay, None),
        (None, generate_text(52, 70), "web"),
        (None, None, None),
    ]
    documents += [(2**63 - 1, passage, "tiny"), (-(2**63), "first of all", "tiny")]
    labels = [(doc_id, 1, 0) for doc_id, _, _ in documents[20:45]]
    labels += [
        (None, 0, 1),
        (85, 0, None),
        (500, 0, 1),
        (500, 1, 0),
        (9999, 1, 1),
        (-20, None, 1),
    ]
    items = [
        (10, benchmark_text),
        (9, benchmark_text[:90]),
        (9, benchmark_text),
        (2, "the answer"),
        (None, "IS 42"),
    ]
    items += [(3, None), (4, "?!"), (5, "la " * 12), (6, "one two")]
    return {"documents": documents, "labels": labels, "benchmark": items}
