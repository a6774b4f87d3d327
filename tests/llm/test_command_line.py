"""Tests for the corpus job CLI."""

from rotorline.llm.__main__ import main
from tests.comparing import assert_same_rows


def test_rescan_with_same_ledger_is_idempotent(spark, odd_corpus, tmp_path):
    for output in ("first", "second"):
        main(
            [
                "secret_scan",
                odd_corpus,
                f"{tmp_path}/{output}",
                "--ledger-dir",
                f"{tmp_path}/l",
            ]
        )
    assert len(list((tmp_path / "l").iterdir())) == 1
    assert_same_rows(
        *(spark.read.parquet(f"{tmp_path}/{name}") for name in ("first", "second"))
    )
