"""Rules and the ledger. Every credential here is made up for the tests."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from rotorline.llm.secret_scan import SecretScanStore
from tests.comparing import assert_same_rows
from tests.llm import corpora


def make_fake_secret(length: int) -> str:
    return ("MadeUpForThisTest0123456789" * 4)[:length]


# Maps each secret type to (prefix, secret, suffix).
EXAMPLES = {
    "assign": ('"', 'ApiKey" : "hunter2', '"'),
    "access": ("", "AKIA" + "X" * 16, ""),
    "hex": ("", "0a" * 12, ""),
    "private_key": (
        "",
        f"-----BEGIN RSA PRIVATE KEY-----\n{make_fake_secret(64)}\n",
        "-----END",
    ),
    "age_key": ("", "AGE-SECRET-KEY-1" + "X" * 58, ""),
    "aws_session": ("", "ASIA" + "X" * 16, ""),
    "aws_secret": ("aws_secret_access_key = ", make_fake_secret(40), ""),
    "azure_storage": ("AccountKey=", f"{make_fake_secret(86)}==", ";"),
    "google_api": ("", f"AIza{make_fake_secret(35)}", ""),
    "github": ("", f"ghp_{make_fake_secret(36)}", ""),
    "gitlab": ("", f"glpat-{make_fake_secret(20)}", ""),
    "npm": ("", f"npm_{make_fake_secret(36)}", ""),
    "pypi": ("", f"pypi-AgE{make_fake_secret(50)}", ""),
    "slack": ("", f"xoxb-{make_fake_secret(24)}", ""),
    "stripe": ("", f"sk_live_{make_fake_secret(24)}", ""),
    "sendgrid": ("", f"SG.{make_fake_secret(22)}.{make_fake_secret(43)}", ""),
    "jwt": (
        "",
        f"eyJ{make_fake_secret(12)}.eyJ{make_fake_secret(12)}.{make_fake_secret(20)}",
        "",
    ),
    "bearer": ("Bearer ", make_fake_secret(27), ""),
    "basic_auth": ("Authorization: Basic ", make_fake_secret(16), ""),
    "url_password": ("postgres://user:", make_fake_secret(10), "@example.invalid/db"),
}


def test_scan_returns_all_rows_and_ignores_incomplete_scan_output(spark, tmp_path):
    rows = [(None, "secret: abcdef"), (None, "secret: abcdef"), (1, None), (1, "")]
    docs = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows), "blob", "findings"
    )
    (tmp_path / "_scan-unfinished").mkdir()
    (tmp_path / "_scan-unfinished" / "part-0.parquet").write_text("cut off on purpose")
    result = SecretScanStore(spark, str(tmp_path)).scan(docs)
    assert_same_rows(
        result.selectExpr("doc_id", "size(findings)"), [(None, 1), (1, 0)] * 2
    )
    corpora.assert_conflicting_columns_preserved(result)
