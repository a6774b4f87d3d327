"""Tests for license signatures and the resolution of overlapping matches."""

import random
import re

from rotorline.llm.license_rules import Signature, signatures
from rotorline.llm.licenses import scan_licenses
from tests.comparing import get_physical_plan, collect_records
from tests.llm import corpora, plain

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This is under the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1 or later": ["lgpl-2.1-or-later"],
    "the GNU Affero General Public License": ["agpl"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "GPLv3, or else the 3-clause BSD licence": ["gpl-3.0", "bsd-3-clause"],
    "Licensed under CC BY-NC 4.0. All rights\nreserved.": [
        "cc-by-nc-4.0",
        "all-rights-reserved",
    ],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Er kam mit der Apache zum General, to submit license plates.": [],
    "": [],
    None: [],
}


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate random text that matches a signature pattern."""

    def choose_alternative(match: re.Match) -> str:
        return rng.choice([*match[1].split("|"), *[""] * len(match[2])])

    pattern = re.sub(r"\[(\w+)\]", lambda match: f"({'|'.join(match[1])})", pattern)
    pattern = re.sub(r"([\w ])\?", r"(\1)?", pattern)
    while "(" in pattern:
        pattern = re.sub(r"\(([^()]*)\)(\??)", choose_alternative, pattern)
    return pattern


def find_dominant_matches(text: str) -> list[tuple[int, int, int]]:
    """Match every rule without keyword prefiltering and resolve overlaps by comparing all pairs."""
    normalized = " ".join(plain.split_normalized_words(text))
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
            rule_no,
        )
        for rule_no, pattern in enumerate(PATTERNS)
        for match in pattern.finditer(normalized)
    ]
    outermost = [
        (start, end, rule_no)
        for start, end, rule_no in matches
        if not any(
            a <= start and end <= b and (a, b) != (start, end) for a, b, _ in matches
        )
    ]
    return sorted(
        (start, end, rule_no)
        for start, end, rule_no in outermost
        if not any(
            a < end and start < b and other_rule < rule_no
            for a, b, other_rule in outermost
        )
    )


PATTERNS = [re.compile(f"(?<![^ ])(?:{rule.pattern})(?![^ ])") for rule in signatures()]


def test_defines_over_300_unique_signatures():
    assert len({rule.pattern for rule in signatures()}) == len(signatures()) > 300


def test_assigns_most_specific_label_to_common_notices(spark):
    docs = corpora.with_conflicting_columns(
        corpora.create_df(spark, [(None, text) for text in NOTICES] * 2), "matches"
    )
    result = scan_licenses(docs)
    rows = collect_records(result)
    assert {
        row["text"]: [match["label"] for match in row["detections"]] for row in rows
    } == NOTICES
    assert len(rows) == 2 * len(NOTICES)
    corpora.assert_conflicting_columns_preserved(result)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))


def test_keyword_prefilter_and_context_windows_match_brute_force(spark):
    rng = random.Random(1)
    notices = [
        generate_matching_text(rule.pattern, rng)
        for rule in signatures()
        for _ in range(4)
    ]
    texts = [*set(notices), *(", ".join(rng.sample(notices, 8)) for _ in range(100))]
    for row in collect_records(
        scan_licenses(corpora.create_df(spark, enumerate(texts)))
    ):
        actual = [
            (match["start"], match["end"], match["rule_no"])
            for match in row["detections"]
        ]
        assert actual and actual == find_dominant_matches(row["text"]), row["text"]


def test_containment_takes_precedence_over_rule_priority(spark):
    shorthands = {
        "inner": "<b>",
        "left": "a <b> c",
        "right": "c <d>",
        "quote": r"<e>( \d|')",
    }
    rules = [
        Signature.of(label, shorthand, 1.0) for label, shorthand in shorthands.items()
    ]
    [row] = collect_records(
        scan_licenses(corpora.create_df(spark, [(1, "a b c d e 1 b")]), rules)
    )
    assert [match["label"] for match in row["detections"]] == ["left", "quote", "inner"]


def test_scans_document_with_many_notices_without_truncation(spark):
    scanned = scan_licenses(
        corpora.create_df(spark, [(1, "Apache License 2.0; " * 20_000)])
    )
    assert scanned.selectExpr("size(matches)", "size(detections)").first()[:] == (
        40_000,
        20_000,
    )
