"""Finds license notices with ordered signatures, in built-in functions and without a shuffle."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorline.functions.once import bind
from rotorline.llm.documents import sanitized_text, with_struct_fields
from rotorline.llm.license_rules import Signature, signatures

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame, rules: Sequence[Signature] | None = None
) -> DataFrame:
    """Add ``n_words``, all ``matches`` of the signatures, and the ``detections`` that prevail.

    Both are arrays of (``start``, ``end``, ``rule_no``, ``label``, ``confidence``) by start. They
    count words from 0, end excluded; a word is a run of ASCII letters and digits and of non-ASCII
    characters. A match inside a longer one is suppressed, as "general public license" is within
    the lesser one's name. Where others overlap, the rule that comes first in ``rules`` prevails.

    A rule is tried only if the text holds its keyword. A null or empty text has no words and no
    matches. Each row is judged by its whole text alone, whatever its id and however often it
    occurs. An empty table gives an empty result, and a column named like a new one is replaced.
    """
    rules = rules or signatures()

    def report(words: Column) -> Column:
        return bind(
            _find_matches(words, rules),
            lambda matches: F.struct(
                F.size(words).cast("long").alias("n_words"),
                matches.alias("matches"),
                _suppress_overlaps(
                    _suppress_overlaps(matches, _contains), _overlaps_with_priority
                ).alias("detections"),
            ),
        )

    lowered = F.translate(sanitized_text(), ascii_uppercase, ascii_lowercase)
    return with_struct_fields(
        docs, bind(F.regexp_extract_all(lowered, F.lit(_WORD), 0), report)
    )


def _find_matches(words: Column, rules: Sequence[Signature]) -> Column:
    table = _index_rules_by_keyword(rules)
    keywords = F.array_intersect(words, F.map_keys(table))
    gated = F.flatten(F.transform(keywords, lambda keyword: table[keyword]))

    def search(text: Column) -> Column:
        matching = F.filter(gated, lambda rule: F.regexp_like(text, rule.pattern))
        return F.sort_array(
            F.flatten(F.transform(matching, lambda rule: _match_rule(text, rule)))
        )

    return bind(F.array_join(words, " "), search)


def _index_rules_by_keyword(rules: Sequence[Signature]) -> Column:
    """A constant map from each keyword to its rules, with patterns that match whole words."""

    def quoted(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    groups: dict[str, list[str]] = {}
    for rule_no, rule in enumerate(rules):
        pattern = quoted(f"(?<![^ ])(?:{rule.pattern})(?![^ ])")
        groups.setdefault(rule.keyword, []).append(
            f"named_struct('rule_no', {rule_no}, 'label', {quoted(rule.label)}, "
            f"'confidence', {rule.confidence}D, 'pattern', {pattern})"
        )
    entries = (
        f"{quoted(keyword)}, array({', '.join(group)})"
        for keyword, group in groups.items()
    )
    return F.expr(f"map({', '.join(entries)})")


def _match_rule(text: Column, rule: Column) -> Column:
    """One rule's matches. Marks that no word can hold show which words open and close them."""

    def between_marks(marked: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(marked) - 1)
        return F.zip_with(
            F.filter(places, lambda place: marked[place].startswith("<")),
            F.filter(places, lambda place: marked[place].endswith(">")),
            lambda first, last: F.struct(
                first.alias("start"),
                (last + 1).alias("end"),
                *(
                    rule[name].alias(name)
                    for name in ("rule_no", "label", "confidence")
                ),
            ),
        )

    return bind(
        F.split(F.regexp_replace(text, rule.pattern, F.lit("<$0>")), " "), between_marks
    )


def _contains(other: Column, match: Column) -> Column:
    longer = other.end - other.start > match.end - match.start
    return (other.start <= match.start) & (other.end >= match.end) & longer


def _overlaps_with_priority(other: Column, match: Column) -> Column:
    return (
        (other.start < match.end)
        & (other.end > match.start)
        & (other.rule_no < match.rule_no)
    )


def _suppress_overlaps(
    matches: Column, beats: Callable[[Column, Column], Column]
) -> Column:
    """The matches, sorted by start, that no overlapping one beats.

    A rule starts at most one match at a word. So overlapping matches lie no further apart in the
    array than the number of matching rules times the longest match, and the cost stays linear.
    """

    def survivors(found: Column) -> Column:
        def stands(match: Column, place: Column, reach: Column) -> Column:
            nearby = F.slice(
                found, F.greatest(place - reach, F.lit(0)) + 1, 2 * reach + 1
            )
            return ~F.exists(nearby, lambda other: beats(other, match))

        longest = F.array_max(F.transform(found, lambda match: match.end - match.start))
        return bind(
            longest * F.size(F.array_distinct(found.rule_no)),
            lambda reach: F.filter(
                found, lambda match, place: stands(match, place, reach)
            ),
        )

    return bind(matches, survivors)
