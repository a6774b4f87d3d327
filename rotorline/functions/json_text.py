"""Strict JSON parsing on top of Spark's lenient parser.

``from_json`` ignores trailing content after the first value, accepts ``+INF``, and returns the
same text for the string ``"1"`` and the number ``1``. ``parse_plain_object`` is a fast path that
calls it directly on common inputs where none of that matters. The other functions handle arbitrary
input by first prefixing every JSON string with a tag. This distinguishes strings from other values
after parsing, and lets an appended untagged string act as a sentinel that no input can forge.

The parser also reformats numbers, and fails on very long keys and deeply nested values. These are
passed to it as string values, so input size never affects the validation result.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorline.functions.once import bind
from rotorline.functions.text import full_match

NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
UNPARSED = "unparsed"

# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_STRING_BODY = r'(?:[^"\\]++|\\(?s:.))*+'
_WITHOUT_LAX_INFINITY = rf'(?:"{_STRING_BODY}"|[^"I+]++|Infinity|\+\d)*+'
_TAG, _NUMBER_TAG = "s", "n"
_STRICT_OPTIONS = {"allowSingleQuotes": "false"}
_LIMIT_OPTION_KEYS = ("maxNestingDepth", "maxNumLen", "maxStringLen")
_UNLIMITED_OPTIONS = _STRICT_OPTIONS | dict.fromkeys(_LIMIT_OPTION_KEYS, str(2**31 - 1))

# Stay below two parser limits that are not configurable: the nesting depth of a value returned
# as text, and the maximum key length of 50,000 bytes.
_SAFE_DEPTH = 990
_SAFE_KEY_CHARACTERS = 12_000

# A long key is encoded as two members with these untagged keys: one for the key, one for its value.
_LONG_KEY, _LONG_KEYS_VALUE = "k", "v"


def parse_plain_object(text: Column, fields: Iterable[str] = ()) -> Column:
    """Parse ``fields``, each ``"key type"``, into a struct in one pass. Check with ``is_parsed``.

    Parsing succeeds only for a standard JSON object whose values match those types and whose only
    closing brace is the last character, which rules out trailing content.
    """
    all_but_last_byte = F.substr(
        text.cast("binary"), F.lit(1), F.octet_length(text) - 1
    )
    is_plain = (
        text.startswith("{")
        & text.endswith("}")
        & ~all_but_last_byte.cast("string").contains("}")
        & F.is_valid_utf8(text)
    )
    options = {
        **_STRICT_OPTIONS,
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": UNPARSED,
    }
    return F.when(
        is_plain, F.from_json(text, ", ".join([*fields, f"{UNPARSED} string"]), options)
    )


def is_parsed(plain_object: Column) -> Column:
    """Return whether ``parse_plain_object`` succeeded, which implies its input is valid JSON."""
    return plain_object.isNotNull() & plain_object[UNPARSED].isNull()


def is_json(text: Column) -> Column:
    """Check that the text is exactly one JSON value, allowing NaN, Infinity and duplicate keys."""

    # Only a single value is valid both as a member's value and as the content of an array.
    def wrap_value(tagged: Column) -> Column:
        wrappers = [('{"text":', ',"end":1}'), ('{"text":[', '],"end":1}')]
        return F.array(
            *(
                F.concat(F.lit(prefix), tagged, F.lit(suffix))
                for prefix, suffix in wrappers
            )
        )

    return full_match(text, _WITHOUT_LAX_INFINITY) & F.forall(
        bind(_split_long_keys(_tag_strings(text)), wrap_value),
        lambda wrapped: F.from_json(wrapped, "end int", _UNLIMITED_OPTIONS)[
            "end"
        ].isNotNull(),
    )


def is_json_object(text: Column) -> Column:
    """Return whether the text, assumed to be valid JSON, is an object."""
    return text.rlike(r"\A[ \t\r\n]*+\{")


def extract_members(text: Column, keys: Sequence[str]) -> Column:
    """Return an array of the tagged values for ``keys``. Duplicate keys use their last value."""
    schema = ", ".join(
        f"`{_TAG}{key.replace('`', '``')}` string" for key in dict.fromkeys(keys)
    )
    return bind(
        F.from_json(_tag_members(text), schema, _UNLIMITED_OPTIONS),
        lambda members: F.array(*(members[_TAG + key] for key in keys)),
    )


def extract_all_members(text: Column) -> Column:
    """Return the top-level members as an array of (key, tagged value), including duplicates."""

    def restore_keys(members: Column) -> Column:
        def restore_key(member: Column, index: Column) -> Column:
            has_long_key = member["key"] == _LONG_KEYS_VALUE
            key = F.when(has_long_key, members[index - 1]["value"]).otherwise(
                member["key"]
            )
            return F.when(
                key != _LONG_KEY, member.withField("key", F.substr(key, F.lit(2)))
            )

        return F.filter(
            F.transform(members, restore_key), lambda member: member.isNotNull()
        )

    members = F.from_json(_tag_members(text), "map<string,string>", _UNLIMITED_OPTIONS)
    return bind(F.map_entries(members), restore_keys)


def value_text(tagged: Column) -> Column:
    """Return the content of a tagged string, null for null, or the JSON text of any other value.

    Numbers keep their original formatting.
    """
    tag_pattern = f'(")(?:{_TAG})({_STRING_BODY}")|"{_NUMBER_TAG}([^"]*+)"'
    nested_json = F.regexp_replace(tagged, tag_pattern, "$1$2$3")
    return (
        F.when(tagged.startswith("[") | tagged.startswith("{"), nested_json)
        .when(tagged.isin("true", "false"), tagged)
        .otherwise(F.substr(tagged, F.lit(2)))
    )


def value_type(tagged: Column) -> Column:
    """Return the JSON type of a tagged value: string, number, boolean, null, array or object."""
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith(_TAG), "string")
        .when(tagged.startswith("["), "array")
        .when(tagged.startswith("{"), "object")
        .when(tagged.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _tag_strings(text: Column) -> Column:
    return F.regexp_replace(text, f'"({_STRING_BODY}"?)', f'"{_TAG}$1')


def _tag_members(valid_object: Column) -> Column:
    """Encode the object's strings, numbers and deeply nested values as tagged strings."""
    next_number = rf'\G((?:"{_STRING_BODY}"|[^"\dNI-]++)*+)({NUMBER}|NaN|-?+Infinity)'
    tagged = F.regexp_replace(
        _tag_strings(valid_object), next_number, f'$1"{_NUMBER_TAG}$2"'
    )
    return _split_long_keys(
        _transform_if_longer(tagged, 2 * _SAFE_DEPTH, _quote_nested)
    )


def _split_long_keys(tagged: Column) -> Column:
    short_string = rf'"(?:[^"\\]|\\(?s:.)){{0,{_SAFE_KEY_CHARACTERS}}}+"'
    string_value = rf'"{_STRING_BODY}"(?![ \t\r\n]*+:)'
    next_long_key = rf'\G((?:[^"]++|{string_value}|{short_string})*+)("{_STRING_BODY}")'
    replacement = f'$1"{_LONG_KEY}":$2,"{_LONG_KEYS_VALUE}"'
    return _transform_if_longer(
        tagged,
        _SAFE_KEY_CHARACTERS,
        lambda text: F.regexp_replace(text, next_long_key, replacement),
    )


def _quote_nested(valid_object: Column) -> Column:
    """Replace each nested array or object with a string containing its JSON text."""

    def scan_token(state: Column, token: Column) -> Column:
        depth, index = state["depth"], state["place"]
        next_depth = (
            depth + token.isin("[", "{").cast("int") - token.isin("]", "}").cast("int")
        )
        appended = F.when(
            depth + next_depth == 3, F.array_append(state["cuts"], index + depth - 1)
        )
        boundaries = appended.otherwise(state["cuts"]).alias("cuts")
        return F.struct(
            next_depth.alias("depth"), (index + 1).alias("place"), boundaries
        )

    def rewrite(tokens: Column) -> Column:
        def render_segment(boundaries: Column, index: Column) -> Column:
            length = (
                F.coalesce(F.get(boundaries, index + 1), F.array_size(tokens))
                - boundaries[index]
            )
            text = F.array_join(F.slice(tokens, boundaries[index] + 1, length), "")
            quoted = F.concat(
                F.lit('"'), F.regexp_replace(text, r'["\\]', r"\\$0"), F.lit('"')
            )
            return F.when(index % 2 == 1, quoted).otherwise(text)

        initial_state = F.expr("named_struct('depth', 0, 'place', 0, 'cuts', array(0))")
        return bind(
            F.aggregate(tokens, initial_state, scan_token)["cuts"],
            lambda boundaries: F.array_join(
                F.transform(boundaries, lambda _, i: render_segment(boundaries, i)), ""
            ),
        )

    return bind(
        F.regexp_extract_all(valid_object, F.lit(rf'"{_STRING_BODY}"|\S'), 0), rewrite
    )


def _transform_if_longer(
    text: Column, max_bytes: int, func: Callable[[Column], Column]
) -> Column:
    return bind(
        text, lambda x: F.when(F.octet_length(x) > max_bytes, func(x)).otherwise(x)
    )
