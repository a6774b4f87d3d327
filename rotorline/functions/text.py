"""Strict decoding and trimming of text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Characters with the Unicode White_Space property, plus the four ASCII separators. Excludes NUL
# and the byte order mark.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as strict UTF-8. Invalid input returns null, not replacement characters."""
    return F.try_validate_utf8(payload.cast("string"))


def strip_white_space(line: Column) -> Column:
    """Remove Unicode white space from both ends; ``trim`` would remove only plain spaces."""
    already_trimmed = line.startswith("{") & line.endswith("}")
    return F.when(already_trimmed, line).otherwise(F.btrim(line, F.lit(WHITE_SPACE)))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is faster, but also changes non-ASCII letters."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the whole text matches. Unlike ``$``, this does not ignore a final newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
