"""Text trimming, tokenization, decoding and chunking. Characters are Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    substring_index,
    trim,
    when,
)

# Every character that Python treats as whitespace. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Letters, numbers and the underscore. Java's \w would split accented words.
WORD_CHARACTERS = r"\p{L}\p{N}_"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def fold_case_and_spacing(text: Column | str) -> Column:
    """Lowercase and trim text, collapsing each run of whitespace to a single space."""
    return trim(regexp_replace(lower(text), f"[{WHITE_SPACE}]+", " "))


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase words, in order. Null yields an empty array."""
    lowercased = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowercased, lit(f"[{WORD_CHARACTERS}]+"), 0)


def truncate(text: Column, length: int, suffix: str = "") -> Column:
    """Truncate text to ``length`` characters, appending ``suffix`` only if it was truncated."""
    truncated = concat(substring(text, 1, length), lit(suffix))
    return when(F.length(text) > length, truncated).otherwise(text)


def decode_text(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD and normalizing line endings to LF."""
    text = make_valid_utf8(content.cast("string"))
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def split_into_windows(text: Column | str, size: int, step: int) -> Column:
    """Split text into sliding windows of up to ``size`` characters, starting every ``step`` characters.

    A lookahead captures each window while the match advances by one step, so the cost is linear in the text
    length. ``substring`` would rescan from the start of the text for every window.
    """
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{1,{size}}}+)).{{1,{step}}}+"), 1)


def base_name(path: Column | str) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)
