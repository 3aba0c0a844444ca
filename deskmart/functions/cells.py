"""Parsers for string columns. Malformed values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    size,
    transform,
    trim,
    when,
    xxhash64,
)

from deskmart.functions.columns import quoted

# Missing-value markers that spreadsheets and pandas write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DOUBLE_EXACT_INT_LIMIT = 2.0**53

# By default, Spark treats a record with a JSON string over 20 million characters as corrupt.
UNLIMITED_JSON_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_JSON_STRING_OPTIONS,
}
_END_SENTINEL = "<end of document>"


def is_missing(*names: str) -> Column:
    """Check whether any of the named string columns is null or one of ``MISSING_TOKENS``."""
    return expr(
        " OR ".join(
            f"{col} IS NULL OR {col} IN {MISSING_TOKENS}" for col in map(quoted, names)
        )
        or "false"
    )


def null_if_missing(name: str) -> Column:
    """Replace ``MISSING_TOKENS`` with null in the string column ``name``."""
    col = quoted(name)
    return expr(f"if({col} IN {MISSING_TOKENS}, NULL, {col}) AS {col}")


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``12f`` and hexadecimal."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(value), value)


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, including forms such as ``700.0`` and ``7e2``. Fractional values become null."""
    value = parse_number(text)
    decimal_value = trim(text).try_cast("decimal(38, 18)")
    return when(
        F.abs(value) < _DOUBLE_EXACT_INT_LIMIT,
        when(value % 1 == 0, value.try_cast("long")),
    ).when(value.isNotNull() & (decimal_value % 1 == 0), decimal_value.try_cast("long"))


def coalesce_empty_json(json_text: Column) -> Column:
    """Replace null JSON text with ``{}``."""
    return coalesce(json_text, lit("{}"))


def extract_json_number(json_text: Column, field_name: str) -> Column:
    """Extract the first top-level ``field_name`` from a valid JSON object, if it is a number or numeric string.

    Spark's JSON functions ignore trailing content after the closing brace. To detect it, the document is parsed
    as the first element of a two-element array and accepted only if the second is the appended sentinel. The
    sentinel contains a hash of the document, so the input cannot spoof it.
    """
    digest = xxhash64(json_text).cast("string")
    wrapped = concat(
        lit("["), json_text, lit(f',{{"{_END_SENTINEL}":"'), digest, lit('"}]')
    )
    parsed = from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)

    def extract_number(elements: Column) -> Column:
        is_valid = (size(elements) == 2) & (get(elements, 1)[_END_SENTINEL] == digest)
        return when(is_valid, parse_number(get(elements, 0)[field_name]))

    # The one-element array binds the parsed document to a lambda variable, so it is parsed only once.
    return transform(array(parsed), extract_number)[0]
