"""Extract candidate PII spans with format and context features, using only built-in Spark expressions.

Each pattern scans a text once, and matches from different patterns may overlap. The patterns use possessive
quantifiers and only match at the start of a character run, so a megabyte of letters or digits is processed in
linear time without overflowing the stack.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    concat_ws,
    flatten,
    get,
    least,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from deskmart.llm.spans import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone")


@dataclass(frozen=True)
class CandidatePattern:
    """A regex for one PII kind. Valid matches of a base pattern count as PII without further evidence."""

    kind: str
    pattern: str
    is_base: bool = False


_OBFUSCATED_AT_PATTERN = r"(?: ?[\[({] ?(?i:at) ?[\])}] ?| (?i:at) | ?@ ?)"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[({] ?(?i:dot|\.) ?[\])}] ?| (?i:dot) |\.)"

CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    CandidatePattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", True
    ),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9]){12,}+", True),
    CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
    # Email addresses that contain accents or are obfuscated to evade scrapers.
    CandidatePattern(
        "email",
        rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_OBFUSCATED_AT_PATTERN}[\w-]++(?:{_OBFUSCATED_DOT_PATTERN}[\w-]++)++",
    ),
    # IPv4 with bracketed dots or within a longer run of numbers, and IPv6.
    CandidatePattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:(?:\.|\[\.])[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidatePattern(
        "ip",
        r"\p{XDigit}(?<![\w:].)\p{XDigit}{0,3}+(?:::?\p{XDigit}{1,4}+){1,7}+(?!\w)",
    ),
    # Card numbers with dots, or next to another number.
    CandidatePattern(
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
    ),
    # Phone numbers in 3-3-4 format, even next to another number, and any digit sequence of plausible length.
    CandidatePattern(
        "phone",
        r"(?=[+(0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    ),
    CandidatePattern("phone", r"[(0-9][ ()./0-9-]{5,18}[0-9]"),
)

# Every email match contains the address prefilter, and every other match contains the number prefilter. They are
# much cheaper to evaluate, so the full patterns are skipped for texts that fail the corresponding prefilter.
_ADDRESS_PREFILTER_PATTERN = r"\.(?:[\w-]| ?[\])}])|[Dd][Oo][Tt][ \])}]"
_NUMBER_PREFILTER_PATTERN = r"[0-9:]"

# Context keywords for each PII kind, plus keywords and units that indicate non-PII numbers, in four languages.
PII_CONTEXT_KEYWORDS = {
    "email": (
        "email",
        "e-mail",
        "mail",
        "contact",
        "write",
        "correo",
        "courriel",
        "kontakt",
    ),
    "ip": (
        "ip",
        "ipv4",
        "ipv6",
        "host",
        "server",
        "client",
        "login",
        "servidor",
        "serveur",
    ),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "tarjeta",
        "carte",
        "karte",
        "kreditkarte",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "teléfono",
        "móvil",
        "téléphone",
        "telefon",
        "handy",
    ),
}
NON_PII_CONTEXT_KEYWORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "ref",
    "total",
    "pedido",
    "facture",
    "rechnung",
)
UNITS = ("usd", "eur", "kg", "km", "ms", "bytes", "%", "€")

_CONTEXT_CHARS = 24
_MAX_FEATURE_VALUE = 64


def find_candidates(text: Column) -> Column:
    """Return an array of all candidate pattern matches in a non-null text.

    Each match has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``byte_start``,
    ``byte_end``, ``is_base`` and ``features``, an array of small non-negative integers.
    """

    def match_pattern(
        index: int, candidate_pattern: CandidatePattern, flags: Column
    ) -> Column:
        can_match = flags["address" if candidate_pattern.kind == "email" else "number"]
        return let(
            when(
                can_match, regexp_extract_all(text, lit(candidate_pattern.pattern), 0)
            ),
            lambda values: struct(
                lit(index).alias("generator"),
                lit(candidate_pattern.kind).alias("kind"),
                lit(candidate_pattern.is_base).alias("is_base"),
                values.alias("values"),
                when(size(values) > 0, split(text, candidate_pattern.pattern)).alias(
                    "gaps"
                ),
            ),
        )

    prefilter_flags = struct(
        text.rlike(_ADDRESS_PREFILTER_PATTERN).alias("address"),
        text.rlike(_NUMBER_PREFILTER_PATTERN).alias("number"),
    )
    pattern_results = let(
        prefilter_flags,
        lambda flags: array(
            *(
                match_pattern(*indexed_pattern, flags)
                for indexed_pattern in enumerate(CANDIDATE_PATTERNS)
            )
        ),
    )
    return flatten(
        transform(
            F.filter(pattern_results, lambda found: found["gaps"].isNotNull()),
            _add_match_offsets,
        )
    )


def luhn_sum(digits: Column) -> Column:
    """Return the Luhn checksum of a digit string, which is a multiple of 10 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .try_cast("int")
        )

    return aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits from a string."""
    return regexp_replace(value, "[^0-9]+", "")


def _add_match_offsets(found: Column) -> Column:
    """Convert one pattern's matches to candidates with offsets and features.

    Spark does not return match positions, so offsets are cumulative sums of the match and gap lengths.
    """
    values, gaps = found["values"], found["gaps"]

    def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        return prefix_scan(
            transform(
                values,
                lambda value, index: length_fn(get(gaps, index)) + length_fn(value),
            ),
            operator.add,
        )

    def build_candidate(match: Column, index: Column) -> Column:
        value = get(values, index)
        # Include adjacent matches in the context.
        before = concat_ws("", get(values, index - 1), get(gaps, index))
        after = concat_ws("", get(gaps, index + 1), get(values, index + 1))
        parts = struct(
            found["generator"].alias("generator"),
            found["kind"].alias("kind"),
            value.alias("value"),
            extract_digits(value).alias("digits"),
            lower(right(before, lit(_CONTEXT_CHARS))).alias("before"),
            lower(left(after, lit(_CONTEXT_CHARS))).alias("after"),
        )
        return let(
            let(parts, _extract_features),
            lambda features: struct(
                found["kind"].alias("kind"),
                (match["end"] - length(value)).alias("start"),
                match["end"].alias("end"),
                (match["byte_end"] - octet_length(value)).alias("byte_start"),
                match["byte_end"].alias("byte_end"),
                (found["is_base"] & (features[0] == 1)).alias("is_base"),
                features.alias("features"),
            ),
        )

    return transform(
        arrays_zip(
            compute_end_offsets(length).alias("end"),
            compute_end_offsets(octet_length).alias("byte_end"),
        ),
        build_candidate,
    )


def _extract_features(parts: Column) -> Column:
    """Encode format and context as integer features. The first indicates whether the value is valid for its kind."""
    kind, value, digits, before, after = (
        parts[name] for name in ("kind", "value", "digits", "before", "after")
    )
    is_valid = (
        when(kind == "email", value.contains("@"))
        .when(
            kind == "ip",
            ~value.rlike("25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[1-9][0-9]{3}|:"),
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .when(length(digits).between(13, 19), luhn_sum(digits) % 10 == 0)
        .otherwise(False)
    )
    features = [
        is_valid,
        parts["generator"],
        length(value),
        length(digits),
        regexp_count(value, lit(r"[\p{L}0-9]+")),
        regexp_count(value, lit(" ")),
        regexp_count(value, lit(r"\.")),
        value.rlike(r"[\[({]|::|(?i: dot )"),
        value.rlike(r"^(?:\+|\(?0)"),
        value.rlike("[A-Za-z]{2}$"),
        value.rlike(
            "^[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}(?![0-9])|^[0-9]{2}[./-][0-9]{2}[./-][0-9]{4}"
        ),
        coalesce(
            *(
                when(kind == name, before.rlike(_build_keyword_pattern(keywords)))
                for name, keywords in PII_CONTEXT_KEYWORDS.items()
            )
        ),
        before.rlike(_build_keyword_pattern(NON_PII_CONTEXT_KEYWORDS)),
        after.rlike(rf"^ ?(?:{'|'.join(UNITS)})(?!\p{{L}})"),
        before.rlike(r"[\p{L}0-9+@][./-]?\z"),
        after.rlike(r"^[./:-]?[\p{L}0-9@]"),
        before.rlike(r"[0-9] \z"),
        after.rlike("^ [0-9]"),
    ]
    return array(
        *(least(feature.cast("int"), lit(_MAX_FEATURE_VALUE)) for feature in features)
    )


def _build_keyword_pattern(keywords: tuple[str, ...]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})"
