"""Synthetic sentences with PII annotations, for training when no annotated corpus is available.

Each sentence places one value between a prefix and a suffix. In the templates below, ``#`` is any digit, ``^`` a
digit from 2 to 9, ``?`` a letter, ``~`` a hexadecimal digit and ``!`` a Luhn check digit. Anything after ``|`` is
trailing context and is not part of the value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    pmod,
    replace,
    split,
    struct,
    transform,
    when,
)

from deskmart.functions.columns import prevent_inlining, array_literal
from deskmart.llm.pii_candidates import (
    PII_CONTEXT_KEYWORDS,
    NON_PII_CONTEXT_KEYWORDS,
    UNITS,
    extract_digits,
    luhn_sum,
)

# PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "?????.????@??????.com",
        "???é.??ñ??@?????.es",
        "ü?????@????.de",
        "????[at]??????[dot]org",
        "????.??## [at] ????? [dot] com",
        "??????(at)?????.net",
        "????? (at) ????.??.uk",
        "????? at ?????? dot com",
        "???.???? AT ???? DOT ??? DOT org",
        "?????? @ ??????.com",
    ),
    "ip": (
        "1##.^#.1##.^#",
        "^#[.]1##[.]#[.]1##",
        "1##.^#.^#[.]^#",
        "2~~~:~~~~:~~~~:~~~:~:~~~~:~~~:~~~~",
        "2~~~:~~~::~~~~:~~~:~~~~",
        "fe80::~~~~:~~~~",
        "2~~~:~~~:~~::#",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###.####.####.###!",
        "4### #### #### ###!| 0#/^#",
        "5###-####-####-###!| ###",
        "4##############!| ^# ^# ###",
        "37## ###### ####!| ####",
        "4##############!| 1##.^#.^#.^#",
    ),
    "phone": (
        "+1 (^##) ^##-####",
        "+^# ^## ### ###",
        "(^##) ^##-####",
        "^##-^##-####",
        "^##.^##.####",
        "(^##)^##-####",
        "+1 (^##) ^##-####| ######",
        "+1 ^##-^##-####| ^# ^#####",
        "(^##) ^##-####| ^#",
        "0# ## ## ## ##",
        "(0^#) #### ####",
        "0^##/#######",
    ),
}
# PII only when preceded by a context keyword for the same kind.
_AMBIGUOUS_TEMPLATES = {
    "email": ("????? at ??????.com", "??? at ????.org"),
    "card": ("4###############", "5### #### #### ####"),
    "phone": (
        "^#########",
        "^########",
        "^## ### ###",
        "^## ## ## ##",
        "^##-####",
        "^## ^## ####",
        "0^## #######",
    ),
}
# Dates, times, amounts, versions and codes.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.20##",
    "0#/1#/19##",
    "20##-1#-2# 1#:##:##",
    "1#:##",
    "0#:##:##",
    "19##-20##",
    "^ ### ###",
    "^#.###.###",
    "^####.##",
    "#.#.####.^##",
    "^##.^##.^##.9##",
    "978-#-###-#####-#",
    "~~:~~:~~:~~:~~:~~",
    "19## 19## 20## 20##",
    "# ## ## # ## ### ##",
    "~~#########~~~~~~~~",
    "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~",
    "^#######a~~~~~~",
    "0#######c~~~~~~",
    "~~~~~~f0#########",
    "^####################",
    "???? at #.##",
    "????? at 1##.^#",
    "(19##-20##)",
    "0.########",
    "?????@#.#.#",
)
_PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "^": "23456789",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "~": "0123456789abcdef",
}
_PREFIXES = (
    "",
    "and then ",
    "it was\n",
    "see: ",
    "como dijo, ",
    "voir (",
    "mit der ",
    'value = "',
    "in 1998 and ",
)
_KEYWORD_SEPARATORS = (" ", ": ", ". ", " is ", " no. ", " me on ", "=")
_SUFFIXES = ("", ".", ". Then", ", and so", " for now", "\nNext line", ") ou", '" und')


def generate_synthetic_examples(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and ``spans`` (kind, start, end)."""
    templates = [
        {
            "kind": kind,
            "form": template,
            "needs_cue": needs_keyword,
            "cues": PII_CONTEXT_KEYWORDS[kind],
        }
        for needs_keyword, templates_by_kind in (
            (False, _UNAMBIGUOUS_TEMPLATES),
            (True, _AMBIGUOUS_TEMPLATES),
        )
        for kind, kind_templates in templates_by_kind.items()
        for template in kind_templates
    ]
    templates += [
        {"form": template, "cues": sum(PII_CONTEXT_KEYWORDS.values(), ())}
        for template in _NON_PII_TEMPLATES
    ]
    template = _random_choice(
        array_literal(
            templates,
            "array<struct<kind string, form string, needs_cue boolean, cues array<string>>>",
        ),
        0,
    )
    examples = (
        spark.range(count)
        .select("id", prevent_inlining(template).alias("picked"))
        .select("id", "picked.*")
    )

    has_pii_keyword = _random_index(3, 1) == 0
    has_non_pii_keyword = _random_index(6, 1) == 1
    keyword = when(has_pii_keyword, _random_choice(col("cues"), 2)).when(
        has_non_pii_keyword,
        _random_choice(_string_array_literal(NON_PII_CONTEXT_KEYWORDS), 2),
    )
    prefix = concat_ws(
        "",
        _random_choice(_string_array_literal(_PREFIXES), 3),
        concat(keyword, _random_choice(_string_array_literal(_KEYWORD_SEPARATORS), 4)),
    )
    is_pii = col("kind").isNotNull() & (has_pii_keyword | ~col("needs_cue"))
    unit = when(
        ~is_pii & (_random_index(4, 5) == 0),
        concat(lit(" "), _random_choice(_string_array_literal(UNITS), 6)),
    )
    examples = examples.withColumn(
        "filled", prevent_inlining(split(_fill_template(col("form")), r"\|"))
    )

    value = col("filled")[0]
    check_digit = pmod(-luhn_sum(concat(extract_digits(value), lit("0"))), lit(10))
    value = replace(value, lit("!"), check_digit.cast("string"))
    span = struct(
        "kind",
        length(prefix).alias("start"),
        (length(prefix) + length(value)).alias("end"),
    )
    return examples.select(
        concat_ws(
            "",
            prefix,
            value,
            get("filled", 1),
            unit,
            _random_choice(_string_array_literal(_SUFFIXES), 7),
        ).alias("text"),
        when(is_pii, array(span)).otherwise(array()).alias("spans"),
    )


def _fill_template(template: Column) -> Column:
    alphabets = array_literal(
        {symbol: list(alphabet) for symbol, alphabet in _PLACEHOLDER_ALPHABETS.items()},
        "map<string, array<string>>",
    )
    symbols = split(template, "")
    return array_join(
        transform(
            symbols,
            lambda symbol, index: coalesce(
                _random_choice(alphabets[symbol], index + 100), symbol
            ),
        ),
        "",
    )


def _string_array_literal(values: tuple[str, ...]) -> Column:
    return array_literal(list(values), "array<string>")


def _random_choice(options: Column, seed: Column | int) -> Column:
    return get(options, _random_index(array_size(options), seed))


def _random_index(upper_bound: Column | int, seed: Column | int) -> Column:
    return pmod(F.hash("id", lit(seed)), lit(upper_bound))
