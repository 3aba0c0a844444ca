"""Test column expressions against hand-written cases and Python reference implementations."""

import hashlib
import hmac
import json
import math
import random
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from deskmart.functions import cells, privacy, text, times, vectors

TIME_ZONES = ["UTC", "America/New_York", "Asia/Kolkata"]


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_column_results(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


@pytest.mark.parametrize("zone", TIME_ZONES)
def test_timestamps_are_parsed_and_formatted_in_utc(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    invalid_values = [
        None,
        "",
        "2026-02-30",
        "2026-1-1",
        "2026-01-01 24:00:00",
        "2026-01-01 10:00",
        "0000-01-01",
        "2026-01-01Z",
        "2026-01-01 10:00:00.1234567",
        "2026-01-01\n",
        "31/12/2025",
        "now",
        "２０２６-01-01",
    ]
    cases = {
        "2026-01-01": "2026-01-01T00:00:00Z",
        " 2026-01-01t23:59:59.999999z ": "2026-01-01T23:59:59Z",
        "2026-01-01T20:00:00-05:00": "2026-01-02T01:00:00Z",
        "2026-03-08 02:30:00": "2026-03-08T02:30:00Z",
        "2026-11-01 05:30:00": "2026-11-01T05:30:00Z",
        "1969-12-31 23:59:59.5": "1969-12-31T23:59:59Z",
        "0001-01-01": "0001-01-01T00:00:00Z",
    }
    assert_column_results(
        spark,
        lambda column: times.format_iso_seconds(times.parse_time(column)),
        cases | dict.fromkeys(invalid_values),
    )


@pytest.mark.parametrize("zone", TIME_ZONES)
def test_day_and_month_truncation_uses_utc(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    timestamps = [
        datetime(2026, 2, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ]
    assert apply_column_function(spark, times.utc_day, timestamps, "timestamp") == [
        date(2026, 2, 1),
        date(1969, 12, 31),
    ]
    assert apply_column_function(spark, times.utc_month, timestamps, "timestamp") == [
        date(2026, 2, 1),
        date(1969, 12, 1),
    ]


def test_is_missing_matches_tokens_exactly(spark):
    cases = dict.fromkeys([None, *cells.MISSING_TOKENS], True) | dict.fromkeys(
        [" ", "na", " NA", "0"], False
    )
    assert_column_results(spark, lambda _: cells.is_missing("value"), cases)


def test_parse_number(spark):
    invalid_values = [
        None,
        "",
        "85,5",
        "120ms",
        "NaN",
        "Infinity",
        "1e999",
        "12f",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        ".",
        "٣",
    ]
    cases = {" 12 ": 12.0, "-1.": -1.0, "+.5": 0.5, "1.2E+3": 1200.0, "007": 7.0}
    assert_column_results(
        spark, cells.parse_number, cases | dict.fromkeys(invalid_values)
    )


def test_parse_whole_number_preserves_64_bit_precision(spark):
    invalid_values = ["700.5", "abc", "1e30", str(2**63), "9007199254740993.5"]
    cases = {
        "700.0": 700,
        " 7e2 ": 700,
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.0": -(2**63),
        "1e18": 10**18,
    }
    assert_column_results(
        spark, cells.parse_whole_number, cases | dict.fromkeys(invalid_values)
    )


def test_extract_json_number_requires_valid_object(spark):
    null_cases = [
        None,
        "",
        "7",
        '[{"a": 1}]',
        '{"A": 1}',
        '{"b": {"a": 1}}',
        '{"a": true}',
        '{"a": [1]}',
        '{"a": "x"}',
        '{"a": "NaN"}',
        '{"a": 1e999}',
        '{"a": null, "a": 2}',
        '{"a": 1',
        '{"a": 1,}',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1}, 2',
        '{"a": 1},{"a": 1}',
        "{'a': 1}",
        '{"a": 1, "b": \'x\'}',
        '{"a": 1, "b": "x\ny"}',
        '{"a": 5},{"<end of document>":""}',
        '{"a": 5},{"<end of document>":""}]',
    ]
    cases = {
        ' {"a": 1.5}\n': 1.5,
        '{"a": " 120 "}': 120.0,
        '{"a": 1, "a": 2}': 1.0,
        '{"b": 1, "b": null,\r\n\t"a": -2e1}': -20.0,
        '{"b": "it\'s \\"a\\": 9 \\null\\\\", "\\u0061": 3}': 3.0,
        '{"b": "' + "x\\n'" * 50_000 + '", "a": 4}': 4.0,
    }
    assert_column_results(
        spark,
        lambda document: cells.extract_json_number(document, "a"),
        cases | dict.fromkeys(null_cases),
    )


def test_extract_json_number_matches_python_on_corrupted_documents(spark):
    rng = random.Random(2)
    documents = []
    for _ in range(20_000):
        # Synthetic telemetry with up to two characters inserted, replaced or removed.
        document = list(
            '{"b": [1, {"a": 9}], "a": 12.5, "c": "x\\n", "a": "7", "d": null, "e": "y"}'
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(document) + 1)
            document[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *"{}[]\",:\\' \n0e-/"]
            )
        documents.append("".join(document))

    def parse_with_python(document):
        try:
            members = json.loads(
                document, object_pairs_hook=tuple, parse_float=str, parse_int=str
            )
            first = next(value for name, value in members if name == "a")
            return (
                float(first)
                if first.strip(" ") == first.strip() and math.isfinite(float(first))
                else None
            )
        except (ValueError, StopIteration, AttributeError):
            return None

    assert_column_results(
        spark,
        lambda document: cells.extract_json_number(document, "a"),
        {doc: parse_with_python(doc) for doc in documents},
    )


def test_whitespace_handling_matches_python(spark):
    assert set(text.WHITE_SPACE) == {
        chr(code_point) for code_point in range(0x110000) if chr(code_point).isspace()
    }
    assert_column_results(
        spark, text.strip, {f"{text.WHITE_SPACE}a \u200b{text.WHITE_SPACE}": "a \u200b"}
    )
    assert_column_results(
        spark,
        text.fold_case_and_spacing,
        {f"\t¿QUÉ{text.WHITE_SPACE}es?\xa0": "¿qué es?"},
    )


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.text('aZñÓ_9²予п🙂İß\u0301 \n."{', max_size=20), min_size=20, max_size=40
    )
)
def test_tokenize_matches_python_word_regex(spark, texts):
    assert apply_column_function(spark, text.tokenize, [*texts, None]) == [
        re.findall(r"\w+", value.lower()) for value in [*texts, ""]
    ]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\r\n\x80\xa0\xbb\xbf\xc2\xe0\xed\xef\xf0\xf4\xff")
        ).map(bytes),
        min_size=30,
    )
)
def test_decode_text_replaces_invalid_bytes_like_python(spark, contents):
    expected = [
        re.sub("\r\n?", "\n", content.decode(errors="replace")) for content in contents
    ]
    assert (
        apply_column_function(spark, text.decode_text, contents, "binary") == expected
    )


def test_truncate_counts_code_points_and_adds_suffix_only_when_truncated(spark):
    assert_column_results(
        spark,
        lambda label: text.truncate(label, 40, "…"),
        {"🙂" * 40: "🙂" * 40, "🙂" * 41: "🙂" * 40 + "…"},
    )


def test_is_valid_vector(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [None, None],
        *([0.0, float(x)] for x in ("nan", "inf", "-inf")),
    ]
    is_valid = apply_column_function(
        spark,
        lambda vector: vectors.is_valid_vector(vector, 2),
        [[0.0, -3e38], *invalid_vectors],
        "array<float>",
    )
    assert is_valid == [True] + [False] * len(invalid_vectors)


def test_masking_never_exposes_full_document_number(spark):
    assert_column_results(
        spark, privacy.masked_tail, {"0012345": "****2345", "1234": "****", "1": "****"}
    )


# The secrets are dummy test values.
@pytest.mark.parametrize("secret", ["made-up", "ñ" * 50])
def test_pseudonymize_matches_standard_hmac(spark, secret):
    expected = hmac.new(
        privacy.derive_key(secret), "0012Ñ".encode(), hashlib.sha256
    ).hexdigest()
    assert_column_results(
        spark,
        lambda document: privacy.pseudonymize(spark, document, secret),
        {"0012Ñ": expected},
    )


def test_pseudonymize_does_not_leak_key_in_query_plan(spark, capsys):
    df = spark.range(1).select(
        privacy.pseudonymize(spark, col("id").cast("string"), "made-up")
    )
    df.collect()
    df.explain(extended=True)
    assert not re.search("[0-9A-Fa-f]{14}|made-up", capsys.readouterr().out)
