"""Tests for content-defined chunking and removal of injected duplicate passages."""

import random
import re

import numpy as np
import pytest

from deskmart.llm.substring_dedup import (
    gear_hashes,
    remove_repeated_passages,
    with_chunks,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)


def test_vectorized_hash_matches_rolling_hash():
    data = np.frombuffer(generate_text(1, 50).encode(), np.uint8)
    rolling_hash, expected = 0, []
    for i in range(len(data)):
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(data[i : i + 1])[0])
        ) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_text_on_character_boundaries_regardless_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(60))]
    single_partition_rows = collect_sorted_by_id(
        with_chunks(make_documents(spark, texts).coalesce(1))
    )
    assert single_partition_rows == collect_sorted_by_id(
        with_chunks(make_documents(spark, texts).repartition(7))
    )
    for row in single_partition_rows:
        data = (row.text or "").encode()
        assert "".join(
            data[chunk.byte_start : chunk.byte_end].decode() for chunk in row.chunks
        ) == (row.text or "")


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(5, 2000)
    rows = collect_sorted_by_id(
        with_chunks(
            make_documents(spark, [text, f"x{text[:5000]} inserted {text[5000:]}"])
        )
    )
    original_digests, edited_digests = (
        {chunk.digest_high for chunk in row.chunks} for row in rows
    )
    assert len(original_digests) > 200 and len(original_digests - edited_digests) <= 5


def test_keeps_first_occurrence_of_each_passage_and_preserves_other_text(spark):
    passages = [generate_text(1000 + i, 51) for i in range(100)]
    texts = [
        f"{generate_text(seed, seed % 70)} {passages[seed % 100]} {generate_text(-seed - 5000, 40)}"
        for seed in range(300)
    ]
    texts += [
        generate_text(seed, 400) + " and a common closing phrase"
        for seed in range(2000, 2100)
    ]

    rows = collect_sorted_by_id(remove_repeated_passages(make_documents(spark, texts)))

    assert [row.doc_id for row in rows if row.removed_bytes] == list(range(100, 300))
    assert [row.doc_id for row in rows if row.shared_bytes] == list(range(300))
    for row, text in zip(rows, texts):
        start, end = row.removed_spans[0] if row.removed_spans else (0, 0)
        assert row.text == text[:start] + text[end:]
        assert text[start:end].strip() in passages[row.doc_id % 100]


def generate_numeric_text(seed: int, n_words: int, digits: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.randrange(10**digits):0{digits}}" for _ in range(n_words))


@pytest.mark.parametrize(
    ("n_words", "digits"), [(51, 1), (60, 1), (40, 2), (51, 2), (51, 3)]
)
def test_detects_all_duplicate_passages_of_short_words(spark, n_words, digits):
    passages = [generate_numeric_text(seed, n_words, digits) for seed in range(100)]
    texts = [
        f"{generate_text(seed, seed % 70)} a{seed}a {passages[seed % 100]} z{seed}z"
        for seed in range(200)
    ] + passages

    rows = collect_sorted_by_id(remove_repeated_passages(make_documents(spark, texts)))

    assert [row.doc_id for row in rows if row.removed_bytes] == list(range(100, 300))
    assert all(row.shared_bytes >= 96 for row in rows)
    for row, text in zip(rows[100:], texts[100:]):
        [(start, end)] = row.removed_spans
        assert row.text == text[:start] + text[end:]
        assert row.removed_bytes == end - start >= 96
        assert text[start:end].strip() in passages[row.doc_id % 100]


def test_removes_short_word_duplicates_within_document_unless_below_min_size(spark):
    passage = generate_numeric_text(1, 51, 1)
    short_passage = generate_numeric_text(2, 48, 1)
    unique_text = generate_numeric_text(3, 5000, 1)
    texts = [
        f"ñ {passage} é {passage} ü {passage}",
        f"a {short_passage} b {short_passage}",
        unique_text,
    ]

    rows = collect_sorted_by_id(remove_repeated_passages(make_documents(spark, texts)))

    assert [row.text for row in rows] == [f"ñ {passage} é  ü ", *texts[1:]]
    assert [row.shared_bytes for row in rows] == [3 * len(passage), 0, 0]


def test_detects_all_duplicates_found_by_brute_force_window_search(spark):
    rng = random.Random(4)
    parts = [
        generate_numeric_text(seed, rng.randrange(20, 120), 1 + seed % 4)
        for seed in range(60)
    ]
    parts += [generate_text(seed, 40) for seed in range(60)]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(150)]
    seen = set()
    for row, text in zip(
        collect_sorted_by_id(remove_repeated_passages(make_documents(spark, texts))),
        texts,
    ):
        for match in re.finditer(
            r"(?<!\S)(?=((?:\S+ ){39}\S+))(?=(.{95,}?\S)(?!\S))", text
        ):
            window, offset = max(match.groups(), key=len), match.start()
            overlaps = [
                min(end, offset + len(window)) - max(start, offset)
                for start, end in row.removed_spans
            ]
            assert window not in seen or max(overlaps, default=0) >= 96
            seen.add(window)


@pytest.mark.parametrize("phrase", ["spam ", "buy now ", "ñu é\n"])
def test_detects_passage_made_of_one_repeated_phrase(spark, phrase):
    texts = [
        f"{generate_text(seed, 40)} {phrase * 51}{generate_text(seed + 100, 40)}"
        for seed in range(5)
    ]
    for row, text in zip(
        collect_sorted_by_id(remove_repeated_passages(make_documents(spark, texts))),
        texts,
    ):
        [(start, end)] = row.removed_spans
        assert text.encode()[start:end].decode() in phrase * 51
        assert end - start > len(phrase.encode()) * 30


def test_removal_matches_sequential_reference_implementation(spark):
    rng = random.Random(3)
    texts = [
        " ".join(generate_text(rng.randrange(30), 35) for _ in range(rng.randrange(6)))
        for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(9, 300) * 600]
    docs = make_documents(spark, texts)
    seen, expected = set(), []
    for row in collect_sorted_by_id(with_chunks(docs)):
        data, output, duplicate_run = (row.text or "").encode(), b"", b""
        for chunk in (data[start:end] for start, end, *_ in row.chunks):
            output, duplicate_run = (
                (output, duplicate_run + chunk)
                if chunk in seen
                else (output + duplicate_run * (len(duplicate_run) < 96) + chunk, b"")
            )
            seen.add(chunk)
        expected.append(
            row.text and (output + duplicate_run * (len(duplicate_run) < 96)).decode()
        )

    assert [
        row.text for row in collect_sorted_by_id(remove_repeated_passages(docs))
    ] == expected


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            make_documents(spark, [text_b, text_a, text_a, text_b], ids=[None, 1, 1, 2])
        )
    )
    assert [row.text for row in rows] == [text_b, text_a, text_a, ""]
