"""Tests for winnowing and match extension against a brute-force sliding-window search."""

import random

import numpy as np
import pytest

from deskmart.llm import decontamination
from deskmart.llm.decontamination import drop_contaminated, find_contamination, winnow
from deskmart.operators.skew import many_to_many_join
from tests.llm import brute_force
from tests.llm.corpora import collect_sorted_by_id, make_documents, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def assert_matches_brute_force(spark, texts, items, window=10):
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, texts),
            spark.createDataFrame(items, ITEMS_SCHEMA),
            window=window,
        )
    )
    assert [tuple(row[1:]) for row in rows] == brute_force.contamination(
        texts, items, window
    )
    return rows


@pytest.mark.parametrize("window", [1, 3, 10])
def test_two_word_vocabulary_matches_brute_force_despite_hash_ties(spark, window):
    rng = random.Random(window)
    texts, items = (
        [" ".join(rng.choices("aab", k=size)) for size in sizes]
        for sizes in (range(90), range(6, 24))
    )
    assert_matches_brute_force(spark, texts, list(enumerate(items)), window)


def test_distinguishes_short_items_from_longer_items_containing_them(spark):
    words = generate_text(3, 12).split()
    ngrams = [
        " ".join(words[i : i + size]) for size in range(1, 13) for i in range(13 - size)
    ]
    assert_matches_brute_force(
        spark,
        [*ngrams, *(f"x y z {ngram} x y z" for ngram in ngrams)],
        list(enumerate(ngrams)),
    )


def test_boilerplate_and_repeated_tokens_do_not_cause_join_explosion(
    spark, monkeypatch
):
    join_row_counts = []

    def spy_join(*args):
        joined_df = many_to_many_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(decontamination, "many_to_many_join", spy_join)
    nine_words = "which of the following statements is the most likely"
    items = [*((i, f"q{i} {nine_words} a{i}") for i in range(100)), (100, "0 " * 300)]
    texts = [
        *(f"d{i} {nine_words} e{i}" for i in range(100)),
        f"{nine_words} a7",
        "0 " * 400,
    ]

    rows = assert_matches_brute_force(spark, texts, items)

    assert [row.item_ids for row in rows] == [[]] * 100 + [[7], [100]]
    assert join_row_counts == [2]


def test_winnowing_selects_sparse_positions_covering_every_window():
    hashes = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    positions, _ = winnow(hashes, np.arange(5000, 0, -1), window=10)
    assert len(positions) < 0.45 * 5000 and np.diff(positions).max() <= 4


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    leaked_text = generate_text(1, 20)
    clean_text = generate_text(2, 20)
    docs = make_documents(
        spark,
        [leaked_text, clean_text, leaked_text, clean_text, None],
        ids=[None, None, 1, 1, 2],
    )
    clean_df = drop_contaminated(
        docs, spark.createDataFrame([(1, leaked_text)], ITEMS_SCHEMA)
    )
    assert [(row.doc_id, row.text) for row in collect_sorted_by_id(clean_df)] == [
        (None, clean_text),
        (1, clean_text),
        (2, None),
    ]
    assert drop_contaminated(docs, spark.createDataFrame([], ITEMS_SCHEMA)).count() == 5
