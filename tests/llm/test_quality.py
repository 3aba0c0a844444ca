"""Tests for the quality rules against brute-force counts, and for the likelihood ratio on corrupted synthetic text."""

import numpy as np

from deskmart.llm.learning import find_min_cost_threshold
from deskmart.llm.quality import (
    NUM_FOLDS,
    QualityModel,
    assess_quality,
    drop_low_quality,
    fit_quality,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def test_counts_match_brute_force(spark):
    phrase = generate_text(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 19),
        generate_text(2, 20),
        generate_text(2, 20),
        "<a|b> #*$%& " * 3,
        "x " * 9,
        generate_text(3, 200_000),
    ]
    texts += [f"{phrase} {generate_text(4, size)} {phrase}" for size in (69, 70)]

    rows = collect_sorted_by_id(
        assess_quality(
            make_documents(spark, texts),
            QualityModel(np.zeros((NUM_FOLDS, 8)), threshold=0.0),
        )
    )

    assert [tuple(row[name] for name in COUNTS) for row in rows] == [
        brute_force.quality_counts(text) for text in texts
    ]
    assert [row.kept for row in rows] == [not row.base_failed for row in rows]
    assert [row.kept for row in rows[-2:]] == [False, True]


def test_labelled_duplicates_do_not_bias_threshold_or_trusted_sample(spark):
    # The low-quality texts are synthetic. Text 0 is one of them, but is mislabelled as good.
    texts = [
        generate_text(seed, 200).replace(" ", " " if seed % 5 else "### ")
        for seed in range(200)
    ]
    labels = [
        (doc_id, int(doc_id % 5 > 0 or not 0 < doc_id < 200)) for doc_id in range(300)
    ]
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)

    baseline_model, duplicates_model = (
        fit_quality(
            make_documents(spark, texts + texts[:1] * n), labels, max_trusted=100
        )
        for n in (0, 100)
    )

    assert duplicates_model.threshold == baseline_model.threshold > -np.inf
    assert np.array_equal(duplicates_model.log_ratios, baseline_model.log_ratios)


def test_high_variance_in_good_scores_does_not_lower_threshold(spark):
    # Synthetic data: good texts have up to 40 of their 200 words corrupted, and low-quality texts have 100.
    texts = [
        generate_text(seed, 200).replace(" ", "### ", seed % 41 if seed % 5 else 100)
        for seed in range(300)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    docs = make_documents(spark, texts)

    rows = collect_sorted_by_id(assess_quality(docs, fit_quality(docs, labels)))

    def compute_cost(predictions):
        return sum(
            3 * (not is_kept) if row.doc_id % 5 else is_kept
            for row, is_kept in zip(rows, predictions)
        )

    scores = np.round([row.log_ratio for row in rows], 3)
    assert compute_cost(row.kept for row in rows) == min(
        compute_cost(scores >= threshold) for threshold in scores
    )


def test_ratio_filter_is_disabled_unless_both_classes_are_present(spark):
    docs = make_documents(spark, [generate_text(1, 50), generate_text(2, 50)])
    for labels in ([], [(0, 1)], [(0, 0)]):
        assert (
            fit_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA)).threshold
            == -np.inf
        )


def test_threshold_is_midpoint_between_classes():
    scores, good_counts, bad_counts = np.array(
        [[-3, 0, 5], [-1, 0, 2], [1, 4, 1], [2, 9, 0]], float
    ).T
    assert find_min_cost_threshold(scores, good_counts, bad_counts) == 0
    assert find_min_cost_threshold(scores, 0 * good_counts, bad_counts + 1) == np.inf
