"""Tests for toxicity scoring, using a synthetic language with made-up insults."""

import random

from deskmart.llm.toxicity import score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)

INSULTS = ["grok", "snarfle", "blix", "wretchor"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_classifies_unlabeled_texts_regardless_of_insult_position(spark):
    texts = [
        (
            generate_toxic_text(seed, 40 + seed)
            if seed % 5 == 0
            else generate_text(seed, 40 + seed)
        )
        for seed in range(400)
    ]
    texts += [
        f"{generate_text(1000, 3000)} {generate_toxic_text(1001, 60).upper()}",
        generate_text(1002, 3000),
        *EDGE_CASE_TEXTS,
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (301, None),
        (302, 7),
        (0, 0),
    ]

    rows = collect_sorted_by_id(
        score_toxicity(
            make_documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
        )
    )

    assert [row.doc_id for row in rows if row.predicted] == list(range(0, 401, 5))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_duplicated_toxic_text_does_not_make_its_benign_words_toxic(spark):
    duplicated_text = generate_toxic_text(7, 200) + " harmless gardening advice"
    texts = [
        generate_toxic_text(seed, 80) if seed % 4 == 0 else generate_text(seed, 80)
        for seed in range(200)
    ] + [duplicated_text] * 200
    labels = [(doc_id, int(doc_id >= 200 or doc_id % 4 == 0)) for doc_id in range(400)]
    texts.append(generate_text(900, 80) + " harmless gardening advice")

    rows = collect_sorted_by_id(
        score_toxicity(
            make_documents(spark, texts),
            spark.createDataFrame(labels, LABELS_SCHEMA),
            max_examples=150,
        )
    )

    assert (rows[399].predicted, rows[400].predicted) == (1, 0)


def test_predicts_non_toxic_without_labels(spark):
    rows = score_toxicity(
        make_documents(spark, EDGE_CASE_TEXTS), spark.createDataFrame([], LABELS_SCHEMA)
    ).collect()
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS)
