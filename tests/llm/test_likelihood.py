"""Tests for lattice marginals against exhaustive segmentation, and for the count-based baseline."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from deskmart.llm.blocks import Texts
from deskmart.llm.lattice import Lattice, PieceTrie
from deskmart.llm.likelihood import UnigramModel, score_likelihood
from deskmart.llm.vocabularies import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import collect_sorted_by_id, make_documents


@pytest.fixture(scope="module")
def vocabulary() -> UnigramModel:
    return UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model").read_bytes()
    )


def weighted_paths(
    text: bytes, vocabulary: UnigramModel
) -> list[tuple[list[bytes], float]]:
    piece_probs = dict(zip(vocabulary.pieces, np.exp(vocabulary.log_probabilities)))
    return [
        (path, math.prod(map(piece_probs.get, path)))
        for path in brute_force.segmentations(text, piece_probs)
    ]


def test_forward_backward_matches_exhaustive_segmentation(vocabulary):
    words = [
        word.encode()
        for word in (
            " the",
            " lattices",
            "a",
            " école",
            " 😀",
            " aaaaaaa",
            " it日本/to9be",
        )
    ]
    marginals, expected_counts = [], Counter()
    for frequency, word in enumerate(words, 1):
        paths = weighted_paths(word, vocabulary)
        marginals.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            expected_counts.update(
                {
                    piece: count * frequency * prob / marginals[-1]
                    for piece, count in Counter(path).items()
                }
            )

    lattice = Lattice(
        Texts.of(pa.array(words)),
        PieceTrie(vocabulary.pieces),
        vocabulary.log_probabilities,
    )

    assert np.exp(vocabulary.log_probabilities).sum() == pytest.approx(1)
    np.testing.assert_allclose(lattice.log_likelihoods(), np.log(marginals))
    expected = [expected_counts[piece] for piece in vocabulary.pieces]
    np.testing.assert_allclose(
        lattice.expected_uses(np.arange(len(words)) + 1)[:-1], expected
    )


def test_step_count_for_long_word_is_bounded_by_longest_segment(
    vocabulary, monkeypatch
):
    n_steps = []
    monkeypatch.setattr(
        "deskmart.llm.lattice.pairwise",
        lambda bounds: n_steps.append(len(bounds)) or pairwise(bounds),
    )
    phrase = "lattice日本語。".encode()
    words = Texts.of(pa.array([phrase * 20_000, b"", phrase]))

    log_likelihoods = Lattice(
        words, PieceTrie(vocabulary.pieces), vocabulary.log_probabilities
    ).log_likelihoods()

    phrase_log_likelihood = math.log(
        sum(prob for _, prob in weighted_paths(phrase, vocabulary))
    )
    np.testing.assert_allclose(
        log_likelihoods, [20_000 * phrase_log_likelihood, 0, phrase_log_likelihood]
    )
    assert max(n_steps) < len(phrase)


def test_score_is_log_marginal_likelihood_of_full_text(spark, vocabulary):
    scored_df = score_likelihood(
        make_documents(spark, ["To\n be  it", None]), vocabulary, lit(False), em_steps=0
    )
    eos_prob = math.exp(vocabulary.log_probabilities[-1])
    marginal = sum(prob for _, prob in weighted_paths(b" to be it", vocabulary))
    assert [row.score for row in collect_sorted_by_id(scored_df)] == pytest.approx(
        [math.log10(marginal * eos_prob), math.log10(eos_prob)]
    )
    assert {
        (row.n_known, row.train_tokens, row.base_score) for row in scored_df.collect()
    } == {(0, 0, 0)}
