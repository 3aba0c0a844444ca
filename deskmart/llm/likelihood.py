"""Score texts by their likelihood under a subword unigram language model, marginalized over all segmentations.

A text is modelled as a sequence of words, each ASCII-lowercased and prefixed with one space, followed by an
end-of-sequence (EOS) token. Pieces never cross a word boundary, so a text's lattice is the concatenation of its
word lattices, and its log probability is the sum of theirs. The forward algorithm therefore runs only once per
distinct word in the corpus.

Pieces and their initial weights come from an existing SentencePiece vocabulary. Expectation-maximization (EM) over
all training words then adapts the weights to the corpus; the pieces never change.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10
from sentencepiece import SentencePieceProcessor

from deskmart.functions.columns import column
from deskmart.llm import blocks, token_tables
from deskmart.llm.blocks import Texts, Tokens
from deskmart.llm.lattice import Lattice, PieceTrie
from deskmart.llm.vocabularies import SPACE_MARK
from deskmart.sources import scratch

# Prior strength: the total pseudocount given to the vocabulary's initial weights.
_PRIOR_PIECES = 1000
_BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class UnigramModel:
    """Distinct ``pieces``, including every byte, and their natural log probabilities, with a final entry for EOS."""

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    @classmethod
    def from_sentencepiece(cls, model_proto: bytes) -> "UnigramModel":
        """Load pieces and scores from the contents of a SentencePiece ``.model`` file.

        Unigram models store log probabilities as scores. BPE models store negated ranks, which are converted to
        probabilities using Zipf's law. Fallback bytes and EOS get the weight of the rarest piece.
        """
        processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        scores_are_ranks = (scores == scores.round()).all()
        weights = (
            1 / (10 + np.minimum(-scores, len(ids)))
            if scores_are_ranks
            else np.exp(scores)
        )
        pieces = (
            processor.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in ids
        )
        weight_by_piece = {bytes([byte]): weights.min() for byte in range(256)} | dict(
            zip(pieces, weights)
        )
        weights = np.array([*weight_by_piece.values(), weights.min()])
        return cls(tuple(weight_by_piece), np.log(weights / weights.sum()))


def score_likelihood(
    docs: DataFrame,
    vocabulary: UnigramModel,
    is_training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    em_steps: int = 2,
    common_tokens: int = token_tables.MAX_COMMON_TOKENS,
) -> DataFrame:
    """Return each document's id, its ``score`` under the lattice model, and a word-level baseline score.

    Both scores are log10 probabilities from models trained on all rows where ``is_training`` is true; with
    ``em_steps=0`` the vocabulary's weights are used unchanged. ``base_score`` comes from an add-one smoothed unigram
    model whose tokens are the words plus one EOS. ``n_tokens`` counts a document's tokens, ``n_known`` those seen
    in training, and ``train_tokens`` all tokens in the training set. A null or empty text consists of EOS only.
    If there are no training rows, the baseline is 0.
    """
    words = scratch.stage(
        token_tables.count_tokens(docs, text_col, _words, is_training)
    )
    train_words = words.filter("chosen_frequency > 0").select(
        "token", "chosen_frequency"
    )
    n_eos = docs.filter(is_training).count()
    n_words, n_distinct = train_words.agg(F.sum("chosen_frequency"), count("*")).first()
    train_tokens = (n_words or 0) + n_eos
    n_distinct = n_distinct + (n_eos > 0)

    trie, log_probabilities = PieceTrie(vocabulary.pieces), vocabulary.log_probabilities
    for _ in range(em_steps):
        counts = _compute_expected_counts(
            train_words, trie, log_probabilities
        ) + _PRIOR_PIECES * np.exp(vocabulary.log_probabilities)
        counts[-1] += n_eos
        log_probabilities = np.log(counts / counts.sum())

    def score_words(block: Texts) -> list:
        return [_build_lattice(block, trie, log_probabilities).log_likelihoods()]

    word_scores = blocks.with_text_metrics(
        words, "token", score_words, "log_likelihood double", _BLOCK_BYTES
    ).select(
        "token",
        "frequency",
        lit(1).cast("long").alias("n_words"),
        (col("chosen_frequency") > 0).cast("long").alias("n_known"),
        log10(col("chosen_frequency") + 1).alias("log_count"),
        "log_likelihood",
    )
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    totals = token_tables.sum_over_tokens(
        texts, _words, scratch.stage(word_scores), common_tokens
    )
    n_tokens = col("n_words") + 1
    base_score = (
        col("log_count")
        + math.log10(n_eos + 1)
        - n_tokens * math.log10(train_tokens + n_distinct + 1)
    )
    return totals.select(
        col("id").alias(id_col),
        n_tokens.alias("n_tokens"),
        (col("n_known") + int(n_eos > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        ((col("log_likelihood") + float(log_probabilities[-1])) / math.log(10)).alias(
            "score"
        ),
    )


def _compute_expected_counts(
    word_counts: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step: pre-aggregate expected counts within each task, then collect one total per piece."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(log_probabilities))
        for batch in batches:
            frequencies = batch.column(1).to_numpy()
            for block in blocks.iter_bounded_slices(batch.column(0), _BLOCK_BYTES):
                block_frequencies, frequencies = np.split(frequencies, [len(block)])
                counts += _build_lattice(
                    Texts.of(block), trie, log_probabilities
                ).expected_uses(block_frequencies)
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        word_counts.mapInArrow(aggregate_partition, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(
        totals.column(0).to_numpy(), totals.column(1).to_numpy(), len(log_probabilities)
    )


def _words(texts: Texts) -> Tokens:
    return texts.lower().split()


def _build_lattice(
    words: Texts, trie: PieceTrie, log_probabilities: np.ndarray
) -> Lattice:
    prefixed_words = Texts(
        np.insert(words.data, words.bounds[:-1], ord(" ")).tobytes(),
        blocks.lengths_to_offsets(words.lengths + 1),
    )
    return Lattice(prefixed_words, trie, log_probabilities)
