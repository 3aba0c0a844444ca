"""Quality filtering: length and repetition heuristics, followed by a likelihood ratio against trusted text.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Unigrams and
bigrams are hashed into buckets. One multinomial is fitted to trusted documents and one to the whole corpus, and a
document's score is the mean log ratio of the two over its n-grams. A single threshold replaces resampling, so
identical texts get the same result and reruns are deterministic.

Texts are assigned to folds by content hash and scored with out-of-fold counts. Otherwise a trusted text would leak
into its own score, making the learned threshold too strict for all other texts. Texts are deduplicated before
counting: duplicates share a fold, so a large group would bias the scores of all other folds relative to its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from deskmart.functions.columns import column
from deskmart.llm import blocks, learning
from deskmart.llm.blocks import Texts, Tokens
from deskmart.operators.sizing import prefilter_by_changed_keys
from deskmart.sources import scratch

REPEAT_NGRAM_SIZE = 8
NUM_FOLDS = 4

# Tokens are alphanumeric runs or punctuation runs. Case is preserved because all-caps text is a quality signal.
_TOKEN_CLASS_TABLE = bytes(
    is_word + is_alnum
    for is_word, is_alnum in zip(blocks.WORD_BYTE_TABLE, blocks.ALPHANUMERIC_BYTE_TABLE)
)
_SYMBOL_BYTE_TABLE = bytes(byte in b"#*$%&|<>" for byte in range(256))
_WORD_CHAR_START_TABLE = bytes(
    blocks.WORD_BYTE_TABLE[byte] and not 0x80 <= byte < 0xC0 for byte in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """Log ratios by fold (rows) and bucket (columns), and the minimum mean log ratio required to keep a document."""

    log_ratios: np.ndarray
    threshold: float


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    n_buckets: int = 1 << 14,
    max_trusted: int = 100_000,
    false_reject_cost: float = 3.0,
) -> QualityModel:
    """Fit both multinomials and the threshold on deduplicated texts.

    The raw multinomial uses every text, and the trusted one uses at most ``max_trusted`` texts labelled 1. The
    threshold minimizes misclassification cost over all labelled texts, where rejecting a good text costs
    ``false_reject_cost`` times as much as keeping a bad one. Null ids and labels other than 0 and 1 are ignored,
    and a text with both labels is trusted. Unless both classes are present, the threshold rejects nothing.
    """
    hashed_docs = docs.select(
        column(id_col).alias("id"), blocks.to_utf8_bytes(text_col).alias("text")
    )
    hashed_docs = hashed_docs.withColumn("text_hash", xxhash64("text"))
    labelled = hashed_docs.select("id", "text_hash").join(
        learning.binary_labels(labels, id_col, label_col), "id"
    )
    labelled = scratch.stage(
        labelled.groupBy("text_hash").agg(F.max("label").alias("label"))
    )
    trusted = learning.sample_by_hash(labelled.filter("label = 1"), max_trusted)
    texts = hashed_docs.drop("id")
    flagged_texts = texts.distinct().join(broadcast(trusted), "text_hash", "left")
    log_ratios = _fit_log_ratios(
        flagged_texts.select("text", col("label").isNotNull()), n_buckets
    )

    texts = prefilter_by_changed_keys(texts, labelled, "text_hash")
    scores = blocks.with_text_metrics(
        texts,
        "text",
        lambda block: [_mean_log_ratios(block, log_ratios)],
        "score double",
    )
    scores = (
        scores.groupBy("text_hash")
        .agg(F.min("score").alias("score"))
        .join(labelled, "text_hash")
    )
    # Log ratios lie within a few units of zero, so rounding bounds the size of the histogram.
    histogram = scores.groupBy(F.round("score", 3)).agg(
        F.sum("label"), F.sum(1 - col("label"))
    )
    score_bins, positive_counts, negative_counts = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    if not positive_counts.any():
        return QualityModel(log_ratios, -np.inf)
    return QualityModel(
        log_ratios,
        learning.find_min_cost_threshold(
            score_bins, false_reject_cost * positive_counts, negative_counts
        ),
    )


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality metrics, ``log_ratio``, and the ``base_failed`` and ``kept`` flags to each document.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a
    repeated 8-gram). A text with too few words or too many repeated words is flagged ``base_failed`` and is never
    kept; this includes null and empty texts, whose metrics are all 0. A ratio equal to the threshold passes.
    """

    def compute_metrics(texts: Texts) -> list:
        words = texts.split()
        repeat_counts = _count_repeated_words(words)
        scores = _mean_log_ratios(texts, model.log_ratios)
        base_failed = (words.counts < min_words) | (
            100 * repeat_counts > max_repeat_percent * words.counts
        )
        char_counts = _count_bytes(texts, _WORD_CHAR_START_TABLE)
        symbol_counts = _count_bytes(texts, _SYMBOL_BYTE_TABLE)
        passes_filter = ~base_failed & (scores >= model.threshold)
        return [
            words.counts,
            char_counts,
            symbol_counts,
            _count_repeated_lines(texts),
            repeat_counts,
            base_failed,
            passes_filter,
            scores,
        ]

    metrics_schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, log_ratio double"
    )
    return blocks.with_text_metrics(docs, text_col, compute_metrics, metrics_schema)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns."""
    packed = docs.select(struct("*").alias("row"), column(text_col).alias("text"))
    return assess_quality(packed, model).filter("kept").select("row.*")


def _fit_log_ratios(flagged_texts: DataFrame, n_buckets: int) -> np.ndarray:
    n_cells = NUM_FOLDS * n_buckets

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, trusted_counts = np.zeros((2, n_cells), np.int64)
        for texts, is_trusted in blocks.iter_blocks_by_flag(batches):
            counts = sum(
                np.bincount(cell_indices, minlength=n_cells)
                for cell_indices, _ in _iter_ngram_buckets(texts, n_buckets)
            )
            raw_counts += counts
            trusted_counts += counts * is_trusted
        nonzero_cells = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "cell": nonzero_cells,
                "raw": raw_counts[nonzero_cells],
                "trusted": trusted_counts[nonzero_cells],
            }
        )

    partial_counts = flagged_texts.mapInArrow(
        count_ngrams, "cell long, raw long, trusted long"
    )
    cell_indices, *count_columns = (
        values.to_numpy()
        for values in partial_counts.groupBy("cell")
        .sum("raw", "trusted")
        .toArrow()
        .columns
    )
    counts_by_fold = (
        np.bincount(cell_indices, counts, n_cells).reshape(NUM_FOLDS, n_buckets)
        for counts in count_columns
    )
    raw_counts, trusted_counts = (
        counts.sum(axis=0) - counts for counts in counts_by_fold
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum(axis=1, keepdims=True) + n_buckets)
    # Smoothing towards the raw corpus gives a log ratio of 0 wherever there is too little trusted data.
    trusted_probs = (trusted_counts + n_buckets * raw_probs) / (
        trusted_counts.sum(axis=1, keepdims=True) + n_buckets
    )
    return np.log(trusted_probs / raw_probs)


def _iter_ngram_buckets(
    texts: Texts, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flattened (fold, bucket) indices and per-text n-gram counts, first for unigrams and then for bigrams."""
    tokens = texts.split(_TOKEN_CLASS_TABLE)
    hashes = tokens.hashes()
    remaining = tokens.remaining()
    fold_offsets = (
        blocks.sum_segments(hashes.view(np.int64), tokens.bounds)
        % NUM_FOLDS
        * n_buckets
    )
    for ngram_size in (1, 2):
        ngram_hashes = blocks.hash_ngrams(hashes, ngram_size)[remaining >= ngram_size]
        counts = np.maximum(tokens.counts - ngram_size + 1, 0)
        yield np.repeat(fold_offsets, counts) + (ngram_hashes % n_buckets).view(
            np.int64
        ), counts


def _mean_log_ratios(texts: Texts, log_ratios: np.ndarray) -> np.ndarray:
    totals, ngram_counts = np.zeros((2, len(texts)))
    for cell_indices, counts in _iter_ngram_buckets(texts, log_ratios.shape[1]):
        totals += blocks.sum_segments(
            log_ratios.take(cell_indices), blocks.lengths_to_offsets(counts)
        )
        ngram_counts += counts
    return totals / np.maximum(ngram_counts, 1)


def _count_bytes(texts: Texts, byte_table: bytes) -> np.ndarray:
    return blocks.sum_segments(
        np.frombuffer(texts.raw.translate(byte_table), np.uint8), texts.bounds
    )


def _count_repeated_lines(texts: Texts) -> np.ndarray:
    lines = texts.split(bytes(byte != ord("\n") for byte in range(256)))
    distinct_lines, line_ids = lines.distinct()
    is_duplicate = pc.match_substring_regex(distinct_lines, r"[^ \t-\r]").to_numpy(
        zero_copy_only=False
    )[line_ids]
    _, first_indices = np.unique(
        lines.owners() * len(distinct_lines) + line_ids, return_index=True
    )
    is_duplicate[first_indices] = False
    return blocks.sum_segments(is_duplicate, lines.bounds)


def _count_repeated_words(words: Tokens) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= REPEAT_NGRAM_SIZE)
    ngram_hashes = blocks.combine_hashes(
        blocks.hash_ngrams(words.hashes(), REPEAT_NGRAM_SIZE),
        words.owners().view(np.uint64),
    )[starts]
    ngram_ids = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_covered[repeated_starts + offset] = True
    return blocks.sum_segments(is_covered, words.bounds)
