"""Toxicity classification by compression distance to toxic and non-toxic text.

One zstandard dictionary is trained per class, and every window of every text is compressed with both. Two design
choices keep the difference in compressed size informative even if only one word in fifty is offensive:

- Each word is first encoded as two fixed-width codes, for its stem and the full word. A match then saves the same
  number of bytes regardless of word length, and accidental overlaps between unrelated words save nothing.
- Dictionaries hold the most discriminative codes, because the most frequent ones are the same in both classes.

Texts are assigned to folds, with near-duplicates grouped, and scored with dictionaries trained on the other folds.
This out-of-fold scoring treats labelled texts like unseen ones, so all of them can be used to calibrate thresholds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    desc,
    exp,
    explode,
    get,
    lit,
    log,
    log1p,
    posexplode,
    try_divide,
    when,
)

from deskmart.functions.columns import column
from deskmart.llm import blocks, learning
from deskmart.llm.blocks import Texts, Tokens
from deskmart.sources import scratch

WINDOW_WORDS = 16
_STEM_BYTES = 5
_NUM_FOLDS = 8
# Candidate window thresholds for calibration, in bytes saved by the toxic dictionary.
_GAIN_THRESHOLDS = range(1, 25)
# Minimum between-class frequency ratio and log-likelihood ratio for a code to be discriminative.
_MIN_RATIO = 10
_MIN_EVIDENCE = 8

# The (non-toxic, toxic) dictionary contents for each fold.
Dictionaries = Sequence[tuple[bytes, bytes]]


@dataclass(frozen=True)
class Calibration:
    """Minimum bytes saved to flag a window as toxic, and the weights that map a text's window counts to log-odds."""

    min_gain: int
    weights: tuple[float, ...]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 20_000,
) -> DataFrame:
    """Return each document's id, ``n_windows``, ``n_toxic_windows``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    ``labels`` marks some ids as toxic (1) or non-toxic (0); other values and null ids are ignored, and an id with
    both labels is toxic. Dictionaries are trained on at most ``max_examples`` documents per class, and thresholds on
    all labelled documents. Null texts and texts without words have no toxic windows and all get the same
    score. Without toxic labels, nothing is predicted toxic.
    """
    labels = scratch.stage(learning.binary_labels(labels, id_col, label_col))
    texts_df = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    dictionaries = train_dictionaries(texts_df, labels, max_examples)
    gains_df = scratch.stage(with_window_gains(texts_df, dictionaries).drop("text"))
    return with_scores(
        gains_df, calibrate(gains_df.join(labels, "id"))
    ).withColumnRenamed("id", id_col)


def train_dictionaries(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_codes: int = 16_384
) -> Dictionaries:
    """Train dictionaries from ``(id, text)`` and ``(id, label)``, averaging at most ``max_codes`` codes per fold."""
    non_toxic_df, toxic_df = (
        learning.sample_by_hash(labels.filter(f"label = {label}"), max_examples)
        for label in (0, 1)
    )
    examples_df = learning.join_texts_with_labels(
        texts, non_toxic_df.union(toxic_df), "id", "text", "inner"
    )
    examples_df = blocks.with_text_metrics(
        examples_df, "text", _distinct_codes, "family long, codes array<long>"
    )
    # Keep one text per near-duplicate group and label, or every word in the group would look discriminative.
    examples_df = scratch.stage(
        examples_df.groupBy("family", "label").agg(F.min("codes").alias("codes"))
    )

    def is_training_example(fold: int, label: int) -> Column:
        return (col("family") % _NUM_FOLDS != fold) & (col("label") == label)

    fold_label_pairs = [(fold, label) for fold in range(_NUM_FOLDS) for label in (0, 1)]
    sizes = examples_df.agg(
        *(
            F.sum(when(is_training_example(*cell), F.size("codes")))
            for cell in fold_label_pairs
        )
    ).first()
    totals = np.array([(size or 0) + 1 for size in sizes]).reshape(_NUM_FOLDS, 2)
    counts_df = (
        examples_df.select("family", "label", explode("codes").alias("code"))
        .groupBy("code")
        .agg(
            array(
                *(count_if(is_training_example(*cell)) for cell in fold_label_pairs)
            ).alias("counts")
        )
    )
    discriminative_df = _select_discriminative_codes(
        counts_df, (totals / totals.sum(axis=1, keepdims=True)).ravel().tolist()
    )
    top_codes = (
        discriminative_df.orderBy(desc("evidence"), "code", "cell")
        .limit(_NUM_FOLDS * max_codes)
        .toArrow()
    )
    codes = top_codes["code"].to_numpy()
    cell = top_codes["cell"].to_numpy()
    return [
        (codes[cell == 2 * fold].tobytes(), codes[cell == 2 * fold + 1].tobytes())
        for fold in range(_NUM_FOLDS)
    ]


def with_window_gains(
    docs: DataFrame, dictionaries: Dictionaries, text_col: str = "text"
) -> DataFrame:
    """Add ``family`` (MinHash), ``n_windows`` and ``gaining`` (counts of windows saving at least 1, 2, 3... bytes)."""

    def compute_gains(texts: Texts) -> list:
        words, codes, minhashes = _encode(texts)
        n_windows = -(-words.counts // WINDOW_WORDS)
        windows = _build_window_matrix(codes, words.counts, n_windows)
        folds = np.repeat(minhashes % _NUM_FOLDS, n_windows)
        gains = np.zeros(len(windows), np.int64)
        for fold, (non_toxic_dict, toxic_dict) in enumerate(dictionaries):
            fold_windows = [window.tobytes() for window in windows[folds == fold]]
            gains[folds == fold] = _compressed_sizes(
                fold_windows, non_toxic_dict
            ) - _compressed_sizes(fold_windows, toxic_dict)
        counts_by_threshold = np.stack(
            [
                blocks.sum_segments(
                    gains >= threshold, blocks.lengths_to_offsets(n_windows)
                )
                for threshold in _GAIN_THRESHOLDS
            ],
            axis=1,
        )
        return [minhashes, n_windows, list(counts_by_threshold)]

    return blocks.with_text_metrics(
        docs,
        text_col,
        compute_gains,
        "family long, n_windows long, gaining array<long>",
    )


def calibrate(gains_df: DataFrame) -> Calibration:
    """Fit the window threshold and logistic regression weights that best predict ``label`` from window gains."""
    label_counts_df = (
        gains_df.select("family", "label", "n_windows", "gaining")
        .distinct()
        .select("label", "n_windows", posexplode("gaining").alias("level", "n_toxic"))
        # Grouping by rounded log-scale features keeps the table small regardless of text length.
        .groupBy(
            "level",
            *(
                F.round(feature, 1)
                for feature in _build_features(col("n_toxic"), col("n_windows"))
            ),
        )
        .agg(F.sum("label"), F.sum(1 - col("label")))
    )
    # Add one non-toxic pseudo-observation with no toxic windows, so the fit is defined even without labels.
    pseudo_rows = [(level, 1, 0, 0, 0, 0, 1) for level in range(len(_GAIN_THRESHOLDS))]
    training_data = np.array(
        sorted([*map(tuple, label_counts_df.collect()), *pseudo_rows]), float
    )
    rows_by_threshold = (
        training_data[training_data[:, 0] == level]
        for level in range(len(_GAIN_THRESHOLDS))
    )
    fits = [
        learning.fit_logistic(rows[:, 1:-2], rows[:, -2], rows[:, -1])
        for rows in rows_by_threshold
    ]
    best_index = int(np.argmin([loss for _, loss in fits]))
    return Calibration(
        _GAIN_THRESHOLDS[best_index], tuple(fits[best_index][0].tolist())
    )


def with_scores(gains_df: DataFrame, calibration: Calibration) -> DataFrame:
    """Convert ``with_window_gains`` output to ``n_windows``, ``n_toxic_windows``, ``score`` and ``predicted``."""
    n_toxic = col("gaining")[_GAIN_THRESHOLDS.index(calibration.min_gain)]
    features = _build_features(n_toxic, col("n_windows"))
    score = 1 / (
        1
        + exp(
            -sum(
                weight * feature
                for weight, feature in zip(calibration.weights, features)
            )
        )
    )
    output_columns = {
        "n_toxic_windows": n_toxic,
        "score": score,
        "predicted": (score >= 0.5).cast("int"),
    }
    return gains_df.withColumns(output_columns).drop("family", "gaining")


def _build_features(n_toxic: Column, n_windows: Column) -> list[Column]:
    has_toxic = (n_toxic > 0).cast("double")
    return [lit(1.0), has_toxic, log1p(n_toxic), has_toxic * log1p(n_windows)]


def _select_discriminative_codes(
    counts_df: DataFrame, class_priors: list[float]
) -> DataFrame:
    """Return ``(code, cell, evidence)`` for codes that pass a likelihood-ratio test against the other class."""
    cell_counts_df = counts_df.filter(array_max("counts") > 1).select(
        "*", posexplode("counts").alias("cell", "own")
    )
    class_count = col("own")
    other_count = get("counts", col("cell").bitwiseXOR(1))
    prior = get(lit(class_priors), col("cell"))

    def compute_llr_term(count: Column, expected_fraction: Column) -> Column:
        return when(
            count > 0,
            count
            * log(try_divide(count, (class_count + other_count) * expected_fraction)),
        ).otherwise(0.0)

    return (
        cell_counts_df.filter(
            class_count * (1 - prior) > _MIN_RATIO * other_count * prior
        )
        .select(
            "code",
            "cell",
            (
                compute_llr_term(class_count, prior)
                + compute_llr_term(other_count, 1 - prior)
            ).alias("evidence"),
        )
        .filter(col("evidence") >= _MIN_EVIDENCE)
    )


def _encode(texts: Texts) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Return the words, their stem and full-word codes, and a per-text MinHash that near-duplicates tend to share."""
    words = texts.folded().split(blocks.ALPHANUMERIC_BYTE_TABLE)
    distinct_words, word_indices = words.distinct()
    stem_hashes = ~blocks.hash_strings(pc.binary_slice(distinct_words, 0, _STEM_BYTES))
    codes = np.stack([stem_hashes, blocks.hash_strings(distinct_words)], axis=1)[
        word_indices
    ]
    shingle_hashes = np.where(
        words.remaining() >= 5,
        blocks.hash_ngrams(codes[:, 1], 5) >> 2,
        codes[:, 1] >> 2 | 1 << 62,
    )
    minhashes = np.zeros(len(texts), np.int64)
    minhashes[words.counts > 0] = np.minimum.reduceat(
        shingle_hashes, words.bounds[:-1][words.counts > 0]
    )
    return words, codes, minhashes


def _distinct_codes(texts: Texts) -> list:
    words, codes, minhashes = _encode(texts)
    return [
        minhashes,
        [
            pc.unique(text_codes.ravel()).to_numpy()
            for text_codes in np.split(codes.view(np.int64), words.bounds[1:-1])
        ],
    ]


def _build_window_matrix(
    codes: np.ndarray, n_words: np.ndarray, n_windows: np.ndarray
) -> np.ndarray:
    """Build one row of codes per window. Leading zeros stop zstandard from storing barely compressible windows raw."""
    padded_codes = np.zeros((n_windows.sum() * WINDOW_WORDS, 2), np.uint64)
    padded_codes[
        blocks.concat_ranges(
            blocks.lengths_to_offsets(n_windows)[:-1] * WINDOW_WORDS, n_words
        )
    ] = codes
    return np.pad(padded_codes.reshape(-1, 2 * WINDOW_WORDS), [(0, 0), (4, 0)])


def _compressed_sizes(windows: list[bytes], dict_content: bytes) -> np.ndarray:
    # Pad the dictionary because the match finder skips the bytes at either end.
    padding = b"\xff" * 16
    dictionary = zstandard.ZstdCompressionDict(
        padding + dict_content + padding, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=6, search_log=4, window_log=20
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))
