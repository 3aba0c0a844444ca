"""Compression-based language identification: assign each text the language whose dictionary compresses it best.

Based on Benedetto et al., "Language Trees and Zipping" (2002), with one zstandard raw-content dictionary per
language. Texts are compressed in chunks and the sizes are summed. Compressed as a single chunk, a long text would
soon act as its own dictionary, and only its beginning would affect the result.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    greatest,
    length,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from deskmart.functions.columns import column
from deskmart.llm import blocks
from deskmart.llm.blocks import Texts
from deskmart.operators.sizing import get_shuffle_partitions

UNDETERMINED = "und"

_LETTER_BYTE_TABLE = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))
_PIECE_BYTES = 512
_COMPRESSION_LEVEL = 5
# Without this padding, zstandard would store short chunks uncompressed, giving the same size for every language.
_LEAD, _TAIL = bytes(32) + b" ", bytes(8)


def train_dictionaries(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_examples: int = 256,
    max_total_examples: int = 65_536,
    excerpt_chars: int = 512,
) -> dict[str, bytes]:
    """Build a dictionary per language from ``excerpt_chars``-long excerpts of up to ``max_examples`` distinct texts.

    ``max_total_examples`` bounds the model size and is split evenly across languages when reached. Rows with a null
    or ``und`` language, and texts with no letters, are ignored.
    """
    text = column(text_col).cast("string")
    start = (
        pmod(xxhash64(text), greatest(length(text) - excerpt_chars, lit(1))).cast("int")
        + 1
    )
    excerpts = docs.filter(text.rlike(r"\p{L}")).select(
        column(lang_col).cast("string").alias("lang"),
        xxhash64(text).alias("draw"),
        text.substr(start, lit(excerpt_chars)).cast("binary").alias("excerpt"),
    )
    # Salt and sample in two stages, so that no task receives the most common language's rows from every partition.
    salted = excerpts.filter(col("lang") != UNDETERMINED).withColumn(
        "heat", spark_partition_id() % get_shuffle_partitions(docs)
    )
    candidates = (
        _sample_per_group(salted, max_examples, "lang", "heat")
        .drop("heat", "place")
        .distinct()
    )
    sampled = (
        _sample_per_group(candidates, max_examples, "lang")
        .orderBy("place", "lang")
        .limit(max_total_examples)
    )
    samples_by_lang: dict[str, list[bytes]] = {}
    for row in sampled.collect():
        samples_by_lang.setdefault(row.lang, []).append(bytes(row.excerpt))
    return {
        lang: _normalize_texts(Texts.of(pa.array(samples_by_lang[lang]))).raw
        for lang in sorted(samples_by_lang)
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    text_col: str = "text",
    min_margin: float = 0.02,
) -> DataFrame:
    """Add ``best_lang``, its ``margin`` and ``score``, and the predicted ``language``.

    The margin is the fraction of bytes the best dictionary saves over the second best, or over an empty dictionary
    if there is only one. ``language`` is the best language, or ``und`` if the margin is below ``min_margin``. The
    score ranges from 0 to 1 and increases with the bytes saved. Ties are broken alphabetically and have margin 0.
    If the text has no letters or there are no dictionaries, both languages are ``und`` and both metrics are 0.
    """
    langs = sorted(dictionaries)
    dict_contents = [dictionaries[lang] for lang in langs]
    dict_contents += [b""] * (2 - len(dict_contents))

    def classify_block(texts: Texts) -> list:
        has_letter = regex.compile(r"\p{L}").search
        is_classifiable = np.array(
            [
                bool(langs and has_letter(text.decode(errors="replace")))
                for text in texts
            ]
        )
        sizes = _compressed_sizes(_normalize_texts(texts), dict_contents)
        best_idx = sizes[:, : max(len(langs), 1)].argmin(axis=1)
        second_best_size = np.partition(sizes, 1, axis=1)[:, 1]
        bytes_saved = (
            second_best_size - sizes[np.arange(len(texts)), best_idx]
        ) * is_classifiable
        margin = bytes_saved / np.maximum(second_best_size, 1)
        best_lang = np.where(
            is_classifiable, np.array([*langs, UNDETERMINED])[best_idx], UNDETERMINED
        )
        # Random variation scales with the square root of the compressed size.
        score = np.tanh(bytes_saved / np.sqrt(np.maximum(second_best_size, 1)))
        return [
            best_lang,
            margin,
            score,
            np.where(margin >= min_margin, best_lang, UNDETERMINED),
        ]

    schema = "best_lang string, margin double, score double, language string"
    return blocks.with_text_metrics(docs, text_col, classify_block, schema)


def _sample_per_group(excerpts: DataFrame, limit: int, *group_cols: str) -> DataFrame:
    """Keep the rows with the ``limit`` smallest hashes per group. Spark also applies the limit before the shuffle."""
    rank = dense_rank().over(Window.partitionBy(*group_cols).orderBy("draw"))
    return excerpts.withColumn("place", rank).filter(col("place") <= limit)


def _normalize_texts(texts: Texts) -> Texts:
    """Normalize texts to single-spaced lowercase words, since case, digits and symbols say little about language."""
    words = texts.folded().split(_LETTER_BYTE_TABLE)
    spaced = words.spaced()
    return Texts(spaced.raw, spaced.bounds[words.bounds])


def _compressed_sizes(texts: Texts, dict_contents: list[bytes]) -> np.ndarray:
    """Return a matrix of compressed sizes with one row per text and one column per dictionary."""
    chunks = [
        _LEAD + text[start : start + _PIECE_BYTES] + _TAIL
        for text in texts
        for start in range(0, len(text), _PIECE_BYTES)
    ]
    offsets = blocks.lengths_to_offsets(-(-texts.lengths // _PIECE_BYTES))
    sizes = []
    for content in dict_contents:
        dictionary = zstandard.ZstdCompressionDict(
            content + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=dictionary
        ).compress
        sizes.append(
            blocks.sum_segments(
                np.fromiter(map(len, map(compress, chunks)), np.int64, len(chunks)),
                offsets,
            )
        )
    return np.stack(sizes, axis=1)
