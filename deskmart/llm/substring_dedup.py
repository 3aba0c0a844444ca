"""Substring deduplication using content-defined chunking.

A rolling gear hash (Xia et al., "FastCDC", 2016) is computed over each text, which is split at the local maxima
within a radius (Bjørner et al., "Content-dependent chunking for differential compression", 2010). A chunk boundary
depends only on the surrounding bytes, so a passage produces the same chunks regardless of its offset or any earlier
insertions. Only the first occurrence of each chunk digest in the corpus is needed.

Duplicates are inferred without a lookup. A single aggregation finds the first occurrence of each digest, and the gaps
between a document's first-occurrence chunks are duplicates. This avoids skew even when millions of documents share
a passage.

A passage of short words, such as a table of numbers, may contain too few complete chunks to be detected this way.
That depends only on the passage's own bytes, so every occurrence of such a word window is hashed whole as a fallback
and included in the same aggregation. Chunks and fallback windows are collectively called segments.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from deskmart.functions.columns import column
from deskmart.llm import blocks, spans
from deskmart.llm.blocks import Texts

# Each byte shifts the hash by one bit, so a 16-bit hash depends on the last 16 bytes.
_CONTEXT_BYTES = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
# The shuffle dominates the cost of this job, so each segment's span is packed into a single long (``place``).
# Bit layout, from high to low: window flag, start offset, length, uniqueness flag.
_WINDOW_BIT = -(1 << 63)
_OFFSET_MASK = (1 << 31) - 1


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    radius: int = 20,
    min_bytes: int = 96,
    min_words: int = 40,
) -> DataFrame:
    """Remove duplicate passages from ``docs``, keeping the first occurrence by id and then by position.

    Detects every duplicate passage of at least ``min_words`` words and ``min_bytes`` bytes, and many with fewer words.
    Chunks are about ``2 * radius`` bytes long. A run of duplicate chunks is removed only if it reaches ``min_bytes``,
    so common phrases are kept. The edges of a passage may also remain, because they share chunks with other text.
    Consecutive repetitions of a phrase are treated like any other passage.

    Adds ``removed_spans`` (byte offsets into the original text), ``removed_bytes``, and ``shared_bytes``, which
    also counts first occurrences. Null and empty texts are unchanged. Rows with the same id and text are treated as
    one document and get the same result. Null ids sort first, and a hash of the text breaks ties between equal ids.
    """
    key_col, first_spans_col, windows_col = (
        blocks.temp_column_name() for _ in range(3)
    )
    keyed_df = docs.withColumn(key_col, blocks.document_key(id_col, text_col))
    texts_df = keyed_df.select(col(f"{key_col}.*"), column(text_col).alias("text"))

    def hash_segments(block: Texts) -> list:
        chunk_starts = _find_chunk_starts(block, radius)
        chunks = _pieces(
            block, chunk_starts, _ends(block, chunk_starts), is_window=False
        )
        return [
            chunks,
            _pieces(
                block,
                *_find_fallback_windows(
                    block, chunk_starts, radius, min_bytes, min_words
                ),
                is_window=True,
            ),
        ]

    def pack_window_spans(block: Texts) -> list:
        starts, ends = _find_fallback_windows(
            block, _find_chunk_starts(block, radius), radius, min_bytes, min_words
        )
        return [_pack_spans(block, starts, ends, is_window=True)]

    segments_type = "array<struct<place: long, digest_high: long, digest_low: long>>"
    first_occurrences_df = (
        blocks.with_text_metrics(
            texts_df,
            "text",
            hash_segments,
            f"chunks {segments_type}, windows {segments_type}",
        )
        .select("id", "text_hash", inline(concat("chunks", "windows")))
        .groupBy("digest_high", "digest_low")
        .agg(
            F.min(struct("id", "text_hash", "place")).alias("first"),
            count("*").alias("copies"),
        )
        .groupBy(col("first").dropFields("place").alias(key_col))
        .agg(
            sort_array(collect_list(expr("first.place + int(copies = 1)"))).alias(
                first_spans_col
            )
        )
    )
    first_spans = coalesce(first_spans_col, array())
    text_bytes = blocks.to_utf8_bytes(text_col)

    def find_duplicate_spans(retained_spans: Column) -> Column:
        chunks = transform(
            F.filter(retained_spans, lambda place: place >= 0), _unpack_span
        )
        runs = F.filter(
            spans.gaps_between(chunks, F.length(text_bytes)),
            lambda gap: _span_length(gap) >= min_bytes,
        )
        retained_windows = transform(
            F.filter(retained_spans, lambda place: place < 0),
            lambda place: place.bitwiseAND(~1),
        )
        duplicate_windows = transform(
            array_except(windows_col, retained_windows), _unpack_span
        )
        return spans.union(
            _add_uncovered_windows(runs, duplicate_windows, min_bytes),
            F.length(text_bytes),
        )

    def build_result(removed_spans: Column) -> Column:
        deduplicated_text = spans.replace_spans(
            text_bytes, removed_spans, array().cast("array<string>")
        )
        return struct(
            when(column(text_col).isNotNull(), deduplicated_text).alias(text_col),
            removed_spans.alias("removed_spans"),
            _total_span_length(removed_spans).alias("removed_bytes"),
            _total_span_length(
                find_duplicate_spans(
                    F.filter(first_spans, lambda place: place % 2 != 0)
                )
            ).alias("shared_bytes"),
        )

    joined_df = blocks.with_text_metrics(
        keyed_df, text_col, pack_window_spans, f"{windows_col} array<long>"
    )
    joined_df = joined_df.join(first_occurrences_df, key_col, "left")
    return blocks.with_struct_fields(
        joined_df, spans.let(find_duplicate_spans(first_spans), build_result)
    ).drop(key_col, first_spans_col, windows_col)


def with_chunks(docs: DataFrame, text_col: str = "text", radius: int = 20) -> DataFrame:
    """Add a ``chunks`` column with the byte offsets and 128-bit digest of each chunk of the text."""

    def compute_chunks(texts: Texts) -> list:
        starts = _find_chunk_starts(texts, radius)
        chunks = texts.cut(starts).to_numpy(zero_copy_only=False)
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, chunks)), np.int64)
        bounds = np.searchsorted(starts, texts.bounds)
        text_offsets = np.repeat(texts.bounds[:-1], np.diff(bounds))
        fields = [
            starts - text_offsets,
            _ends(texts, starts) - text_offsets,
            digests[::2],
            digests[1::2],
        ]
        names = ["byte_start", "byte_end", "digest_high", "digest_low"]
        return [blocks.to_list_array(pa.StructArray.from_arrays(fields, names), bounds)]

    schema = "chunks array<struct<byte_start: int, byte_end: int, digest_high: long, digest_low: long>>"
    return blocks.with_text_metrics(docs, text_col, compute_chunks, schema)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, doubling the window width on each pass."""
    hashes = _GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def _find_chunk_starts(texts: Texts, radius: int) -> np.ndarray:
    # Pad each text with spaces so its chunk boundaries do not depend on adjacent texts in the block.
    pad_width = max(radius, _CONTEXT_BYTES)
    padded = texts.map(lambda text: b" " * pad_width + text)
    in_word = np.frombuffer(padded.raw.translate(blocks.WORD_BYTE_TABLE), bool)
    # Rank word starts highest, then character starts, then UTF-8 continuation bytes.
    priority = (in_word & ~np.roll(in_word, 1)).astype(np.uint32) + (
        padded.data & 0xC0 != 0x80
    )
    scores = priority << 16 | gear_hashes(padded.data)
    scores[blocks.concat_ranges(padded.bounds[:-1], np.full(len(texts), pad_width))] = 0

    window_max = _sliding_max(np.pad(scores, radius), radius)
    left_max = window_max[: len(scores)]
    right_max = window_max[radius + 1 :]
    # Ties go to the first position, but all tied word starts are kept, or a short repeated phrase would never be split.
    peaks = np.flatnonzero((scores + (scores >> 17) > left_max) & (scores >= right_max))
    is_boundary = np.zeros(len(texts.raw), bool)
    is_boundary[peaks - pad_width * np.searchsorted(padded.bounds, peaks, "right")] = (
        True
    )
    return texts.starts(is_boundary)


def _sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.maximum(values[:-step], values[step:])
        current_width += step
    return values


def _ends(texts: Texts, starts: np.ndarray) -> np.ndarray:
    return np.append(starts, len(texts.raw))[1:]


def _find_fallback_windows(
    texts: Texts, chunk_starts: np.ndarray, radius: int, min_bytes: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the minimum-length window at each word where chunking could miss a duplicate."""
    in_word = np.frombuffer(texts.raw.translate(blocks.WORD_BYTE_TABLE), bool)
    word_boundaries = texts.starts(in_word != np.roll(in_word, 1))
    starts = word_boundaries[in_word[word_boundaries]]
    ends = _ends(texts, word_boundaries)[in_word[word_boundaries]]
    bounds = np.searchsorted(starts, texts.bounds)
    last_word_indices = np.maximum(
        np.arange(len(starts)) + min_words - 1,
        np.searchsorted(ends, starts + min_bytes),
    )
    in_bounds = last_word_indices < np.repeat(bounds[1:], np.diff(bounds))
    starts = starts[in_bounds]
    ends = ends[last_word_indices[in_bounds]]
    # Only boundaries determined entirely by bytes inside a passage are guaranteed to appear in every occurrence.
    first_boundaries = chunk_starts.take(
        np.searchsorted(chunk_starts, starts + radius + _CONTEXT_BYTES - 1), mode="clip"
    )
    last_boundaries = chunk_starts.take(
        np.searchsorted(chunk_starts, ends - radius) - 1, mode="clip"
    )
    needs_fallback = last_boundaries - first_boundaries < min_bytes
    return starts[needs_fallback], ends[needs_fallback]


def _pack_spans(
    texts: Texts, starts: np.ndarray, ends: np.ndarray, is_window: bool
) -> pa.ListArray:
    bounds = np.searchsorted(starts, texts.bounds)
    text_offsets = np.repeat(texts.bounds[:-1], np.diff(bounds))
    return blocks.to_list_array(
        is_window * _WINDOW_BIT | (starts - text_offsets) << 32 | (ends - starts) << 1,
        bounds,
    )


def _pieces(
    texts: Texts, starts: np.ndarray, ends: np.ndarray, is_window: bool
) -> pa.ListArray:
    # Use different hash seeds so a window is not treated as a duplicate of a chunk with identical bytes.
    contents = map(texts.raw.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, contents, repeat(int(is_window)))),
        np.int64,
    )
    packed_spans = _pack_spans(texts, starts, ends, is_window)
    fields = [packed_spans.values, digests[::2], digests[1::2]]
    names = ["place", "digest_high", "digest_low"]
    return pa.ListArray.from_arrays(
        packed_spans.offsets, pa.StructArray.from_arrays(fields, names)
    )


def _add_uncovered_windows(runs: Column, windows: Column, min_bytes: int) -> Column:
    """Return the runs plus the windows that no run overlaps by at least ``min_bytes``, using one sweep-line pass."""

    def to_event(span: Column, is_run: bool) -> Column:
        # Sort each window after the runs that start early enough to overlap it by min_bytes.
        position = span["byte_start"] if is_run else span["byte_end"] - min_bytes + 1
        return struct(
            position.alias("at"), lit(is_run).alias("is_run"), span.alias("span")
        )

    def null_if_covered(event: Column, max_run_end: Column) -> Column:
        return when(
            event["is_run"] | (max_run_end < event["span"]["byte_start"] + min_bytes),
            event["span"],
        )

    def sweep(events: Column) -> Column:
        run_ends = transform(
            events,
            lambda event: when(event["is_run"], event["span"]["byte_end"]).otherwise(0),
        )
        return array_compact(
            zip_with(events, spans.prefix_scan(run_ends, greatest), null_if_covered)
        )

    runs = transform(runs, lambda run: to_event(run, True))
    windows = transform(windows, lambda span: to_event(span, False))
    return spans.let(sort_array(concat(runs, windows)), sweep)


def _unpack_span(place: Column) -> Column:
    start, length = (
        shiftright(place, bits).bitwiseAND(_OFFSET_MASK).cast("int") for bits in (32, 1)
    )
    return struct(start.alias("byte_start"), (start + length).alias("byte_end"))


def _span_length(span: Column) -> Column:
    return span["byte_end"] - span["byte_start"]


def _total_span_length(byte_spans: Column) -> Column:
    return aggregate(
        byte_spans, lit(0).cast("long"), lambda total, span: total + _span_length(span)
    )
