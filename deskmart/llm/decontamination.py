"""Detect benchmark contamination in training documents using winnowing (Schleimer et al., 2003).

In each sliding window of words, the k-gram with the minimum hash is selected as a fingerprint. A window shared by
a document and a benchmark item has the same minimum k-gram in both, so joining on fingerprints finds every shared
window. Each hit is then expanded left and right into full windows, which are verified against the items' words.

Benchmark fingerprints are deduplicated before the join to limit fan-out. A common phrase that appears in a million
documents and a thousand items produces a million rows, not a billion, and a document is joined only to the items
it shares a window with. A size-capped Bloom filter removes nearly all non-matching fingerprints before the
shuffle. The benchmark itself is joined as a DataFrame, so it can be any size.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
)

from deskmart.functions.columns import column
from deskmart.llm import blocks
from deskmart.llm.blocks import Texts, Tokens
from deskmart.operators.skew import many_to_many_join, skew_join
from deskmart.sources import scratch

# Number of k-grams per window. Fewer, longer k-grams keep common phrases from matching in the join.
_GRAMS_PER_WINDOW = 4
_FILTER_BITS_PER_FINGERPRINT = 256
_MAX_FILTER_BITS = 1 << 28
_FIELDS = (
    "n_words long, "
    "anchors array<struct<fingerprint: long, position: int, before: array<binary>, onward: array<binary>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Return each document's id, ``n_words``, ``hit_words`` (sorted 0-based positions) and ``item_ids`` (sorted).

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters. A word is a hit if it is part
    of a passage matching ``window`` consecutive words of an item, or all of a shorter item. Null texts and texts
    without words match nothing. Item ids are deduplicated; an item with a null id still produces hits but is not
    listed.
    """
    items = benchmark.select(
        column(item_id_col).alias("item_id"), column(item_text_col).alias("text")
    )
    items = blocks.with_text_metrics(
        items, "text", lambda block: _extract_item_anchors(block, window), _FIELDS
    )
    items = scratch.stage(
        items.select(
            "item_id", least("n_words", lit(window)).alias("need"), inline("anchors")
        )
    )
    n_anchors, match_sizes = items.agg(count("*"), collect_set("need")).first()
    bloom_filter = _build_bloom_filter(items, n_anchors)
    short_sizes = [size for size in match_sizes if size < window]

    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    texts = blocks.with_text_metrics(
        texts,
        "text",
        lambda block: _find_candidate_anchors(block, window, short_sizes, bloom_filter),
        _FIELDS,
    )
    # Materialize the row ids before using them as a join key, so that a task retry cannot change them.
    candidates = scratch.stage(
        texts.drop("text").withColumn("row", monotonically_increasing_id())
    )

    fingerprints = items.select("fingerprint", "need").distinct()
    hits = skew_join(
        candidates.select("row", inline("anchors")), fingerprints, "fingerprint"
    )
    passages = scratch.stage(
        _expand_anchors_to_passages(items).select("passage", "item_id").distinct()
    )
    matches = scratch.stage(
        skew_join(
            _expand_anchors_to_passages(hits),
            passages.select("passage").distinct(),
            "passage",
            "left_semi",
        )
    )

    ranges = transform(
        collect_set(struct("start", "end")),
        lambda x: sequence(x["start"], x["end"] - 1),
    )
    hit_words = matches.groupBy("row").agg(
        array_distinct(flatten(ranges)).alias("hit_words")
    )
    item_matches = many_to_many_join(
        matches.select("row", "passage").distinct(), passages, "passage"
    )
    item_ids = item_matches.groupBy("row").agg(collect_set("item_id").alias("item_ids"))
    result_cols = (
        sort_array(coalesce(name, array())).alias(name)
        for name in ("hit_words", "item_ids")
    )
    joined = candidates.join(hit_words.join(item_ids, "row"), "row", "left")
    return joined.select(col("id").alias(id_col), "n_words", *result_cols)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a hit, leaving the rest unchanged."""
    key = blocks.document_key(id_col, text_col)
    key_col = blocks.temp_column_name()
    items = benchmark.select(
        lit(0).alias("item_id"), column(item_text_col).alias("text")
    ).distinct()
    hits = find_contamination(
        docs.select(key.alias(key_col), column(text_col)),
        items,
        key_col,
        text_col,
        window=window,
    )
    # Staging gives the keys a known size, so Spark can broadcast a small set instead of shuffling the texts.
    contaminated = scratch.stage(
        hits.filter(F.size("hit_words") > 0).select(key_col).distinct()
    )
    return docs.join(contaminated, key == col(key_col), "left_anti")


def winnow(
    hashes: np.ndarray, remaining: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of each window's minimum-hash k-gram, taking the leftmost on ties."""
    grams_per_window = min(_GRAMS_PER_WINDOW, window)
    gram_hashes = blocks.hash_ngrams(hashes, window - grams_per_window + 1)
    starts = np.flatnonzero(remaining >= window)
    is_selected = np.zeros(len(gram_hashes), bool)
    if len(starts):
        is_selected[
            starts
            + sliding_window_view(gram_hashes, grams_per_window).argmin(axis=1)[starts]
        ] = True
    return np.flatnonzero(is_selected), gram_hashes[is_selected]


def _extract_item_anchors(texts: Texts, window: int) -> list:
    words = _words(texts)
    hashes = words.hashes()
    anchors_by_size = {window: winnow(hashes, words.remaining(), window)}
    for size in np.intersect1d(words.counts, np.arange(1, window)):
        starts = words.bounds[:-1][words.counts == size]
        anchors_by_size[size] = starts, blocks.hash_ngrams(hashes, size)[starts]
    return [words.counts, _build_anchors(words, anchors_by_size, window)]


def _find_candidate_anchors(
    texts: Texts, window: int, short_sizes: Sequence[int], bloom_filter: np.ndarray
) -> list:
    """Return the word counts and the anchors that pass the Bloom filter.

    Items too short to winnow are checked at every position.
    """
    words = _words(texts)
    hashes = words.hashes()
    remaining = words.remaining()

    def apply_filter(
        positions: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = bloom_filter[((fingerprints >> 12) % len(bloom_filter)).view(np.int64)]
        might_match = (cells >> (fingerprints & 63)) & (
            cells >> (fingerprints >> 6 & 63)
        ) & 1 == 1
        return positions[might_match], fingerprints[might_match]

    anchors_by_size = {window: apply_filter(*winnow(hashes, remaining, window))}
    for n in short_sizes:
        anchors_by_size[n] = apply_filter(
            np.flatnonzero(remaining >= n),
            blocks.hash_ngrams(hashes, n)[remaining >= n],
        )
    return [words.counts, _build_anchors(words, anchors_by_size, window)]


def _build_bloom_filter(items: DataFrame, n_anchors: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each fingerprint sets two bits of one 64-bit cell."""
    n_cells = (
        min(_FILTER_BITS_PER_FINGERPRINT * (n_anchors + 1), _MAX_FILTER_BITS) // 64
    )
    bitmask = expr(
        "shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(shiftright(fingerprint, 6) & 63))"
    )
    nonzero_cells = (
        items.groupBy(shiftrightunsigned("fingerprint", 12) % n_cells)
        .agg(bit_or(bitmask))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells.column(0).to_numpy()] = nonzero_cells.column(1).to_numpy()
    return cells.view(np.uint64)


def _build_anchors(
    words: Tokens,
    anchors_by_size: Mapping[int, tuple[np.ndarray, np.ndarray]],
    window: int,
) -> pa.ListArray:
    """Build each text's anchors: its fingerprints plus the context words needed to expand them into passages.

    ``anchors_by_size`` maps each passage length to its positions and fingerprints. A passage shorter than a window
    is hashed in full, so it stores no extra context; a short item may be a common word that matches on every line.
    """
    positions, fingerprints = map(np.concatenate, zip(*anchors_by_size.values()))
    sizes = np.repeat(
        list(anchors_by_size), [len(starts) for starts, _ in anchors_by_size.values()]
    )
    order = np.argsort(positions, kind="stable")
    positions, fingerprints, sizes = (
        positions[order],
        fingerprints[order].view(np.int64),
        sizes[order],
    )
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    relative_positions = positions - words.bounds[text_indices]
    n_before = np.minimum(relative_positions, _GRAMS_PER_WINDOW - 1) * (sizes == window)
    n_onward = np.minimum(words.bounds[text_indices + 1] - positions, sizes)
    before, onward = (
        blocks.to_list_array(
            words.values.take(blocks.concat_ranges(starts, counts)),
            blocks.lengths_to_offsets(counts),
        )
        for starts, counts in ((positions - n_before, n_before), (positions, n_onward))
    )
    field_names = ["fingerprint", "position", "before", "onward"]
    anchors = pa.StructArray.from_arrays(
        [fingerprints, relative_positions, before, onward], field_names
    )
    return blocks.to_list_array(anchors, np.searchsorted(positions, words.bounds))


def _words(texts: Texts) -> Tokens:
    return texts.lower().split(blocks.ALPHANUMERIC_BYTE_TABLE)


def _expand_anchors_to_passages(anchors: DataFrame) -> DataFrame:
    """Explode each anchor into one row per ``need``-word span containing it, with ``start``, ``end``, ``passage``."""
    n_before = F.size("before")
    n_left = col("words_to_the_left")
    match_size = col("need")
    words = F.slice(concat("before", "onward"), n_before - n_left + 1, match_size)
    start = col("position") - n_left
    return (
        anchors.withColumn("words_to_the_left", explode(sequence(lit(0), n_before)))
        .filter((n_left < match_size) & (n_left + F.size("onward") >= match_size))
        .withColumns(
            {
                "start": start,
                "end": start + match_size.cast("int"),
                "passage": words.cast("array<string>"),
            }
        )
        .withColumn("passage", array_join("passage", " "))
        .drop(
            "fingerprint", "need", "position", "before", "onward", "words_to_the_left"
        )
    )
