"""Byte-level BPE (Sennrich et al., 2016; Radford et al., 2019) using the merge ranks of an existing vocabulary.

The distinct pre-tokenized pieces in a block of texts are bucketed by length into padded matrices. On each
iteration, every row merges its leftmost lowest-rank pair, is compacted, and looks up the two new adjacent pairs in
a hash table. Finished rows are removed from the matrix. The token ids match those of the tiktoken library.
"""

import heapq
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from deskmart.functions.columns import column
from deskmart.llm import blocks
from deskmart.llm.blocks import Texts, Tokens
from deskmart.llm.pair_table import MISSING, PairHashTable

# Pre-tokenization pattern for the public 50k vocabularies. Tokens never cross a piece boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added to Unicode since version 16. The regex package classifies them as such, while
# tiktoken treats them as symbols.
_NEWER_CHARACTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD-\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EEE\U00011B0A\U00011DB0-\U00011DF1"
    r"\U0001246F-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DFFF\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U0003FC3F"
)

# A matrix needs up to one iteration per column, so the rare pieces above the largest width are merged with a heap.
_PADDED_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
_BLOCK_BYTES = 2 << 20


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each text.

    Null and empty texts produce no tokens, and special tokens are encoded as ordinary text. ``round_trip`` also
    adds the ``decoded`` column that ``decode`` would, without needing a second Python worker per task.
    """
    vocabulary = _Vocabulary(ranks)
    tokens = _tokens_by_id(ranks)

    def encode_block(texts: Texts) -> list:
        compiled = regex.compile(pattern)
        per_text = [
            pa.array(_split(text.decode(errors="replace"), compiled), pa.large_binary())
            for text in texts
        ]
        pieces = Tokens(
            pa.concat_arrays(per_text),
            blocks.lengths_to_offsets([len(array) for array in per_text]),
        )
        distinct_pieces, inverse_indices = pieces.distinct()
        encoded = vocabulary.encode(distinct_pieces).take(inverse_indices)
        ids = blocks.to_list_array(
            encoded.values, encoded.offsets.to_numpy()[pieces.bounds]
        )
        return [ids, _decode(ids, tokens)] if round_trip else [ids]

    schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return blocks.with_text_metrics(docs, text_col, encode_block, schema, _BLOCK_BYTES)


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which is null for a null list or a null or unknown id."""
    tokens = _tokens_by_id(ranks)
    decoded = blocks.apply_block_kernel(
        column(ids_col), lambda id_lists: [_decode(id_lists, tokens)], "decoded binary"
    )
    return blocks.with_struct_fields(df, decoded)


class _Vocabulary:
    """BPE lookup tables: id to token, single byte to id, and id pair to merged id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._tokens = _tokens_by_id(ranks).cast(pa.large_binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        self._merges = PairHashTable(
            {
                (ranks[left], ranks[right]): rank
                for left, right, rank in splits
                if left in ranks and right in ranks
            }
        )

    def encode(self, values: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        pieces = Texts.of(values)
        starts = pieces.bounds[:-1]
        lengths = pieces.lengths
        symbols = self._byte_ids[pieces.data]
        # Each piece's token ids are written in place, at the start of its byte range.
        counts = np.minimum(lengths, 1)
        exact_ids = pc.index_in(values, self._tokens).fill_null(MISSING).to_numpy()
        symbols[starts[exact_ids != MISSING]] = exact_ids[exact_ids != MISSING]
        buckets = np.where(
            exact_ids == MISSING, np.searchsorted(_PADDED_WIDTHS, lengths), -1
        )

        for bucket, width in enumerate(_PADDED_WIDTHS):
            indices = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(indices), width + 2), MISSING, np.int32)
            data_mask = np.arange(width) < lengths[indices, None]
            matrix[:, 1:-1][data_mask] = symbols[
                blocks.concat_ranges(starts[indices], lengths[indices])
            ]
            for row_indices, merged in _merge_rows(matrix, self._merges):
                finished = indices[row_indices]
                counts[finished] = (merged != MISSING).sum(axis=1)
                symbols[blocks.concat_ranges(starts[finished], counts[finished])] = (
                    merged[merged != MISSING]
                )

        for piece_idx in np.flatnonzero(buckets == len(_PADDED_WIDTHS)):
            piece_symbols = symbols[
                starts[piece_idx] : starts[piece_idx] + lengths[piece_idx]
            ]
            merged = _merge_long(piece_symbols, self._merges)
            piece_symbols[: len(merged)], counts[piece_idx] = merged, len(merged)
        return blocks.to_list_array(
            symbols[blocks.concat_ranges(starts, counts)],
            blocks.lengths_to_offsets(counts),
        )


def _decode(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    parts = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    offsets = blocks.lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    return pc.if_else(
        id_lists.is_valid(),
        pc.binary_join(blocks.to_list_array(parts, offsets), b""),
        None,
    )


def _split(text: str, pattern: "regex.Pattern") -> list[str]:
    masked_text, n_replaced = re.subn(
        rf"[^\x00-\xFF](?<=[{_NEWER_CHARACTERS}])", "?", text
    )
    if n_replaced:
        return [
            text[match.start() : match.end()] for match in pattern.finditer(masked_text)
        ]
    return pattern.findall(text, concurrent=False)


def _merge_rows(
    matrix: np.ndarray, merges: PairHashTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply BPE merges to all rows, yielding the indices and contents of the rows that finish on each iteration.

    Rows must be padded at both ends.
    """
    row_indices = np.arange(len(matrix))
    ranks = merges.get(matrix[:, :-1], matrix[:, 1:])
    while len(row_indices):
        merge_pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(row_indices)), merge_pos]
        active = merged != MISSING
        yield row_indices[~active], matrix[~active]

        # A single mask drops both the finished rows and the left element of every merged pair.
        keep_mask = active[:, None] & (np.arange(matrix.shape[1]) != merge_pos[:, None])
        row_indices = row_indices[active]
        merge_pos = merge_pos[active]
        merged = merged[active]
        matrix = matrix[keep_mask].reshape(len(row_indices), matrix.shape[1] - 1)
        ranks = ranks[keep_mask[:, :-1]].reshape(len(row_indices), ranks.shape[1] - 1)
        all_rows = np.arange(len(row_indices))
        matrix[all_rows, merge_pos] = merged
        ranks[all_rows, merge_pos - 1] = merges.get(
            matrix[all_rows, merge_pos - 1], merged
        )
        ranks[all_rows, merge_pos] = merges.get(merged, matrix[all_rows, merge_pos + 1])


def _merge_long(symbols: np.ndarray, merges: PairHashTable) -> list[int]:
    """Apply the same merges as ``_merge_rows`` to a single long piece, in O(n log n)."""
    ids = [MISSING, *symbols.tolist(), MISSING]
    size = len(ids)
    prev_pos = list(range(-1, size - 1))
    next_pos = list(range(1, size + 1))
    ranks = [MISSING, *merges.get(symbols[:-1], symbols[1:]).tolist(), MISSING, MISSING]
    heap = sorted(
        rank * size + pos for pos, rank in enumerate(ranks) if rank != MISSING
    )
    while heap:
        rank, pos = divmod(heapq.heappop(heap), size)
        if ranks[pos] != rank:
            continue
        removed_pos = next_pos[pos]
        ids[pos], ids[removed_pos], ranks[removed_pos] = rank, MISSING, MISSING
        next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
        for left in (prev_pos[pos], pos):
            ranks[left] = merges.get_one(ids[left], ids[next_pos[left]])
            if ranks[left] != MISSING:
                heapq.heappush(heap, ranks[left] * size + left)
    return [token for token in ids if token != MISSING]


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )
