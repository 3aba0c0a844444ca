"""Vectorized text processing within a task: batching texts into byte blocks, tokenizing and hashing."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from deskmart.functions.columns import column, prevent_inlining

# Bounds task memory: a block's intermediate arrays take a few tens of times this size.
BLOCK_BYTES = 1 << 20

# Byte-class lookup tables for ``Texts.split``. The first splits on ASCII whitespace; the second matches runs of
# ASCII letters, digits and any non-ASCII characters.
WORD_BYTE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_BYTE_TABLE = bytes(
    byte > 127 or chr(byte).isalnum() for byte in range(256)
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a block of texts. The tokens of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.values))

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the tokens, returning the distinct values and each token's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each token."""
        return hash_words(self.values)

    def spaced(self) -> "Texts":
        """Append a space to each token, so that consecutive tokens form one contiguous byte slice."""
        empty, space = pa.array([b"", b" "], pa.large_binary())
        return Texts.of(pc.binary_join_element_wise(self.values, empty, space))


@dataclass(frozen=True)
class Texts:
    """Byte strings stored in a contiguous buffer. String ``i`` is ``raw[bounds[i]:bounds[i + 1]]``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Texts":
        """Build from an Arrow array, treating nulls as empty strings."""
        if not len(values):
            return cls(b"", np.zeros(1, np.int64))
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.cut(self.bounds[:-1]).to_numpy(zero_copy_only=False))

    @property
    def data(self) -> np.ndarray:
        """The buffer as a ``uint8`` array."""
        return np.frombuffer(self.raw, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.bounds)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only."""
        return Texts(self.raw.lower(), self.bounds)

    def folded(self) -> "Texts":
        """Lowercase all Unicode letters."""
        return self.map(lambda text: text.decode(errors="replace").lower().encode())

    def map(self, func: Callable[[bytes], bytes]) -> "Texts":
        """Apply ``func`` to each text."""
        return Texts.of(pa.array(map(func, self), pa.large_binary()))

    def cut(self, starts: np.ndarray) -> pa.LargeBinaryArray:
        """Slice the buffer from each of the ascending ``starts`` offsets to the next."""
        buffers = [
            None,
            pa.py_buffer(np.append(starts, len(self.raw))),
            pa.py_buffer(self.raw),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)

    def starts(self, is_start: np.ndarray) -> np.ndarray:
        """Return the offsets flagged in ``is_start``, plus the start offset of every non-empty text."""
        is_start[self.bounds[:-1][self.lengths > 0]] = True
        return np.flatnonzero(is_start)

    def split(self, class_table: bytes = WORD_BYTE_TABLE) -> Tokens:
        """Tokenize into maximal runs of bytes with the same class in ``class_table``, dropping runs of class 0."""
        byte_classes = np.frombuffer(self.raw.translate(class_table), np.uint8)
        starts = self.starts(byte_classes != np.roll(byte_classes, 1))
        token_indices = np.flatnonzero(byte_classes[starts])
        return Tokens(
            self.cut(starts).take(token_indices),
            np.searchsorted(starts[token_indices], self.bounds),
        )


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[bounds[i]:bounds[i + 1]]``. The segments must cover all values."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros(len(non_empty), np.result_type(values, np.int64))
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute the 64-bit XXH3 hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, Texts.of(values)), np.uint64, len(values)
    )


def hash_words(values: pa.Array) -> np.ndarray:
    """Compute an alternative 64-bit hash, vectorized eight bytes at a time and much faster on short strings."""
    words = Texts.of(values)
    uint64_view = np.ndarray(
        len(words.raw) + 1, "<u8", words.raw + bytes(8), strides=(1,)
    )
    hashes = words.lengths.view(np.uint64) * _GOLDEN_RATIO
    pending = np.arange(len(words))
    starts = words.bounds[:-1]
    remaining = words.lengths
    for _ in range(_SHORT_WORD_BYTES // 8):
        hashes[pending] = _splitmix64_finalize(
            hashes[pending]
            ^ uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        longer_indices = np.flatnonzero(remaining > 8)
        pending = pending[longer_indices]
        starts = starts[longer_indices] + 8
        remaining = remaining[longer_indices] - 8
    hashes[pending] = hash_strings(values.take(pending))
    return hashes


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele et al., 2014)."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = left * _GOLDEN_RATIO
    return (mixed ^ (mixed >> np.uint64(29))) + right


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each token. Invalid where fewer than ``ngram_size`` tokens remain in the text."""
    ngram_hashes = hashes
    for offset in range(1, ngram_size):
        ngram_hashes = combine_hashes(ngram_hashes, np.roll(hashes, -offset))
    return ngram_hashes


def iter_bounded_slices(values: pa.Array, target_size: int) -> Iterator[pa.Array]:
    """Yield slices of a string or list array of about ``target_size`` bytes or items, without splitting rows."""
    sizes = (
        pc.list_value_length(values)
        if values.type.num_fields
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
    for start, end in pairwise([*slice_starts, len(values)]):
        yield values[start:end]


def iter_blocks_by_flag(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[Texts, bool]]:
    """Split a partition of ``(text, flag)`` rows into blocks of about ``block_bytes``, each with one flag value."""
    for batch in batches:
        for flag in (False, True):
            texts = batch.column(0).filter(
                pc.equal(batch.column(1).fill_null(False), flag)
            )
            for block in iter_bounded_slices(texts, block_bytes):
                yield Texts.of(block), flag


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(column(text_col).cast("binary"), lit(b""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a join key that sorts by id and distinguishes different texts with a null or duplicate id."""
    return struct(
        column(id_col).alias("id"), xxhash64(to_utf8_bytes(text_col)).alias("text_hash")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once and add its fields to ``df`` as columns, replacing any with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, prevent_inlining(struct_col))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def apply_block_kernel(
    values: Column,
    kernel: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    block_size: int = BLOCK_BYTES,
) -> Column:
    """Build a struct column by running ``kernel`` on bounded slices of ``values``. It returns one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_bounded_slices(batch, block_size):
                results = [
                    pa.array(result).cast(field.type)
                    for result, field in zip(kernel(block), arrow_fields)
                ]
                yield pa.StructArray.from_arrays(results, fields=arrow_fields)

    return process_blocks(values)


def with_text_metrics(
    docs: DataFrame,
    text_col: str,
    kernel: Callable[[Texts], Sequence],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the ``schema_ddl`` columns to ``docs`` by running ``kernel`` on blocks of texts, without a shuffle."""
    return with_struct_fields(
        docs,
        apply_block_kernel(
            to_utf8_bytes(text_col),
            lambda block: kernel(Texts.of(block)),
            schema_ddl,
            block_bytes,
        ),
    )
