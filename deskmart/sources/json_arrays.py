"""Parallel reader for files that each contain one JSON array of objects, of any size and even on a single line.

Spark splits a file at closing braces, so a task does not know whether its split starts inside a string, or at what
nesting depth. The first pass summarizes each split for both cases (inside and outside a string), and chaining the
summaries resolves each split's initial state. Single-split files skip this pass. The second pass divides the text
into runs of a few thousand complete elements, which Spark's JSON parser then reads.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from deskmart.functions.cells import UNLIMITED_JSON_STRING_OPTIONS
from deskmart.functions.columns import prevent_inlining
from deskmart.operators.sizing import estimate_task_count
from deskmart.sources import files, scratch, splits

_ARRAY_PREFIXES = (b"[", b"[{", b"[}", b"[]", b"[\r", b"[\n")
# Opening a file is I/O-bound, so several are opened concurrently.
_MAX_CONCURRENT_FILES = 16
_STRUCTURAL_BYTE_MASK = bytes(byte in b'"[]{}' for byte in range(256))
_FRAGMENT_SCHEMA = "file string, began_at long, run int, place long, part int, text binary, ends_file boolean"


class _ParserState(NamedTuple):
    """Whether the parser is inside a string, and its array and object nesting depth."""

    in_string: bool = False
    depth: int = 0


class _SplitContext(NamedTuple):
    """A split's initial state, and where the runs open at its start and end began (no tail for the last split)."""

    state: _ParserState = _ParserState()
    bytes_before: int = 0
    head_began_at: int = -1
    tail_began_at: int | None = None


def find_array_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the files under ``paths`` that start like a JSON array of objects, reading only their first bytes."""
    uris = _scan(spark, paths).inputFiles()
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        prefixes = pool.map(partial(_read_prefix, spark), uris)
    return [
        files.to_metadata_file_path(spark, uri)
        for uri, prefix in zip(uris, prefixes)
        if prefix in _ARRAY_PREFIXES
    ]


def read_elements(
    spark: SparkSession, paths: Sequence[str], array_files: Sequence[str]
) -> DataFrame:
    """Return the ``file`` and JSON text (``value``) of each element in the files from ``find_array_files``.

    An array that is malformed anywhere yields no elements. Its raw text is returned instead, one row per run.
    """
    text_df = _scan(spark, paths).filter(
        col("_metadata.file_path").isin(list(array_files))
    )
    lines = splits.with_split_metadata(
        text_df, "_metadata.file_path AS path", "_metadata.file_size"
    )
    sorted_fragments = sort_array(collect_list(struct("place", "part", "text")))[
        "text"
    ].cast("array<string>")
    runs = (
        lines.mapInArrow(
            partial(_split_into_fragments, known=_resolve_split_contexts(lines)),
            _FRAGMENT_SCHEMA,
        )
        .repartition(estimate_task_count(text_df), "file", "began_at", "run")
        .groupBy("file", "began_at", "run")
        .agg(
            make_valid_utf8(array_join(sorted_fragments, "")).alias("text"),
            F.max("ends_file").alias("ends_file"),
        )
    )
    parsed = scratch.stage(_parse_runs(runs))
    malformed_files = [
        row.file
        for row in parsed.filter("is_broken").select("file").distinct().collect()
    ]
    elements = parsed.filter(~col("file").isin(malformed_files)).select("file", "value")
    if not malformed_files:
        return elements
    return elements.union(
        scratch.stage(
            runs.filter(col("file").isin(malformed_files)).select("file", "text")
        )
    )


def _scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(paths), lineSep="}")


def _read_prefix(spark: SparkSession, uri: str) -> bytes:
    """Return a file's first non-whitespace byte and the next byte that is not a space or tab."""
    prefix = b""
    with closing(files.read_blocks(spark, uri)) as blocks:
        for block_index, block in enumerate(blocks):
            prefix = (
                prefix + (block if block_index else block.removeprefix(BOM_UTF8))
            ).lstrip()
            prefix = prefix[:1] + prefix[1:].lstrip(b" \t")
            if len(prefix) > 1:
                break
    return prefix[:2]


def _resolve_split_contexts(lines: DataFrame) -> dict[int, _SplitContext]:
    """Return the parsing context for each split of the multi-split files, keyed by split ID."""

    def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, offset), split_batches in splits.group_by_split(batches):
            states, min_depths = [
                _ParserState(in_string=False),
                _ParserState(in_string=True),
            ], [np.iinfo(np.int64).max] * 2
            size = 0
            for batch, text in _with_raw_bytes(split_batches, offset):
                size += len(text)
                for i, state in enumerate(states):
                    _, depths, states[i] = _find_closing_braces(text, state)
                    min_depths[i] = int(depths.min(initial=min_depths[i]))
            summary = {
                "flips": [states[0].in_string],
                "deepens": [[end.depth for end in states]],
                "lowest": [min_depths],
            }
            keys = {name: batch[name][:1] for name in ("file", "place", "split")}
            yield pa.record_batch(keys | summary | {"size": [size]})

    schema = "file long, place long, split long, flips boolean, deepens array<long>, lowest array<long>, size long"
    summaries = (
        splits.filter_multi_split_files(lines)
        .drop("path")
        .mapInArrow(summarize_splits, schema)
        .collect()
    )
    contexts = {}
    for _, file_summaries in groupby(sorted(summaries), itemgetter(0)):
        state, bytes_read, head_offset, _ = _SplitContext()
        for summary in file_summaries:
            tail_offset = (
                summary.place
                if state.depth + summary.lowest[state.in_string] <= 1
                else head_offset
            )
            contexts[summary.split] = _SplitContext(
                state, bytes_read, head_offset, tail_offset
            )
            state = _ParserState(
                state.in_string != summary.flips,
                state.depth + summary.deepens[state.in_string],
            )
            bytes_read = bytes_read + summary.size
            head_offset = tail_offset
        contexts[summary.split] = contexts[summary.split]._replace(tail_began_at=None)
    return contexts


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], known: Mapping[int, _SplitContext]
) -> Iterator[pa.RecordBatch]:
    """Yield run fragments, splitting each batch once, just before its last brace that closes an element."""

    def build_fragment(
        batch: pa.RecordBatch,
        batch_index: int,
        run_key: tuple[int, int],
        text: bytes,
        ends_file: bool,
    ) -> pa.RecordBatch:
        keys = {
            "file": batch["path"][:1],
            "began_at": [run_key[0]],
            "run": np.int32([run_key[1]]),
            "place": batch["place"][:1],
        }
        return pa.record_batch(
            keys
            | {
                "part": np.int32([batch_index]),
                "text": [text],
                "ends_file": [ends_file],
            }
        )

    for (split_id, offset), split_batches in splits.group_by_split(batches):
        state, bytes_read, head_offset, tail_offset = known.get(
            split_id, _SplitContext()
        )
        run_key = previous_run_key = (head_offset, 0)
        buffer = b""
        for batch_index, (batch, text) in enumerate(
            _with_raw_bytes(split_batches, offset), start=1
        ):
            brace_positions, depths, state = _find_closing_braces(text, state)
            bytes_read += len(text)
            for end in brace_positions[depths <= 1][-1:]:
                yield build_fragment(
                    batch, batch_index, run_key, buffer + text[:end], False
                )
                previous_run_key, run_key, buffer, text = (
                    run_key,
                    (offset, batch_index),
                    b"",
                    text[end:],
                )
            buffer += text
        # Spark drops a BOM and a truncated file's final brace. The file size reveals this unless the file is compressed.
        if (
            tail_offset is None
            and state.depth
            and batch["file_size"][0].as_py() - bytes_read in (1, 1 + len(BOM_UTF8))
        ):
            buffer += b"}"
        yield build_fragment(
            batch,
            batch_index + 1,
            previous_run_key if tail_offset is None else (tail_offset, 0),
            buffer,
            tail_offset is None,
        )


def _parse_runs(runs: DataFrame) -> DataFrame:
    """Parse runs into ``(file, is_broken, value)``, with one row per element and one per malformed run."""
    # Wrap each run as a complete array. A leading brace belongs to the previous run and becomes a placeholder element.
    is_continuation = col("text").startswith("}")
    array_json = concat_ws(
        "", when(is_continuation, "[{"), "text", when(~col("ends_file"), "}]")
    )
    # Spark ignores trailing content after a closing bracket, so parse the array as the first of two.
    pair = from_json(
        concat(lit("["), array_json, lit(",[]]")),
        "array<array<string>>",
        UNLIMITED_JSON_STRING_OPTIONS,
    )
    parsed_array = when(F.size("pair") == 2, get("pair", 0))
    elements = F.slice(parsed_array, col("spare") + 1, F.size(parsed_array))
    return (
        runs.select(
            "file",
            is_continuation.cast("int").alias("spare"),
            prevent_inlining(pair).alias("pair"),
        )
        .select(
            "file",
            parsed_array.isNull().alias("is_broken"),
            coalesce(elements, array(lit(""))).alias("values"),
        )
        .select("file", "is_broken", explode("values").alias("value"))
        .fillna("null")
    )


def _with_raw_bytes(
    split_batches: Iterator[pa.RecordBatch], offset: int
) -> Iterator[tuple[pa.RecordBatch, bytes]]:
    """Yield each batch of a split with its raw bytes, restoring the brace before every line but the file's first."""
    for batch_index, batch in enumerate(split_batches):
        yield batch, (b"}" if offset or batch_index else b"") + b"}".join(
            batch["line"].to_numpy(zero_copy_only=False)
        )


def _find_closing_braces(
    text: bytes, state: _ParserState
) -> tuple[np.ndarray, np.ndarray, _ParserState]:
    """Return the positions of closing braces outside strings, the depth after each, and the final parser state."""
    masked_text = text.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    positions = np.flatnonzero(
        np.frombuffer(masked_text.translate(_STRUCTURAL_BYTE_MASK), bool)
    )
    tokens = np.frombuffer(masked_text, "S1")[positions]
    is_quote = tokens == b'"'
    is_outside_string = (state.in_string + np.cumsum(is_quote)) % 2 == 0
    depth_deltas = np.where((tokens == b"{") | (tokens == b"["), 1, -1) * (
        is_outside_string & ~is_quote
    )
    is_closing_brace = is_outside_string & (tokens == b"}")
    end_state = _ParserState(
        bool((state.in_string + is_quote.sum()) % 2),
        state.depth + int(depth_deltas.sum()),
    )
    return (
        positions[is_closing_brace],
        state.depth + np.cumsum(depth_deltas)[is_closing_brace],
        end_state,
    )
