"""Parallel CSV record reader that supports line breaks in quoted cells.

Spark splits large files at line boundaries, so a task cannot tell whether its split starts inside a quoted cell.
The first pass computes each split's final quote state for both possible initial states, then chains the results
to resolve the actual initial states. Single-split files skip this pass. The second pass assembles lines into
records. Only records that span splits are shuffled, and only their splits are read again.
"""

import csv
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    endswith,
    lit,
    make_valid_utf8,
    max_by,
    rtrim,
    sort_array,
    struct,
    when,
)

from deskmart.sources import splits

# A quote opens a quoted cell only at the start of a cell. Elsewhere, as in 5" disk, it is a literal character.
_REST_OF_QUOTED_CELL = r'(?:[^"]|"")*"(?:[^,"][^,]*)?'
_CELL = rf'(?:"{_REST_OF_QUOTED_CELL}|[^,"][^,]*|)'

_RECORD_FRAGMENT_SCHEMA = (
    "record binary, is_unclosed boolean, began_in long, place long"
)


def read_records(
    spark: SparkSession, path: str, multiline: bool = True
) -> tuple[list[str], DataFrame]:
    """Return the header cells and a DataFrame of data records as ``(record, is_unclosed)``.

    ``is_unclosed`` flags records with an unterminated quote. Blank lines are skipped, and the read fails if the
    files have different headers. Set ``multiline=False`` to skip the first pass if no cell contains a line break.
    """
    first_line = [
        row.value
        for row in spark.read.text(path, lineSep="\n")
        .filter(r"value RLIKE '[^\r]'")
        .take(1)
    ]
    line_end = "\r" if first_line and "\r" in first_line[0].rstrip("\r") else "\n"
    header = _parse_cells(first_line[0].split("\r")[0]) if first_line else []

    lines = splits.with_split_metadata(spark.read.text(path, lineSep=line_end))
    began_in, partition_by_split = (
        _find_cross_split_records(lines) if multiline else ({}, {})
    )
    assemble = partial(
        _assemble_records, began_in=began_in, header=header, line_end=line_end.encode()
    )
    columns = ["split", "place", "line"]
    records = (
        lines.select(columns)
        .mapInArrow(assemble, _RECORD_FRAGMENT_SCHEMA)
        .filter("began_in IS NULL")
        .drop("began_in", "place")
    )
    if began_in:
        spanned_splits = {*began_in, *began_in.values()}
        partition_lines = splits.select_partitions(
            lines, map(partition_by_split.get, spanned_splits)
        )
        split_lines = partition_lines.filter(
            f"split IN ({', '.join(map(str, spanned_splits))})"
        )
        fragments = (
            split_lines.select(columns)
            .mapInArrow(assemble, _RECORD_FRAGMENT_SCHEMA)
            .filter("began_in IS NOT NULL")
        )
        sorted_fragments = sort_array(collect_list(struct("place", "record")))[
            "record"
        ].cast("array<string>")
        reassembled = fragments.groupBy("began_in").agg(
            array_join(sorted_fragments, line_end).cast("binary"),
            max_by("is_unclosed", "place"),
        )
        records = records.union(reassembled.drop("began_in"))
    text = make_valid_utf8(col("record").cast("string"))
    trimmed_text = when(
        endswith("record", lit(b"\r")), rtrim(text, lit("\r"))
    ).otherwise(text)
    return header, records.filter(~col("record").isin(b"", b"\r")).withColumn(
        "record", trimmed_text
    )


def _find_cross_split_records(
    lines: DataFrame,
) -> tuple[dict[int, int], dict[int, int]]:
    """Find records that span splits.

    Return two mappings: each split that starts inside a quoted cell to the split where that record began, and
    each scanned split to its partition.
    """

    def compute_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, split_batches in splits.group_by_split(batches):
            state_if_outside = False
            state_if_inside = True
            closes_record = False
            for batch in split_batches:
                states = _ends_in_quotes(batch["line"], state_if_inside)
                state_if_inside = bool(states[-1])
                closes_record = closes_record or not states.all()
                state_if_outside = bool(
                    _ends_in_quotes(batch["line"], state_if_outside)[-1]
                )
            transition = {
                "if_outside": [state_if_outside],
                "if_inside": [state_if_inside],
                "closes": [closes_record],
            }
            yield pa.record_batch(
                {
                    name: batch[name][:1]
                    for name in ("file", "place", "split", "partition")
                }
                | transition
            )

    schema = "file long, place long, split long, partition int, if_outside boolean, if_inside boolean, closes boolean"
    transitions = (
        splits.filter_multi_split_files(lines)
        .mapInArrow(compute_transitions, schema)
        .collect()
    )
    began_in = {}
    for _, file_transitions in groupby(sorted(transitions), itemgetter(0)):
        in_quotes, start_split = False, None
        for transition in file_transitions:
            if in_quotes:
                began_in[transition.split] = start_split
            if transition.closes or not in_quotes:
                start_split = transition.split
            in_quotes = transition.if_inside if in_quotes else transition.if_outside
    return began_in, {
        transition.split: transition.partition for transition in transitions
    }


def _assemble_records(
    batches: Iterator[pa.RecordBatch],
    began_in: Mapping[int, int],
    header: list[str],
    line_end: bytes,
) -> Iterator[pa.RecordBatch]:
    """Yield complete records, plus fragments of cross-split records tagged with the record's starting split."""
    start_splits = set(began_in.values())

    def join_lines(lines: pa.Array, end_offsets: Iterable[int]) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array([0, *end_offsets], pa.int32()), lines),
            line_end,
        )

    def build_batch(
        records: pa.Array, is_unclosed: bool, start_split: int | None, position: int
    ) -> pa.RecordBatch:
        metadata = (
            pa.repeat(value, len(records))
            for value in (is_unclosed, pa.scalar(start_split, pa.int64()), position)
        )
        return pa.record_batch(
            [records, *metadata], ["record", "is_unclosed", "began_in", "place"]
        )

    for (split, position), split_batches in splits.group_by_split(batches):
        start_split, expects_header = began_in.get(split), position == 0
        in_quotes = start_split is not None
        pending_lines = pa.array([], pa.binary())
        for batch in split_batches:
            states = _ends_in_quotes(batch["line"], in_quotes)
            end_offsets = (len(pending_lines) + 1 + np.flatnonzero(~states)).tolist()
            lines = pa.concat_arrays([pending_lines, batch["line"].cast(pa.binary())])
            records, pending_lines, in_quotes = (
                join_lines(lines, end_offsets),
                lines[max(end_offsets, default=0) :],
                states[-1],
            )
            if start_split is not None and len(records):
                yield build_batch(records[:1], False, start_split, position)
                records, start_split = records[1:], None
            while expects_header and len(records):
                file_header, records = (
                    _parse_cells(records[0].as_py().decode(errors="replace")),
                    records[1:],
                )
                if file_header and [*map(str.lower, file_header)] != [
                    *map(str.lower, header)
                ]:
                    raise ValueError(
                        f"One CSV file has the header {header} and another {file_header}"
                    )
                expects_header = not file_header
            yield build_batch(records, False, None, position)
        if len(pending_lines):
            yield build_batch(
                join_lines(pending_lines, [len(pending_lines)]),
                True,
                split if split in start_splits else start_split,
                position,
            )


def _ends_in_quotes(lines: pa.Array, starts_in_quotes: bool) -> np.ndarray:
    """Return a boolean mask of which consecutive lines end inside a quoted cell."""

    def has_unclosed_quote(first_cell_pattern: str) -> np.ndarray:
        return ~pc.match_substring_regex(
            lines, f"^{first_cell_pattern}(?:,{_CELL})*$"
        ).to_numpy(zero_copy_only=False)

    states_if_outside = has_unclosed_quote(_CELL)
    if not starts_in_quotes and not states_if_outside.any():
        return states_if_outside
    # Each line preserves, toggles or resets the quote state, so the state is the parity of toggles since the last reset.
    toggle_counts = np.cumsum(
        np.concatenate([[0, starts_in_quotes], states_if_outside])
    )
    is_reset = states_if_outside == has_unclosed_quote(_REST_OF_QUOTED_CELL)
    last_reset = np.maximum.accumulate(
        np.where(is_reset, np.arange(1, len(lines) + 1), 0)
    )
    return (toggle_counts[2:] - toggle_counts[last_reset]) % 2 == 1


def _parse_cells(record: str) -> list[str]:
    return next(csv.reader([record.rstrip("\r")]))
