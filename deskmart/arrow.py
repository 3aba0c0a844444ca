"""Arrow helpers for rebatching, serialization and NumPy conversion within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine a partition's batches into tables of about ``target_rows`` rows to bound task memory."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_rows: int, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch a partition into tables of about ``target_bytes`` bytes and at most ``max_rows`` rows."""
    buffered = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        chunk_rows = min(max(1, target_bytes * len(table) // table.nbytes), max_rows)
        rows_to_emit = len(table) - len(table) % chunk_rows
        yield from (
            table[start : start + chunk_rows]
            for start in range(0, rows_to_emit, chunk_rows)
        )
        buffered = (
            table[rows_to_emit:].to_batches() if rows_to_emit < len(table) else []
        )
    if buffered:
        yield pa.Table.from_batches(buffered)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes, which Spark can transfer without decoding the rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by ``serialize_table``."""
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one vector per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
