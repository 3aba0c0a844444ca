"""Near-duplicate detection with SimHash (Charikar, 2002): group texts by the Hamming distance of their fingerprints.

Fingerprints are deduplicated first, so a million copies cost as much as one. The top levels of a vantage-point tree
then partition the distinct fingerprints into overlapping shards, and each task builds the rest of the tree for its
own shard. Sampling only determines the top levels of the tree; every edge is found regardless of the sample.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from deskmart.arrow import rebatch_by_rows
from deskmart.functions.columns import column
from deskmart.llm import blocks, vantage_tree
from deskmart.llm.blocks import Texts
from deskmart.llm.learning import sample_by_hash
from deskmart.operators.components import connected_components, merge_roots
from deskmart.operators.sizing import get_shuffle_partitions, estimate_task_count
from deskmart.operators.skew import skew_join
from deskmart.sources import scratch

_SAMPLE_PER_SHARD = 32
_MIN_SHARD_ROWS = 512


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return the id, ``fingerprint`` (a signed long) and ``component_id`` of every document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest id in the connected component. Null texts and texts without words have fingerprint 0 and are
    matched like any other. Rows with a null id are also matched; a component of only such rows has a null id.
    """
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    fingerprinted = scratch.stage(
        with_fingerprints(texts, "text", shingle_words).drop("text")
    )
    component_roots = scratch.stage(_with_component_roots(fingerprinted, max_distance))
    components = skew_join(
        component_roots,
        component_roots.groupBy("root").agg(F.min("id").alias("component_id")),
        "root",
    )
    labelled = skew_join(
        fingerprinted, components.select("fingerprint", "component_id"), "fingerprint"
    )
    return labelled.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return the row with the smallest id (nulls first), unchanged, from each ``group_near_duplicates`` group."""
    keyed_docs = docs.select(
        blocks.document_key(id_col, text_col).alias("id"),
        column(text_col).alias("text"),
        struct("*").alias("row"),
    )
    fingerprinted = with_fingerprints(keyed_docs.drop("row"), "text", shingle_words)
    canonical_ids = (
        _with_component_roots(fingerprinted, max_distance)
        .groupBy("root")
        .agg(F.min("id").alias("id"))
    )
    # Cast to the exact type of the staged keys so that deduplication and the join share one shuffle of the texts.
    unique_docs = keyed_docs.select(
        col("id").cast(canonical_ids.schema["id"].dataType), "row"
    ).dropDuplicates(["id"])
    return unique_docs.join(canonical_ids, "id", "left_semi").select("row.*")


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a SimHash ``fingerprint``: each bit is set if it is set in over half of the shingle hashes (XXH64, seed 42).

    Shingles are space-joined word n-grams with ASCII letters lowercased. A text with fewer than ``shingle_words``
    words is a single shingle.
    """

    def compute_fingerprints(texts: Texts) -> list:
        words = texts.lower().split()
        spaced_words = words.spaced()
        n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        start_indices = blocks.concat_ranges(words.bounds[:-1], n_shingles)
        end_offsets = (
            spaced_words.bounds[
                start_indices
                + np.minimum(words.remaining()[start_indices], shingle_words)
            ]
            - 1
        )
        shingles = map(
            spaced_words.raw.__getitem__,
            map(slice, spaced_words.bounds[start_indices].data, end_offsets.data),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(42)),
            np.uint64,
            len(start_indices),
        ).view(np.int64)
        shingle_offsets = blocks.lengths_to_offsets(n_shingles)
        majority_bits = (
            2 * blocks.sum_segments(hashes >> bit & 1, shingle_offsets) > n_shingles
            for bit in range(64)
        )
        return [
            sum(
                is_set.astype(np.int64) << bit
                for bit, is_set in enumerate(majority_bits)
            )
        ]

    return blocks.with_text_metrics(
        docs, text_col, compute_fingerprints, "fingerprint long"
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    rows_per_shard: int = 1_000_000,
    max_sample_size: int = 2_000_000,
) -> DataFrame:
    """Return edges ``(fingerprint, other)`` that yield the same components as all close pairs of distinct fingerprints.

    Each task processes a shard of up to about ``rows_per_shard`` fingerprints and emits at most one edge for each.
    Shards are planned from a sample of at most ``max_sample_size`` fingerprints, capped at 1/16 of the input.
    """
    fingerprints = fingerprints.select("fingerprint")
    n_fingerprints = fingerprints.count()
    rows_per_shard = max(
        min(rows_per_shard, n_fingerprints // get_shuffle_partitions(fingerprints)),
        _MIN_SHARD_ROWS,
    )
    sample = sample_by_hash(
        fingerprints,
        min(_SAMPLE_PER_SHARD * n_fingerprints // rows_per_shard, max_sample_size),
    ).toArrow()
    tree = vantage_tree.build_tree(
        np.sort(_fingerprints_to_numpy(sample)), max_distance, _SAMPLE_PER_SHARD
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_rows(batches, rows_per_shard):
            paths, partitions = zip(
                *vantage_tree.route_to_leaves(
                    tree, _fingerprints_to_numpy(table), max_distance
                )
            )
            points = np.concatenate(partitions).view(np.int64)
            offsets = blocks.lengths_to_offsets(
                [len(partition) for partition in partitions]
            )
            yield pa.record_batch(
                {"shard": paths, "parcel": blocks.to_list_array(points, offsets)}
            )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(pc.list_flatten(shard["parcel"]).to_numpy().view(np.uint64))
        roots = np.arange(len(points))
        pairs = (
            pa.record_batch([*endpoints], ["one", "other"])
            for endpoints in vantage_tree.find_close_pairs(points, max_distance)
        )
        for pair_batch in rebatch_by_rows(pairs, len(points)):
            roots = merge_roots(
                roots,
                *(
                    np.searchsorted(points, endpoint.to_numpy())
                    for endpoint in pair_batch.columns
                ),
            )
        is_non_root = points != points[roots]
        return pa.table(
            {
                "fingerprint": points[is_non_root].view(np.int64),
                "other": points[roots[is_non_root]].view(np.int64),
            }
        )

    # Overlapping shards replicate each fingerprint several times, so shuffle them as arrays at eight bytes per copy.
    shards = fingerprints.mapInArrow(assign_shards, "shard string, parcel array<long>")
    shards = shards.repartition(estimate_task_count(fingerprints), "shard")
    return shards.groupBy("shard").applyInArrow(
        find_shard_edges, "fingerprint long, other long"
    )


def _with_component_roots(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its smallest ``id`` and its connected component's ``root`` fingerprint."""
    distinct_fingerprints = scratch.stage(
        fingerprinted.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    parents = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "parent")
    joined = distinct_fingerprints.join(parents, "fingerprint", "left")
    return joined.select(
        "fingerprint", "id", coalesce("parent", "fingerprint").alias("root")
    )


def _fingerprints_to_numpy(table: pa.Table) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)
