"""Token lookup tables for computing values once per distinct token and summing them per document.

The table of distinct tokens grows with the corpus, so it is never collected or broadcast in full. A bounded number
of the most frequent entries are broadcast, which resolves most occurrences map-side. Only the remaining tokens go
through a shuffle join, so the join avoids the hot keys and most of the rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from deskmart.llm import blocks
from deskmart.llm.blocks import Texts, Tokens
from deskmart.operators.skew import skew_join
from deskmart.sources import scratch

MAX_COMMON_TOKENS = 1 << 19

_MAX_COMMON_TOKEN_BYTES = 48
# Larger blocks send fewer duplicate tokens to the aggregation.
_COUNTING_BLOCK_BYTES = 4 << 20

Splitter = Callable[[Texts], Tokens]


def count_tokens(
    docs: DataFrame, text_col: str, tokenize: Splitter, condition: Column | None = None
) -> DataFrame:
    """Count each distinct ``token`` in all rows (``frequency``) and those matching ``condition`` (``chosen_frequency``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, is_chosen in blocks.iter_blocks_by_flag(
            batches, _COUNTING_BLOCK_BYTES
        ):
            tokens, token_indices = tokenize(texts).distinct()
            counts = np.bincount(token_indices)
            yield pa.record_batch(
                {
                    "token": tokens.cast(pa.binary()),
                    "all": counts,
                    "chosen": counts * is_chosen,
                }
            )

    flagged_df = docs.select(
        blocks.to_utf8_bytes(text_col), lit(True) if condition is None else condition
    ).toDF("text", "is_chosen")
    partial_counts_df = flagged_df.mapInArrow(
        count_partition, "token binary, all long, chosen long"
    )
    return partial_counts_df.groupBy("token").agg(
        F.sum("all").alias("frequency"), F.sum("chosen").alias("chosen_frequency")
    )


def sum_over_tokens(
    texts: DataFrame,
    tokenize: Splitter,
    lookup_df: DataFrame,
    common_tokens: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Replace the ``text`` column with each value column of ``lookup_df``, summed over the text's tokens.

    ``lookup_df`` is a materialized table of ``token``, ``frequency`` and numeric value columns. Missing tokens add 0.
    At most ``common_tokens`` of its rows are broadcast; this limit does not affect the sums.
    """
    value_schema = lookup_df.drop("token", "frequency").schema
    common_table = _collect_frequent_tokens(lookup_df, common_tokens)
    hashes, hash_order = np.unique(
        blocks.hash_words(common_table["token"].combine_chunks()), return_index=True
    )
    common_table = common_table.take(hash_order)
    # Append a sentinel entry (empty token, zero values) for lookup misses.
    lookup_tokens = pa.concat_arrays(
        [
            *common_table["token"].cast(pa.large_binary()).chunks,
            pa.array([b""], pa.large_binary()),
        ]
    )
    lookup_values = [
        np.append(common_table[name].to_numpy(), 0) for name in value_schema.names
    ]

    def sum_common_tokens(block: Texts) -> list:
        tokens = tokenize(block)
        distinct_tokens, token_indices = tokens.distinct()
        candidate_indices = np.searchsorted(hashes, blocks.hash_words(distinct_tokens))
        lookup_indices = np.where(
            pc.equal(lookup_tokens.take(candidate_indices), distinct_tokens),
            candidate_indices,
            -1,
        )[token_indices]
        doc_token_keys, counts = np.unique(
            (tokens.owners() << 32 | token_indices)[lookup_indices < 0],
            return_counts=True,
        )
        rare_tokens = pa.StructArray.from_arrays(
            [distinct_tokens.take(doc_token_keys & 0xFFFFFFFF), counts],
            ["token", "occurrences"],
        )
        rare_lists = blocks.to_list_array(
            rare_tokens,
            np.searchsorted(doc_token_keys >> 32, np.arange(len(block) + 1)),
        )
        return [
            rare_lists,
            *(
                blocks.sum_segments(values[lookup_indices], tokens.bounds)
                for values in lookup_values
            ),
        ]

    partial_schema = f"rare array<struct<token: binary, occurrences: int>>, {value_schema.toNullable().toDDL()}"
    partial_sums_df = blocks.with_text_metrics(
        texts, "text", sum_common_tokens, partial_schema
    ).drop("text")
    # Materialize the row ids before using them as a join key, so a task retry cannot change them.
    partial_sums_df = scratch.stage(
        partial_sums_df.withColumn("row", monotonically_increasing_id())
    )
    rare_sums_df = (
        skew_join(
            partial_sums_df.select("row", inline("rare")),
            lookup_df.drop("frequency"),
            "token",
        )
        .groupBy("row")
        .agg(
            struct(
                *(
                    F.sum(col("occurrences") * col(name)).alias(name)
                    for name in value_schema.names
                )
            ).alias("rest")
        )
    )
    totals = {
        name: col(name) + coalesce(col("rest")[name], lit(0))
        for name in value_schema.names
    }
    return (
        partial_sums_df.join(rare_sums_df, "row", "left")
        .withColumns(totals)
        .drop("row", "rare", "rest")
    )


def _collect_frequent_tokens(lookup_df: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent short tokens, using a frequency histogram to avoid a sort."""
    candidates_df = lookup_df.filter(
        (col("frequency") > 1) & (length("token") <= _MAX_COMMON_TOKEN_BYTES)
    )
    bucket = floor(16 * log2("frequency"))
    buckets, bucket_sizes = (
        np.array(
            sorted(candidates_df.groupBy(bucket).count().collect(), reverse=True), int
        )
        .reshape(-1, 2)
        .T
    )
    return (
        candidates_df.filter(
            bucket > int(buckets[np.cumsum(bucket_sizes) > limit].max(initial=0))
        )
        .drop("frequency")
        .toArrow()
    )
