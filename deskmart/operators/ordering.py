"""Global row numbering, shuffling and medians, without sorting a table or a group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from deskmart.functions.columns import array_literal
from deskmart.operators.sizing import estimate_task_count
from deskmart.sources import scratch

# monotonically_increasing_id() is the partition id followed by this many bits of row number.
_ROW_BITS = 33
_COPIES_PER_BLOCK = 10_000


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Number all rows from ``start`` in the given order, like ``row_number`` over an unpartitioned window.

    Each range partition numbers its own rows, offset by the row count of the preceding partitions.
    The sort is checkpointed because its range boundaries are nondeterministic. Spark sizes the partitions
    by bytes, unless ``tasks`` sets the partition count to parallelize expensive downstream work.
    """
    sorted_df = (
        df.repartitionByRange(tasks, *order_by).sortWithinPartitions(*order_by)
        if tasks
        else df.orderBy(*order_by)
    )
    indexed_df = scratch.checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    n_partitions = indexed_df.rdd.getNumPartitions()
    partition_sizes = (
        dict(indexed_df.groupBy(partition_id).count().collect())
        if n_partitions > 1
        else {}
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(n_partitions)), initial=start
        )
    )
    offset = array_literal(offsets, "array<bigint>")[partition_id]
    return indexed_df.withColumn(
        output_col, offset + col(output_col) % (1 << _ROW_BITS)
    )


def with_sort_order(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a report and add a 1-based row number as ``sort_order``."""
    numbered_df = with_global_row_number(report, order_by, "sort_order", start=1)
    return numbered_df.withColumn("sort_order", col("sort_order").cast("int"))


def seeded_shuffle(
    df: DataFrame, seed: int, output_col: str = "shuffle_position"
) -> DataFrame:
    """Assign positions 0 to n - 1 in a pseudorandom order that depends only on row content and ``seed``.

    Exact duplicates are distinguished by a copy number, so they are shuffled independently.
    """
    hashed_df = _number_duplicates(df).withColumn(
        "_draw", xxhash64(lit(seed), "_copy", *df.columns)
    )
    shuffled_df = with_global_row_number(
        hashed_df,
        ["_draw", "_copy", *df.columns],
        output_col,
        tasks=estimate_task_count(df),
    )
    return shuffled_df.drop("_draw", "_copy")


def _number_duplicates(df: DataFrame) -> DataFrame:
    # Count duplicates, then explode the counts back into rows. Heavily duplicated rows are first split into blocks
    # that are distributed across tasks. Checkpoint the counts so that each side of the union does not recompute them.
    row_counts = scratch.checkpoint(
        df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    )
    last_index = col("_copies") - 1
    blocks = row_counts.withColumn(
        "_first", explode(sequence(lit(0), last_index, lit(_COPIES_PER_BLOCK)))
    )
    overflow_blocks = blocks.filter("_first > 0").repartition(
        estimate_task_count(df), "_first", *df.columns
    )
    copy_indices = sequence(
        "_first", least(col("_first") + _COPIES_PER_BLOCK - 1, last_index)
    )
    distributed_blocks = blocks.filter("_first = 0").unionByName(overflow_blocks)
    return distributed_blocks.select(*df.columns, explode(copy_indices).alias("_copy"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key.

    Uses an aggregation rather than a window, so each task shuffles only one row per key, even for hot keys.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(max_by(values, order_by).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def exact_median(
    value_counts: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact ``median`` per group from the counts of its non-null values.

    Spark's ``median`` holds all of a group's distinct values in one task. This function range-partitions the
    groups instead, uses cumulative counts to find the partitions with the middle ranks, and searches only those.
    """
    partitioned_df = scratch.checkpoint(
        value_counts.repartitionByRange(group_col, value_col).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_col)
    partition_size = col("_size")
    cumulative_count = col("_through")
    lower_rank = expr("(_total + 1) div 2")
    upper_rank = expr("_total div 2 + 1")
    median_partitions = (
        partitioned_df.groupBy(group_col, "_slice")
        .agg(F.sum(count_col).alias("_size"))
        .withColumn("_total", F.sum(partition_size).over(group_window))
        .withColumn(
            "_through", F.sum(partition_size).over(group_window.orderBy("_slice"))
        )
        .filter(
            (cumulative_count >= lower_rank)
            & (cumulative_count - partition_size < upper_rank)
        )
    )
    partition_window = Window.partitionBy(group_col, "_slice").orderBy(value_col)
    return (
        partitioned_df.join(median_partitions, [group_col, "_slice"])
        .withColumn(
            "_through",
            cumulative_count - partition_size + F.sum(count_col).over(partition_window),
        )
        .filter(
            (cumulative_count >= lower_rank)
            & (cumulative_count - col(count_col) < upper_rank)
        )
        .groupBy(group_col)
        .agg(avg(value_col).alias("median"))
    )
