"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from deskmart.functions.columns import array_literal
from deskmart.operators.sizing import fits_broadcast, get_shuffle_partitions

# Keys with at least this share of the rows are salted, which limits them to several hundred. Milder skew is
# left to adaptive query execution, which splits oversized join partitions automatically.
HOT_KEY_SHARE = 0.002
# Salt buckets are hash-partitioned like any other key, so they must be small enough that collisions don't matter.
_SALT_BUCKETS_PER_TASK = 32


def find_frequent_values(
    df: DataFrame, value_col: Column | str, min_share: float, tolerance: float
) -> DataFrame:
    """Return approximate ``(value, count, total)`` for values with at least ``min_share`` of the non-null rows.

    Values more than ``tolerance`` below that share are excluded, and the count error is under half the tolerance.
    Fixed-size sketches avoid shuffling every value. They are merged in two stages so that no single task
    receives a sketch from every input partition.
    """
    # A sketch that tracks m items has a count error below 4 / m of the rows.
    max_items = math.ceil(4 / (tolerance / 2))
    threshold = min_share - tolerance / 2
    sketches = (
        df.select(value_col)
        .toDF("value")
        .filter("value IS NOT NULL")
        .withColumn("merger", spark_partition_id() % get_shuffle_partitions(df))
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items}) AS sketch"),
            F.count("*").alias("total"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {math.ceil(2 / threshold)})"
    return (
        sketches.groupBy(lit(True))
        .agg(expr(top_k_expr).alias("leaders"), F.sum("total").alias("total"))
        .select(inline("leaders").alias("value", "count"), "total")
        .filter(col("count") >= threshold * col("total"))
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    pieces: Column | None = None,
) -> DataFrame:
    """Compute ``facts.join(lookup, keys, how)``, handling skewed join keys in ``facts``.

    A small lookup is broadcast, so skew has no effect. Otherwise hot keys are detected in one pass and salted.
    Each gets salt buckets in proportion to its frequency, and its lookup rows are replicated to every bucket.
    To join the same facts repeatedly, pass the result of ``compute_salt_buckets`` as ``pieces``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies of the lookup rows")
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(lookup):
        return facts.join(lookup, keys, how)
    facts, lookup = _salt_join_inputs(
        facts,
        lookup,
        compute_salt_buckets(facts, *keys) if pieces is None else pieces,
        "_salt",
    )
    return facts.join(lookup, [*keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left ``skew_join`` where the join key may be skewed on either or both sides."""
    if how not in ("inner", "left"):
        raise ValueError(f"Expected an inner or left join, not {how}")
    if fits_broadcast(right):
        return left.join(right, key, how)
    n_buckets = _pieces(right, col(key))
    right, left = _salt_join_inputs(
        right.withColumn("_matched", lit(True)), left, n_buckets, "_piece"
    )
    # A salted key is known to have matches, so drop replicated left rows that only hit an empty salt bucket.
    joined = skew_join(left, right, [key, "_piece"], how).filter(
        col("_matched") | (n_buckets == 1)
    )
    return joined.drop("_piece", "_matched")


def compute_salt_buckets(facts: DataFrame, *keys: str) -> Column:
    """Compute, in one pass over ``facts``, the number of salt buckets ``skew_join`` uses for each join key."""
    # Equal keys have the same hash only if their types match. Null keys are hashed too, and may be hot.
    typed_keys = (
        col(key).try_cast(facts.schema[key].dataType.simpleString()) for key in keys
    )
    return _pieces(facts, xxhash64(*typed_keys))


def _pieces(df: DataFrame, key: Column) -> Column:
    """Return the number of salt buckets for each key in ``df``, which is 1 unless the key is hot."""
    total_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df)
    hot_keys = find_frequent_values(df, key, HOT_KEY_SHARE, HOT_KEY_SHARE / 2)
    entries = [
        {"key": value, "pieces": min(count, math.ceil(total_buckets * count / total))}
        for value, count, total in hot_keys.collect()
    ]
    entry_type = (
        f"struct<key: {hot_keys.schema['value'].dataType.simpleString()}, pieces: int>"
    )
    buckets_by_key = map_from_entries(array_literal(entries, f"array<{entry_type}>"))
    return coalesce(try_element_at(buckets_by_key, key), lit(1))


def _salt_join_inputs(
    skewed: DataFrame, other: DataFrame, pieces: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # Hashing the content spreads distinct rows, and the partition id spreads exact duplicates. Unlike a random
    # salt, both are deterministic across task retries.
    salt = pmod(F.hash(spark_partition_id(), "*"), pieces)
    return skewed.withColumn(salt_col, salt), other.withColumn(
        salt_col, explode(sequence(lit(0), pieces - 1))
    )
