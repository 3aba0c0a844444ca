"""Build vocabulary tables and encode texts as arrays of token ids."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    posexplode,
    size,
    transform,
    when,
)

from deskmart.functions.text import tokenize
from deskmart.operators.ordering import with_global_row_number
from deskmart.operators.token_lookup import look_up_tokens

UNKNOWN_TOKEN, UNKNOWN_ID = "<unk>", 0
TRAIN, VALIDATION = "train", "val"


def with_train_val_split(
    shuffled: DataFrame, train_share: float, position_col: str = "shuffle_position"
) -> DataFrame:
    """Label exactly the first floor(``train_share`` * n) positions as ``train`` and the rest as ``val``."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    n_train = math.floor(train_share * shuffled.count())
    return shuffled.withColumn(
        "split", when(col(position_col) < n_train, TRAIN).otherwise(VALIDATION)
    )


def fit_vocabulary(
    texts: DataFrame, text_col: str, position_col: str, weight: Column | None = None
) -> DataFrame:
    """Build a ``(token, token_id, occurrences)`` vocabulary, with ids from 1 by first occurrence and ``<unk>`` as 0.

    Texts are ordered by ``position_col``, which must hold unique integers, and each is counted ``weight`` times.
    Token frequency does not affect the ids, and no tokens are dropped.
    """
    # Encode (text position, token position) as one number so that the minimum uses hash rather than sort aggregation.
    stride = 1 + (texts.agg(F.max(octet_length(text_col))).first()[0] or 0)
    token_stats = (
        texts.select("*", posexplode(tokenize(text_col)).alias("_place", "token"))
        .groupBy("token")
        .agg(
            F.min(col(position_col).cast("long") * stride + col("_place")).alias(
                "_first"
            ),
            (count("*") if weight is None else F.sum(weight)).alias("occurrences"),
        )
    )
    indexed_tokens = with_global_row_number(
        token_stats, ["_first"], "token_id", start=UNKNOWN_ID + 1
    )
    unknown_row = texts.sparkSession.range(1, numPartitions=1).select(
        lit(UNKNOWN_TOKEN), lit(UNKNOWN_ID), lit(0)
    )
    return indexed_tokens.select("token", "token_id", "occurrences").union(unknown_row)


def encode(texts: DataFrame, text_col: str, vocabulary: DataFrame) -> DataFrame:
    """Add ``token_ids``, mapping out-of-vocabulary tokens to 0. Sequences are not padded or truncated."""
    with_ids = look_up_tokens(
        texts, tokenize(text_col), vocabulary, "token_id", frequency="occurrences"
    )
    token_ids = transform(
        "token_id", lambda token_id: coalesce(token_id, lit(UNKNOWN_ID))
    )
    return with_ids.withColumn("token_ids", token_ids).drop("token_id")


def summarize_token_ids(encoded: DataFrame) -> DataFrame:
    """Format ``token_ids`` as a space-separated string and add ``n_tokens`` and ``n_unknown``."""
    n_tokens = size("token_ids")
    return encoded.withColumns(
        {
            "token_ids": array_join("token_ids", " "),
            "n_tokens": n_tokens,
            "n_unknown": n_tokens - size(array_remove("token_ids", UNKNOWN_ID)),
        }
    )
