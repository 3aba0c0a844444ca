"""Predicts a visit's service group using naive Bayes over the tokens in its detail text.

The model is a table with one row per observed (token, group) pair, so neither tokens nor groups need a size limit.
Most tokens are numbers and filler words that correlate with a group only by chance, so each token's weights are
shrunk towards zero by the fraction of the association that chance explains (James-Stein shrinkage).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    ln,
    log1p,
    monotonically_increasing_id,
    struct,
    substring,
)

from deskmart.functions.text import tokenize
from deskmart.operators.skew import skew_join
from deskmart.sources import scratch
from deskmart.sources.published import PublishedTable

# Weights are stored as integer multiples of this unit, so their sums do not depend on row order.
_WEIGHT_UNIT = 1e-9


def service_group() -> Column:
    """Return the first two characters of a visit's procedure code."""
    return substring("codigo_cups", 1, 2)


def _words() -> Column:
    # Deduplicate tokens within each visit, so one very long note cannot dominate its group.
    return array_distinct(tokenize("json_detalle"))


def fit(visits: DataFrame, model: PublishedTable) -> None:
    """Fit the model on ``visits`` and store ``(token, group, lift, prior)``.

    ``lift`` is the token's log-likelihood ratio for a group relative to any group in which it never occurred.
    ``prior`` is the log of the group's size relative to the majority group's.
    """
    # Append a null token to every visit to count the visits per group in the same pass.
    counts_df = scratch.stage(
        visits.select(
            service_group().alias("group"),
            explode(array_append(_words(), None)).alias("token"),
        )
        .filter("group IS NOT NULL")
        .groupBy("token", "group")
        .count()
    )
    group_sizes_df = scratch.stage(
        counts_df.filter("token IS NULL").select("group", col("count").alias("size"))
    )
    n_groups, n_visits, majority_row = group_sizes_df.agg(
        count("*"), F.sum("size"), F.max(struct("size", "group"))
    ).first()
    majority_size, majority_group = majority_row or (1, None)

    # "implied" extrapolates the token's rate in this group to a count over all visits.
    token_groups_df = skew_join(
        counts_df.filter("token IS NOT NULL"), group_sizes_df, "group"
    )
    token_groups_df = token_groups_df.withColumn(
        "implied", col("count") / col("size") * (n_visits or 0)
    )
    chi_square = F.sum(col("count") * col("implied")) / F.sum("count") - F.sum("count")
    degrees_of_freedom = max(n_groups - 1, 1)
    # The odds that the token's association is not due to chance, divided by its visit count.
    odds_df = token_groups_df.groupBy("token").agg(
        (greatest(chi_square / degrees_of_freedom - 1, lit(0)) / F.sum("count")).alias(
            "odds"
        )
    )
    weights_df = skew_join(token_groups_df, odds_df, "token").select(
        "token",
        "group",
        _quantize_weight(log1p(col("odds") * col("implied"))).alias("lift"),
        _quantize_weight(ln(col("size") / majority_size)).alias("prior"),
    )
    model.replace(weights_df, commonest=majority_group)


def predict(visits: DataFrame, model: PublishedTable) -> DataFrame:
    """Add ``predicted_group``, which is null only if the training set was empty."""
    version = model.current()
    majority_group = lit(version.notes["commonest"]).cast("string")
    indexed_df = scratch.stage(visits.withColumn("_row", monotonically_increasing_id()))
    tokens_df = indexed_df.select("_row", explode(_words()).alias("token"))
    # Groups with no positive lift cannot outscore the majority group, which scores at least 0.
    best_groups_df = (
        skew_join(tokens_df, model.read(version).filter("lift > 0"), "token")
        .groupBy("_row", "group")
        .agg((F.sum("lift") + F.max("prior")).alias("score"))
        .filter("score > 0")
        .groupBy("_row")
        .agg(F.max(struct("score", "group"))["group"].alias("predicted_group"))
    )
    predicted_group = coalesce("predicted_group", majority_group)
    return (
        indexed_df.join(best_groups_df, "_row", "left")
        .withColumn("predicted_group", predicted_group)
        .drop("_row")
    )


def accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of predictions and the fraction that match ``service_group``."""
    is_correct = col("service_group").eqNullSafe(col("predicted_group")).cast("double")
    return (
        predictions.agg(count("*").alias("n_visits"), avg(is_correct).alias("accuracy"))
        .first()
        .asDict()
    )


def _quantize_weight(weight: Column) -> Column:
    return F.round(weight / _WEIGHT_UNIT).cast("long")
