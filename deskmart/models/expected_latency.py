"""Estimates the expected latency of each category of app event.

The model is a hierarchy of mean log latencies: global, then by event name, platform and app version.
Each mean is shrunk towards its parent's, more strongly for smaller samples, and an unseen category
falls back to its nearest known ancestor. Fitting is a single rollup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    ln,
    lower,
    size,
    trim,
)

from deskmart.functions.columns import prevent_inlining
from deskmart.operators.skew import skew_join
from deskmart.sources.published import PublishedTable

# Weight of the parent's mean in a child's estimate, as a pseudo-count of events.
_PRIOR_EVENTS = 5


def _hierarchy_keys() -> list[Column]:
    """Return the hierarchy key columns, trimmed and lowercased so formatting does not create new categories."""
    names = ("event_name", "plataforma", "version_app")
    return [coalesce(lower(trim(name)), lit("")).alias(name) for name in names]


def filter_valid_latency_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null timestamp and a positive latency."""
    for name in ("fecha_evento", "latencia_ms"):
        events = events.withColumn(name, prevent_inlining(col(name)))
    return events.filter("fecha_evento IS NOT NULL AND latencia_ms > 0")


def fit(events: DataFrame, model: PublishedTable) -> None:
    """Fit the model on the output of ``filter_valid_latency_events`` and store one row per hierarchy node."""
    log_latency_df = events.select(
        *_hierarchy_keys(), ln("latencia_ms").alias("log_ms")
    )
    key_cols = log_latency_df.columns[:-1]
    leaves_df = log_latency_df.groupBy(*key_cols).agg(
        count("*").alias("n"), F.sum("log_ms").alias("log_total")
    )
    nodes_df = leaves_df.rollup(*key_cols).agg(
        F.sum("n").alias("n"),
        F.round(F.sum("log_total") / F.sum("n"), 9).alias("log_mean"),
    )
    model.replace(
        nodes_df.select(array_compact(array(*key_cols)).alias("node"), "n", "log_mean")
    )


def predict(events: DataFrame, model: PublishedTable) -> DataFrame:
    """Add ``expected_ms``, which is null only if the training set was empty."""
    nodes_df = model.read()
    key_cols = _hierarchy_keys()
    estimates_df = events.withColumns(
        {"_path": array(*key_cols), "_estimate": lit(None).cast("double")}
    )
    root = nodes_df.filter(size("node") == 0).first()
    if root:
        estimates_df = estimates_df.withColumn("_estimate", lit(root["log_mean"]))
    for depth in range(1, len(key_cols) + 1):
        level_df = nodes_df.filter(size("node") == depth)
        smoothed_mean = expr(
            f"(n * log_mean + {_PRIOR_EVENTS} * _estimate) / (n + {_PRIOR_EVENTS})"
        )
        estimates_df = (
            skew_join(
                estimates_df.withColumn("node", F.slice("_path", 1, depth)),
                level_df,
                "node",
                "left",
            )
            .withColumn("_estimate", coalesce(smoothed_mean, "_estimate"))
            .drop(*nodes_df.columns)
        )
    return estimates_df.select(*events.columns, exp("_estimate").alias("expected_ms"))


def error(predictions: DataFrame) -> dict[str, float | None]:
    """Return the event count, the mean squared error of the log latency, and the log latency variance as a baseline."""
    metrics_df = predictions.selectExpr(
        "count(*) AS n_events",
        "avg(pow(ln(latencia_ms) - ln(expected_ms), 2)) AS mean_squared_log_error",
        "var_pop(ln(latencia_ms)) AS log_variance",
    )
    return metrics_df.first().asDict()
