"""Predicts whether a customer will return within 30 days, using logistic regression on their visit history.

To avoid leakage, the model never sees visits on or after the prediction date. Training uses a cutoff 30 days
earlier, with labels taken from the last 30 days of the history.
"""

import math
from datetime import date, timedelta

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, exp, expr, lit

from deskmart.sources import scratch
from deskmart.sources.published import PublishedTable

HORIZON_DAYS = 30

# Each feature is ln(1 + x) of one of these, rounded to one decimal. "age" is the days from a visit to the cutoff.
FEATURES = {
    "visit_days": "count_if(age > 0)",
    "visit_days_last_30": "count_if(age BETWEEN 1 AND 30)",
    "visit_days_last_120": "count_if(age BETWEEN 1 AND 120)",
    "days_since_last_visit": "min(if(age > 0, age, NULL))",
}


def build_customer_features(customer_days: DataFrame, cutoff: date) -> DataFrame:
    """Build the features and ``returned`` label for each customer seen in ``customer_days`` before ``cutoff``."""
    return (
        customer_days.withColumn("age", datediff(lit(cutoff), "fecha_proceso"))
        .groupBy("id_cliente")
        .agg(
            expr("sum(if(age > 0, n_visits, 0))").alias("n_past_visits"),
            expr(f"bool_or(age <= 0 AND age > -{HORIZON_DAYS})").alias("returned"),
            array(
                *(
                    expr(f"round(log1p({agg_expr}), 1)")
                    for agg_expr in FEATURES.values()
                )
            ).alias("features"),
        )
        .filter("n_past_visits > 0")
    )


def fit(customer_days: DataFrame, cutoff: date, model: PublishedTable) -> None:
    """Fit the model on ``customer_days`` before ``cutoff`` and store the coefficients."""
    # Rounded features have low cardinality, so the optimizer iterates over a small weighted table.
    training_df = scratch.checkpoint(
        build_customer_features(customer_days, cutoff - timedelta(HORIZON_DAYS))
        .groupBy("features", col("returned").cast("double").alias("label"))
        .count()
    )
    class_counts = dict(training_df.groupBy("label").sum("count").collect())
    if len(class_counts) == 2:
        estimator = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4)
        fitted_model = estimator.fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        intercept, coefficients = (
            fitted_model.intercept,
            fitted_model.coefficients.toArray().tolist(),
        )
    else:
        # With fewer than two classes, fall back to an intercept-only model using the smoothed base rate.
        intercept, coefficients = math.log(
            (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
        ), [0.0] * len(FEATURES)
    # Round away floating-point noise that depends on the order in which the partitions were summed.
    terms = {
        "term": ["intercept", *FEATURES],
        "coefficient": [round(value, 6) for value in (intercept, *coefficients)],
    }
    model.replace(
        customer_days.sparkSession.createDataFrame(pa.table(terms)),
        cutoff=cutoff.isoformat(),
    )


def predict(customer_days: DataFrame, cutoff: date, model: PublishedTable) -> DataFrame:
    """Return ``(id_cliente, n_past_visits, returned, return_probability)`` for the 30 days starting at ``cutoff``."""
    coefficients = dict(model.read().collect())
    log_odds = coefficients["intercept"] + sum(
        coefficients[name] * col("features")[index]
        for index, name in enumerate(FEATURES)
    )
    return (
        build_customer_features(customer_days, cutoff)
        .withColumn("return_probability", 1 / (1 + exp(-log_odds)))
        .drop("features")
    )


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return the customer count, ROC AUC (from probabilities rounded into 10,001 bins) and Brier score."""
    label = col("returned").cast("double")
    bins_df = predictions.groupBy(F.round("return_probability", 4).alias("level")).agg(
        F.sum(label).alias("came"),
        F.sum(1 - label).alias("left"),
        F.sum((col("return_probability") - label) ** 2).alias("error"),
    )
    negatives_below = F.sum("left").over(Window.orderBy("level")) - col("left") / 2
    metrics_df = bins_df.withColumn("outranked", negatives_below).selectExpr(
        "bigint(coalesce(sum(came + left), 0)) AS n_customers",
        "try_divide(sum(came * outranked), sum(came) * sum(left)) AS auc",
        "try_divide(sum(error), sum(came + left)) AS brier_score",
    )
    return metrics_df.first().asDict()
