"""Train each model on data before a cutoff date and evaluate it on the holdout period starting at that date.

Every job writes ``model``, ``predictions`` and ``report.json`` to its output directory.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskmart.functions.times import start_of_day_literal
from deskmart.models import customer_return, expected_latency, service_group
from deskmart.operators.recurrence import customer_days
from deskmart.operators.sizing import repartition_small_scan
from deskmart.sources import files, scratch
from deskmart.sources.outputs import write_output
from deskmart.sources.published import PublishedTable

logger = logging.getLogger(__name__)

Metrics = dict[str, float | None]


@dataclass(frozen=True)
class ModelResult:
    """A model's saved predictions for the holdout period and their evaluation metrics."""

    predictions: DataFrame
    report: Metrics


def classify_visits(visits: DataFrame, cutoff: date, output_dir: str) -> ModelResult:
    """Predict the service group of each visit on or after ``cutoff``."""
    model = PublishedTable(visits.sparkSession, f"{output_dir}/model")
    is_train = col("fecha_atencion") < start_of_day_literal(cutoff)
    service_group.fit(repartition_small_scan(visits.filter(is_train)), model)
    holdout = visits.filter(~is_train).select(
        "id_atencion",
        service_group.service_group().alias("service_group"),
        "json_detalle",
    )
    return _save_and_evaluate(
        service_group.predict(holdout, model).drop("json_detalle"),
        service_group.accuracy,
        output_dir,
    )


def predict_returns(visits: DataFrame, cutoff: date, output_dir: str) -> ModelResult:
    """Predict which customers seen before ``cutoff`` will return in the 30 days starting at that date."""
    model = PublishedTable(visits.sparkSession, f"{output_dir}/model")
    daily_counts = scratch.checkpoint(customer_days(visits))
    customer_return.fit(daily_counts, cutoff, model)
    return _save_and_evaluate(
        customer_return.predict(daily_counts, cutoff, model),
        customer_return.quality,
        output_dir,
    )


def predict_latencies(events: DataFrame, cutoff: date, output_dir: str) -> ModelResult:
    """Predict the expected latency of each event on or after ``cutoff`` and compare it with the actual latency."""
    model = PublishedTable(events.sparkSession, f"{output_dir}/model")
    events = expected_latency.filter_valid_latency_events(events)
    is_train = col("fecha_evento") < start_of_day_literal(cutoff)
    expected_latency.fit(events.filter(is_train), model)
    predictions = expected_latency.predict(events.filter(~is_train), model)
    return _save_and_evaluate(
        predictions.select("event_id", "latencia_ms", "expected_ms"),
        expected_latency.error,
        output_dir,
    )


def _save_and_evaluate(
    predictions: DataFrame, evaluate: Callable[[DataFrame], Metrics], output_dir: str
) -> ModelResult:
    spark = predictions.sparkSession
    saved_predictions = write_output(predictions, output_dir, "predictions")
    metrics = evaluate(saved_predictions)
    files.write_text(spark, f"{output_dir}/report.json", json.dumps(metrics))
    logger.info("%s: %s", output_dir, metrics)
    return ModelResult(saved_predictions, metrics)
