"""Test model quality on held-out data and model behaviour on edge cases."""

import json
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import avg, ln, mode

from deskmart.models.service_group import service_group
from deskmart.operators.cleaning import clean_visits
from deskmart.operators.events import map_events
from deskmart.plans import modelling
from deskmart.queries import inputs
from tests.comparison import assert_rows, rows_of
from tests.samples import event, create_feed_df, visit

FEBRUARY = date(2026, 2, 1)


def test_service_group_accuracy_beats_majority_baseline_by_20_points(
    spark, small_data, tmp_path
):
    visits_df = inputs.visits(spark, small_data)
    result = modelling.classify_visits(visits_df, FEBRUARY, str(tmp_path))
    majority_class = (
        visits_df.filter("fecha_atencion < '2026-02-01'")
        .agg(mode(service_group()))
        .first()[0]
    )
    _, actual, predicted = map(np.array, zip(*result.predictions.collect()))
    assert result.report["accuracy"] == pytest.approx((actual == predicted).mean())
    assert result.report["accuracy"] >= (actual == majority_class).mean() + 0.2
    assert json.loads((tmp_path / "report.json").read_text()) == result.report


def test_return_model_meets_quality_thresholds_without_data_leakage(
    spark, small_data, tmp_path
):
    visits_df = inputs.visits(spark, small_data)
    cutoff = date(2026, 1, 30)
    result = modelling.predict_returns(visits_df, cutoff, str(tmp_path / "all"))
    _, _, returned, probability = map(np.array, zip(*result.predictions.collect()))
    auc = (np.sign(probability[returned, None] - probability[~returned]).mean() + 1) / 2
    assert auc >= 0.7 and result.report["auc"] == pytest.approx(auc, abs=1e-3)
    assert result.report["brier_score"] < returned.var()

    history_only_result = modelling.predict_returns(
        visits_df.filter("fecha_proceso < '2026-01-30'").repartition(5),
        cutoff,
        str(tmp_path / "past"),
    )
    assert rows_of(history_only_result.predictions.drop("returned")) == rows_of(
        result.predictions.drop("returned")
    )


def test_return_window_is_30_days_and_short_history_predicts_50_percent(
    spark, tmp_path
):
    second_visit_dates = {
        "a": "2026-01-30",
        "b": "2026-02-28",
        "c": "2026-03-01",
        "d": "2026-01-29",
    }
    rows = [
        visit(1, customer_id, day)
        for customer_id, second_date in second_visit_dates.items()
        for day in ("2026-01-29", second_date)
    ] + [visit(1, "new", "2026-02-02")]
    result = modelling.predict_returns(
        clean_visits(create_feed_df(spark, "raw_visits", rows)),
        date(2026, 1, 30),
        str(tmp_path),
    )
    assert_rows(
        result.predictions,
        [
            ("A", 1, True, 0.5),
            ("B", 1, True, 0.5),
            ("C", 1, False, 0.5),
            ("D", 2, False, 0.5),
        ],
    )


def test_latency_model_error_is_at_most_60_percent_of_baseline(
    spark, small_data, tmp_path
):
    events_df = inputs.events(spark, small_data)
    result = modelling.predict_latencies(events_df, date(2026, 2, 15), str(tmp_path))
    mean_log_latency = (
        events_df.filter("fecha_evento < '2026-02-15' AND latencia_ms > 0")
        .agg(avg(ln("latencia_ms")))
        .first()[0]
    )
    log_actual, log_predicted = np.log(
        [row[1:] for row in result.predictions.collect()]
    ).T
    assert result.report["mean_squared_log_error"] == pytest.approx(
        np.square(log_actual - log_predicted).mean()
    )
    assert (
        result.report["mean_squared_log_error"]
        <= 0.6 * np.square(log_actual - mean_log_latency).mean()
    )
