"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from deskmart.operators import recurrence, telemetry
from deskmart.queries import inputs
from deskmart.queries.catalog import QUERIES

PLAIN_REPORTS = [
    "approx_active_customers_30d",
    "approx_latency_percentiles",
    "audit_citation_stats",
    "billing_reconciliation",
    "customer_density",
    "customer_overview",
    "customer_visit_history",
    "enrich_visits",
    "error_rate_by_version",
    "index_citation_coverage",
    "kpi_json_latency",
    "kpi_recurrence_rate",
    "platform_health_daily",
    "recurrence_by_segment",
    "repeated_key_report",
    "stale_index_report",
    "top_cities_by_segment",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_latency_kpi_prunes_scan_to_three_columns(spark, small_data, plan_of):
    plan = plan_of(
        telemetry.platform_latency(inputs.events(spark, small_data)), "formatted"
    )
    assert (
        "ReadSchema: struct<tipo_evento:string,plataforma:string,latencia_ms:string>"
        in plan
    )


def test_parsing_expressions_are_not_duplicated(spark, small_data, plan_of):
    assert (
        plan_of(recurrence.recurring_customers(inputs.visits(spark, small_data))).count(
            "RLIKE"
        )
        == 2
    )
    assert (
        plan_of(QUERIES["error_rate_by_version"](spark, small_data)).count("from_json")
        == 1
    )
