"""Latency and error reports for the apps and the question-answering service."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.operators import gauge, telemetry
from deskmart.operators.cleaning import clean_visits
from deskmart.operators.sizing import repartition_small_scan
from deskmart.plans import dashboard
from deskmart.queries import inputs
from deskmart.sources import scratch
from deskmart.sources.feeds import read_feed


def kpi_json_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean server latency per platform from the events' JSON detail."""
    return telemetry.server_latency(
        repartition_small_scan(read_feed(spark, data_dir, "raw_events"))
    )


def platform_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each platform's daily latency with the gauge bands and its mean over the previous seven days."""
    return telemetry.daily_health(inputs.events(spark, data_dir))


def error_rate_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the server error rate and affected customer count per platform and app version."""
    return telemetry.error_rates(
        repartition_small_scan(read_feed(spark, data_dir, "raw_events"))
    )


def visit_telemetry_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and exact median latency per intake channel and month from the visits' JSON detail."""
    visits = clean_visits(
        repartition_small_scan(read_feed(spark, data_dir, "raw_visits")),
        keep_case=["json_detalle"],
    )
    return telemetry.channel_latency(visits)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per platform and event name."""
    return telemetry.latency_percentiles(inputs.events(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers with at least 0.5% of all app events that have a customer ID."""
    return telemetry.heavy_hitter_customers(inputs.events(spark, data_dir))


def latency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request to one of the gauge's latency bands."""
    return gauge.assign_latency_bands(read_feed(spark, data_dir, "api_requests"))


def latest_request_latency(
    spark: SparkSession, data_dir: str, dashboard_dir: str | None = None
) -> DataFrame:
    """Publish the latest request's latency to the dashboard gauge."""
    requests = read_feed(spark, data_dir, "api_requests")
    return dashboard.publish_latest_latency(
        requests, dashboard_dir or scratch.new_folder(spark, "dashboard")
    )


def route_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each route's daily compliance with the one-second SLO; the gauge shows only the latest request."""
    return gauge.route_service_levels(read_feed(spark, data_dir, "api_requests"))
