"""The three core KPIs, their variants, and their snapshots and materialized tables."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from deskmart.functions.times import format_iso_seconds
from deskmart.operators import billing, recurrence, telemetry
from deskmart.operators.ordering import with_sort_order
from deskmart.plans import kpi_views, snapshots
from deskmart.queries import inputs
from deskmart.sources import scratch

# Request times: the initial request, one second before its snapshot expires, and exactly at expiry.
SNAPSHOT_REQUESTS = (
    datetime(2026, 3, 1, 0, 0, 0, tzinfo=UTC),
    datetime(2026, 3, 1, 0, 59, 59, tzinfo=UTC),
    datetime(2026, 3, 1, 1, 0, 0, tzinfo=UTC),
)


def kpi_recurrence_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each processing day's active customers with at least two visits in the trailing 30 days."""
    kpi = recurrence.recurring_customers(inputs.visits(spark, data_dir))
    return with_sort_order(
        kpi_views.as_session_view(kpi, kpi_views.RECURRENCE_VIEW), "fecha_proceso"
    )


def kpi_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total billing and visit-weighted mean credit score of completed visits per segment and city."""
    kpi = billing.value_by_segment(
        inputs.visits(spark, data_dir), inputs.customers(spark, data_dir)
    )
    return with_sort_order(
        kpi_views.as_session_view(kpi, kpi_views.SEGMENT_VALUE_VIEW),
        *billing.GROUP_COLUMNS
    )


def kpi_platform_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency and event count per platform and event name, ranked by descending latency."""
    kpi = telemetry.platform_latency(inputs.events(spark, data_dir))
    view = kpi_views.as_session_view(kpi, kpi_views.PLATFORM_LATENCY_VIEW)
    return with_sort_order(view, desc("latencia_promedio"), "plataforma", "event_name")


def kpi_recurrence_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of recurring customers per processing day."""
    return recurrence.recurrence_rate(inputs.visits(spark, data_dir))


def rolling_visit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with its customer's rolling 30-day visit count."""
    visits = inputs.visits(spark, data_dir).select(
        "id_atencion", "id_cliente", "fecha_proceso"
    )
    # Visits are read twice, for the counts and for the output rows. Stage them so cleaning runs only once.
    return recurrence.with_rolling_count(scratch.stage(visits))


def recurrence_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly recurrence rate per customer segment."""
    return recurrence.monthly_rate_by_segment(
        inputs.visits(spark, data_dir), inputs.customers(spark, data_dir)
    )


def approx_active_customers_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count for each trailing 30-day window."""
    return recurrence.approximate_active_customers(inputs.visits(spark, data_dir))


def top_cities_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities by completed-visit billing for each month and segment."""
    return billing.top_cities(
        inputs.visits(spark, data_dir), inputs.customers(spark, data_dir)
    )


def kpi_recurrence_snapshot(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[datetime] = SNAPSHOT_REQUESTS,
    kpi_dir: str | None = None,
) -> DataFrame:
    """Return the recurrence snapshot served at each request time. Snapshots have a one-hour TTL."""
    kpi_dir = kpi_dir or scratch.new_folder(spark, "kpis")
    read_visits = partial(inputs.visits, spark, data_dir)
    responses = [
        snapshots.serve_recurrence(spark, kpi_dir, read_visits, requested_at).select(
            format_iso_seconds(lit(requested_at)).alias("requested_at"), "*"
        )
        for requested_at in requests
    ]
    return reduce(DataFrame.union, responses)


def materialize_kpis(
    spark: SparkSession, data_dir: str, kpi_dir: str | None = None
) -> DataFrame:
    """Materialize the segment and latency KPIs as tables, then read them back and return their union."""
    kpi_dir = kpi_dir or scratch.new_folder(spark, "kpis")
    kpis = {
        "valor_por_segmento": billing.value_by_segment(
            inputs.visits(spark, data_dir), inputs.customers(spark, data_dir)
        ),
        "latencia_plataforma": telemetry.platform_latency(
            inputs.events(spark, data_dir)
        ),
    }
    snapshots.materialize(spark, kpis, kpi_dir)

    def read_with_common_schema(name: str, *columns: str) -> DataFrame:
        kpi_df = snapshots.read_kpi(spark, kpi_dir, name)
        return kpi_df.select(lit(name), *columns).toDF(
            "kpi", "key_1", "key_2", "total", "mean"
        )

    segment_value = read_with_common_schema(
        "valor_por_segmento",
        "segmento",
        "ciudad",
        "total_facturado",
        "promedio_score_crediticio",
    )
    return segment_value.union(
        read_with_common_schema(
            "latencia_plataforma",
            "plataforma",
            "event_name",
            "volumen_eventos",
            "latencia_promedio",
        )
    )
