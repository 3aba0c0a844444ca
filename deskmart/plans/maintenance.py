"""Routine maintenance of a loaded warehouse. Every step is idempotent, so an interrupted job can simply be rerun."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from deskmart.plans import governance, kpi_refresh, visit_updates
from deskmart.plans.parallel import run_in_parallel
from deskmart.sources.published import PublishedTable
from deskmart.sources.warehouse import EVENTS, VISITS, Warehouse

_REFRESHERS = {
    "recurrence": kpi_refresh.refresh_recurrence,
    "segment_value": kpi_refresh.refresh_segment_value,
    "platform_latency": kpi_refresh.refresh_platform_latency,
}


def maintain(
    warehouse: Warehouse,
    raw_updates: DataFrame,
    today: date,
    retention_months: int = governance.RETENTION_MONTHS,
) -> DataFrame:
    """Upsert visit updates, drop partitions older than ``retention_months``, and return the refreshed KPIs."""
    visit_updates.upsert_visits(warehouse, raw_updates)
    for table in (VISITS, EVENTS):
        governance.drop_expired_partitions(warehouse, table, today, retention_months)
    refresh_kpis(warehouse)
    return stored_kpis(warehouse)


def refresh_kpis(warehouse: Warehouse) -> None:
    """Refresh the warehouse's three materialized KPIs from its base tables."""
    steps = (
        partial(refresh, warehouse, _get_kpi_table(warehouse, name))
        for name, refresh in _REFRESHERS.items()
    )
    kpi_refresh.prepare(warehouse)
    run_in_parallel(warehouse.spark, *steps)


def stored_kpis(warehouse: Warehouse) -> DataFrame:
    """Return the union of the three materialized KPIs as ``(kpi, key_1, key_2, kpi_value)`` rows."""
    recurrence, segment_value, latency = (
        _get_kpi_table(warehouse, name).read() for name in _REFRESHERS
    )
    day = col("fecha_proceso").cast("string")
    customer_count = col("clientes_recurrentes_30d").cast("double")
    return (
        recurrence.select(
            lit("recurrencia_30d"), day, lit(None).cast("string"), customer_count
        )
        .union(
            segment_value.select(
                lit("valor_por_segmento"), "segmento", "ciudad", "total_facturado"
            )
        )
        .union(
            latency.select(
                lit("latencia_plataforma"),
                "plataforma",
                "event_name",
                "latencia_promedio",
            )
        )
        .toDF("kpi", "key_1", "key_2", "kpi_value")
    )


def _get_kpi_table(warehouse: Warehouse, name: str) -> PublishedTable:
    return PublishedTable(warehouse.spark, warehouse.folder(f"kpis/{name}"))
