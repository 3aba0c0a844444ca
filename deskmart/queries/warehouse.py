"""Warehouse table jobs. Each job loads the raw feeds into a temporary warehouse and runs against it."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from deskmart.operators.billing import GROUP_COLUMNS
from deskmart.plans import governance, kpi_refresh, maintenance, visit_updates
from deskmart.plans.parallel import run_in_parallel
from deskmart.queries import inputs
from deskmart.sources import scratch
from deskmart.sources.feeds import read_feed
from deskmart.sources.published import PublishedTable
from deskmart.sources.warehouse import CUSTOMERS, DAY, EVENTS, VISITS, Table, Warehouse


def visits_in_date_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 5),
    last_day: date = date(2026, 1, 11),
    customer: str | None = None,
) -> DataFrame:
    """Return the visits in a date range, scanning only the matching date partitions."""
    visits = governance.read_date_range(
        _build_warehouse(spark, data_dir, VISITS), first_day, last_day, customer
    )
    return visits.select(
        "id_atencion", "id_cliente", "fecha_atencion", "estado", "valor_facturado"
    )


def apply_retention(
    spark: SparkSession, data_dir: str, today: date = date(2026, 3, 1)
) -> DataFrame:
    """Drop visit and event partitions older than two years and return daily row counts before and after."""
    warehouse = _build_warehouse(spark, data_dir, VISITS, EVENTS)

    def count_rows_per_day(count_column: str) -> DataFrame:
        visits, events = (
            warehouse.read(table)
            .groupBy(lit(table.name).alias("table_name"), col(DAY).alias("stored_day"))
            .count()
            for table in (VISITS, EVENTS)
        )
        return visits.union(events).withColumnRenamed("count", count_column)

    before = scratch.checkpoint(count_rows_per_day("rows_before"))
    for table in (VISITS, EVENTS):
        governance.drop_expired_partitions(warehouse, table, today)
    return (
        before.unionByName(count_rows_per_day("rows_after"), allowMissingColumns=True)
        .fillna(0)
        .groupBy("table_name", "stored_day")
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
        )
    )


def upsert_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected visits and return the resulting visits table."""
    warehouse = _build_warehouse(spark, data_dir, VISITS)
    _merge_updates(warehouse, data_dir)
    return warehouse.read(VISITS).drop(DAY)


def refresh_recurrence_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored recurrence KPI before the updates and after refreshing only the affected days."""
    warehouse = _build_warehouse(spark, data_dir, VISITS)
    kpi = PublishedTable(spark, warehouse.folder("kpis/recurrence"))
    kpi_refresh.refresh_recurrence(warehouse, kpi)
    before = kpi.read().toDF("fecha_proceso", "recurring_before")
    _merge_updates(warehouse, data_dir)
    kpi_refresh.refresh_recurrence(warehouse, kpi)
    return before.join(
        kpi.read().toDF("fecha_proceso", "recurring_after"), "fecha_proceso", "full"
    ).fillna(0)


def refresh_segment_value_after_updates(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the stored segment KPI before the updates and after an incremental refresh."""
    warehouse = _build_warehouse(spark, data_dir, VISITS, CUSTOMERS)
    kpi = PublishedTable(spark, warehouse.folder("kpis/segment_value"))
    kpi_refresh.refresh_segment_value(warehouse, kpi)
    before = kpi.read().selectExpr(*GROUP_COLUMNS, "total_facturado AS total_before")
    _merge_updates(warehouse, data_dir)
    kpi_refresh.refresh_segment_value(warehouse, kpi)
    after = kpi.read().selectExpr(
        *GROUP_COLUMNS,
        "total_facturado AS total_after",
        "promedio_score_crediticio AS score_after"
    )
    return before.join(after, list(GROUP_COLUMNS), "full")


def maintain_warehouse(
    spark: SparkSession, data_dir: str, today: date = date(2026, 3, 1)
) -> DataFrame:
    """Merge the updates, apply the two-year retention policy and return the three stored KPIs."""
    warehouse = _build_warehouse(spark, data_dir, VISITS, CUSTOMERS, EVENTS)
    maintenance.refresh_kpis(warehouse)
    return maintenance.maintain(
        warehouse, read_feed(spark, data_dir, "visit_updates"), today
    )


def _build_warehouse(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    readers = {
        VISITS.name: inputs.visits,
        CUSTOMERS.name: inputs.customers,
        EVENTS.name: inputs.events,
    }
    warehouse = Warehouse.temporary(spark)
    run_in_parallel(
        spark,
        *(
            partial(warehouse.replace, table, readers[table.name](spark, data_dir))
            for table in tables
        )
    )
    return warehouse


def _merge_updates(warehouse: Warehouse, data_dir: str) -> None:
    updates = read_feed(warehouse.spark, data_dir, "visit_updates")
    visit_updates.upsert_visits(warehouse, updates)
