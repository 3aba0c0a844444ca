"""Incrementally refresh stored KPIs as updates are merged into the visit table and old partitions expire.

Each stored KPI records how many journal entries it reflects, and a refresh applies only the later ones.
Refreshes are therefore idempotent, and the next refresh catches up on any that were missed. A KPI is computed
in full if it has never been stored or its source tables have since been reloaded.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from deskmart.functions.times import date_partition_filter, utc_day
from deskmart.operators import billing
from deskmart.operators.recurrence import customer_days
from deskmart.operators.sizing import prefilter_by_changed_keys
from deskmart.plans.visit_counts import add_to_recurrence
from deskmart.plans.visit_updates import read_changed_rows, finish_pending_merge
from deskmart.sources import scratch
from deskmart.sources.published import PublishedTable
from deskmart.sources.warehouse import (
    CUSTOMERS,
    DAY,
    EVENTS,
    NULL_DAY_PARTITION,
    VISITS,
    Table,
    Warehouse,
)

# A total this many times smaller than its gross amount has lost too much precision to cancellation and is recomputed.
_MAX_CANCELLATION = 1e6
_LATENCY_GROUP = ("plataforma", "event_name")


def prepare(warehouse: Warehouse) -> None:
    """Register the tables and finish any interrupted merge, so that refreshes can run concurrently."""
    for table in (VISITS, CUSTOMERS, EVENTS):
        warehouse.create(table)
    finish_pending_merge(warehouse)


def refresh_recurrence(warehouse: Warehouse, kpi: PublishedTable) -> None:
    """Refresh recurrence for changed customers only, within 30 days of each change, without reading the visit table."""

    def full_refresh(**metadata: object) -> None:
        add_to_recurrence(
            kpi, customer_days(warehouse.read(VISITS)), start_anew=True, **metadata
        )

    def incremental_refresh(changes: DataFrame, **metadata: object) -> None:
        grouped = changes.groupBy(
            "id_cliente", utc_day("fecha_proceso").alias("fecha_proceso")
        )
        add_to_recurrence(
            kpi,
            grouped.agg(F.sum("sign").alias("n_visits")).dropna(subset="fecha_proceso"),
            **metadata,
        )

    _refresh_if_stale(warehouse, kpi, [VISITS], full_refresh, incremental_refresh)


def refresh_segment_value(warehouse: Warehouse, kpi: PublishedTable) -> None:
    """Update the segment totals with the visits inserted and deleted by new merges, without reading the others."""

    def full_refresh(**metadata: object) -> None:
        totals = billing.segment_totals(
            warehouse.read(VISITS), warehouse.read(CUSTOMERS)
        )
        kpi.replace(billing.with_segment_value(totals), **metadata)

    def incremental_refresh(changes: DataFrame, **metadata: object) -> None:
        affected_customers = prefilter_by_changed_keys(
            warehouse.read(CUSTOMERS), changes, "id_cliente"
        )
        change_totals = billing.segment_totals(changes, affected_customers, by=["sign"])
        deltas = change_totals.selectExpr(
            *billing.GROUP_COLUMNS,
            *(f"sign * {name} AS {name}" for name in billing.TOTAL_COLUMNS),
        )
        combined = kpi.read().select(deltas.columns).union(deltas)
        totals = scratch.checkpoint(
            billing.merge_totals(combined, F.sum(F.abs("amount")).alias("gross"))
        )
        imprecise_totals = totals.filter(
            f"n_amounts > 0 AND NOT gross / {_MAX_CANCELLATION} - abs(amount) <= 0"
        )
        if imprecise_totals.isEmpty():
            kpi.replace(billing.with_segment_value(totals.drop("gross")), **metadata)
        else:
            full_refresh(**metadata)

    _refresh_if_stale(
        warehouse, kpi, [VISITS, CUSTOMERS], full_refresh, incremental_refresh
    )


def refresh_platform_latency(warehouse: Warehouse, kpi: PublishedTable) -> None:
    """Roll up the latency KPI from daily sums. A load scans only its changed partitions, and an expiry scans none."""
    daily_sums = PublishedTable(kpi.spark, f"{kpi.root}/daily")
    load_id = warehouse.load_id(EVENTS)
    sums_version = daily_sums.current()
    kpi_version = kpi.current()
    if sums_version is None or sums_version.notes["load"] != load_id:
        _refresh_daily_sums(
            warehouse,
            daily_sums,
            sums_version.notes.get("signatures", {}) if sums_version else {},
            load_id,
        )
    days = warehouse.days(EVENTS)
    metadata = {"load": load_id, "days": [day.isoformat() for day in days]}
    if kpi_version is None or kpi_version.notes != metadata:
        grouped = (
            daily_sums.read()
            .filter(date_partition_filter(DAY, days) | col(DAY).isNull())
            .groupBy(*_LATENCY_GROUP)
        )
        mean = try_divide(F.sum("total"), F.sum("measured"))
        kpi.replace(
            grouped.agg(
                mean.alias("latencia_promedio"), F.sum("all").alias("volumen_eventos")
            ),
            **metadata,
        )


def _refresh_daily_sums(
    warehouse: Warehouse,
    daily_sums: PublishedTable,
    known: dict[str, int],
    load_id: str | None,
) -> None:
    """Republish the daily sums, reusing those of partitions whose file signatures still match ``known``."""

    def in_partitions(days: Collection[str]) -> Column:
        matches_day = col(DAY).cast("string").isin(sorted(days))
        return (
            matches_day | col(DAY).isNull()
            if NULL_DAY_PARTITION in days
            else matches_day
        )

    signatures = warehouse.day_signatures(EVENTS)
    unchanged = {
        day for day, signature in signatures.items() if known.get(day) == signature
    }
    aggs = (
        F.sum("latencia_ms").alias("total"),
        count("latencia_ms").alias("measured"),
        count("*").alias("all"),
    )
    df = (
        warehouse.read(EVENTS)
        .filter(in_partitions(signatures.keys() - unchanged))
        .groupBy(DAY, *_LATENCY_GROUP)
        .agg(*aggs)
    )
    if unchanged:
        df = df.unionByName(daily_sums.read().filter(in_partitions(unchanged)))
    daily_sums.replace(df, load=load_id, signatures=signatures)


def _refresh_if_stale(
    warehouse: Warehouse,
    kpi: PublishedTable,
    source_tables: Collection[Table],
    full_refresh: Callable[..., None],
    incremental_refresh: Callable[..., None],
) -> None:
    """Call ``full_refresh`` or ``incremental_refresh`` with the new metadata, unless the KPI is up to date."""
    n_entries = finish_pending_merge(warehouse)
    load_ids = {table.name: warehouse.load_id(table) for table in source_tables}
    kpi_version = kpi.current()
    if kpi_version is None or kpi_version.notes["loads"] != load_ids:
        full_refresh(loads=load_ids, entries=n_entries)
    elif kpi_version.notes["entries"] < n_entries:
        incremental_refresh(
            read_changed_rows(
                warehouse, range(kpi_version.notes["entries"] + 1, n_entries + 1)
            ),
            loads=load_ids,
            entries=n_entries,
        )
