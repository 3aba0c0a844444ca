"""State for the incrementally maintained recurrence KPI: visit counts per customer and processing day.

Changes are appended as signed deltas. The table is partitioned by week, so an update scans only the weeks within
30 days of it, while a micro-batch still writes few files. A published KPI records the counts version it was
computed from, and the next update builds on that version, ignoring anything an interrupted run has appended since.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc

from deskmart.functions.times import date_partition_filter
from deskmart.operators.recurrence import WINDOW_DAYS, recurrence_deltas
from deskmart.sources.published import PublishedTable

WEEK = "semana"


def get_counts_table(kpi_table: PublishedTable) -> PublishedTable:
    """Return the state table that holds a KPI's visit counts."""
    return PublishedTable(
        kpi_table.spark, f"{kpi_table.root}/visit_counts", partition_by=WEEK
    )


def add_to_recurrence(
    kpi_table: PublishedTable,
    deltas: DataFrame,
    start_anew: bool = False,
    **metadata: object,
) -> None:
    """Apply signed ``(id_cliente, fecha_proceso, n_visits)`` deltas and publish the updated KPI.

    If ``start_anew`` is set, ignore the existing state and build the KPI from the deltas alone.
    """
    counts = get_counts_table(kpi_table)
    base_version = (
        counts.create(_partition_by_week(deltas).schema)
        if start_anew
        else counts.version(kpi_table.current().notes["counts"])
    )
    new_version = counts.append(_partition_by_week(deltas), onto=base_version)
    new_counts = counts.read(new_version, slice(-1, None))
    totals = recurrence_deltas(
        filter_overlapping_counts(counts.read(base_version), new_counts), new_counts
    )
    if not start_anew:
        totals = (
            totals.union(kpi_table.read())
            .groupBy("fecha_proceso")
            .sum()
            .toDF(*totals.columns)
        )
    counts.compact(_sum_daily_counts)
    kpi_table.replace(
        totals.filter("clientes_recurrentes_30d > 0"),
        counts=counts.current().number,
        **metadata,
    )


def filter_overlapping_counts(
    existing_counts: DataFrame, new_counts: DataFrame
) -> DataFrame:
    """Return the existing counts that can share a rolling window with a new count for the same customer."""
    days = _expand_days_by_window(
        [day for (day,) in new_counts.select("fecha_proceso").distinct().collect()]
    )
    weeks = {day - timedelta(days=day.weekday()) for day in days}
    counts_in_range = existing_counts.filter(
        date_partition_filter(WEEK, weeks)
        & date_partition_filter("fecha_proceso", days)
    )
    return counts_in_range.join(
        new_counts.select("id_cliente"), "id_cliente", "left_semi"
    )


def _partition_by_week(counts: DataFrame) -> DataFrame:
    counts_with_week = counts.filter("n_visits != 0").withColumn(
        WEEK, trunc("fecha_proceso", "week")
    )
    return counts_with_week.hint("rebalance", WEEK).sortWithinPartitions(
        WEEK, "id_cliente"
    )


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return _partition_by_week(
        counts.groupBy("id_cliente", "fecha_proceso").agg(
            F.sum("n_visits").alias("n_visits")
        )
    )


def _expand_days_by_window(days: Collection[date]) -> set[date]:
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-WINDOW_DAYS, WINDOW_DAYS + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
