"""Materialized KPI snapshots, so that readers do not have to scan the base tables."""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deskmart.functions.times import format_iso_seconds, format_utc_midnight
from deskmart.operators.recurrence import recurring_customers
from deskmart.plans.kpi_views import RECURRENCE_VIEW
from deskmart.plans.parallel import run_in_parallel
from deskmart.sources.published import PublishedTable

MAX_AGE = timedelta(hours=1)


def materialize(
    spark: SparkSession,
    kpis: Mapping[str, DataFrame],
    root: str,
    now: datetime | None = None,
) -> None:
    """Write each KPI to its own table under ``root``, adding a ``computed_at`` column.

    The previous snapshot is replaced only after the write completes.
    """
    now = (now or datetime.now(UTC)).astimezone(UTC)

    def write_snapshot(name: str) -> None:
        table = PublishedTable(spark, f"{root}/{name}")
        table.replace(
            kpis[name].withColumn("computed_at", lit(now)), computed_at=now.isoformat()
        )

    run_in_parallel(spark, *(partial(write_snapshot, name) for name in kpis))


def read_kpi(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a KPI snapshot without checking its freshness."""
    return PublishedTable(spark, f"{root}/{name}").read()


def get_or_refresh_kpi(
    spark: SparkSession,
    root: str,
    name: str,
    compute: Callable[[], DataFrame],
    now: datetime | None = None,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Return a KPI snapshot, first refreshing it with ``compute`` if it is missing or at least ``max_age`` old."""
    now = (now or datetime.now(UTC)).astimezone(UTC)
    current_version = PublishedTable(spark, f"{root}/{name}").current()
    if (
        current_version is None
        or now - datetime.fromisoformat(current_version.notes["computed_at"]) >= max_age
    ):
        materialize(spark, {name: compute()}, root, now)
    return read_kpi(spark, root, name)


def serve_recurrence(
    spark: SparkSession,
    root: str,
    read_visits: Callable[[], DataFrame],
    now: datetime | None = None,
) -> DataFrame:
    """Return the recurrence KPI in dashboard format. Visits are read only if the snapshot is missing or stale."""
    snapshot = get_or_refresh_kpi(
        spark, root, RECURRENCE_VIEW, lambda: recurring_customers(read_visits()), now
    )
    return snapshot.orderBy("fecha_proceso").select(
        format_utc_midnight(col("fecha_proceso")).alias("fecha_proceso"),
        "clientes_recurrentes_30d",
        lit(RECURRENCE_VIEW).alias("vista"),
        format_iso_seconds("computed_at").alias("cached_at"),
    )
