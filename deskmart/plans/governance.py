"""Warehouse governance policies: date-bounded reads, retention and a de-identified public view."""

import calendar
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskmart.operators.customers import deidentify_visits
from deskmart.plans import visit_updates
from deskmart.sources.warehouse import DAY, VISITS, Table, Warehouse

RETENTION_MONTHS = 24
PUBLIC_VISITS_TABLE = "atenciones_anonimas"
PUBLIC_VISITS_VIEW = "v_atenciones_publicas"


def read_date_range(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    customer: str | None = None,
    table: Table = VISITS,
) -> DataFrame:
    """Read an inclusive range of UTC dates, optionally filtered to one customer. Other partitions are pruned."""
    if start_date is None or end_date is None:
        raise ValueError(
            "Both ends of the date range are required; a full scan is not allowed here"
        )
    if start_date > end_date:
        raise ValueError(
            f"The range starts on {start_date}, after its end on {end_date}"
        )
    df = warehouse.read(table).filter(col(DAY).between(start_date, end_date))
    return df if customer is None else df.filter(col("id_cliente") == customer)


def retention_cutoff_date(today: date, months: int = RETENTION_MONTHS) -> date:
    """Subtract ``months`` from ``today``, clamping to the last day of the resulting month."""
    year, month = divmod(today.year * 12 + today.month - 1 - months, 12)
    return date(
        year, month + 1, min(today.day, calendar.monthrange(year, month + 1)[1])
    )


def drop_expired_partitions(
    warehouse: Warehouse, table: Table, today: date, months: int = RETENTION_MONTHS
) -> list[date]:
    """Drop the partitions older than ``months`` and return their dates. Rows with a null date are retained."""
    if months < 1:
        raise ValueError(f"Retention must be at least one month, not {months}")
    # Finish any interrupted merge first, or it could later restore an expired partition.
    visit_updates.finish_pending_merge(warehouse)
    expired_days = [
        day
        for day in warehouse.days(table)
        if day < retention_cutoff_date(today, months)
    ]
    if table == VISITS:
        visit_updates.remove_days(warehouse, expired_days)
    else:
        warehouse.drop_days(table, expired_days)
    return expired_days


def publish_public_visits(
    warehouse: Warehouse, visits: DataFrame, secret: str
) -> DataFrame:
    """Publish the visits with their identity document masked and pseudonymized.

    Computing the pseudonyms in the view would expose the secret in the view definition. They are
    materialized in a table instead, and the view only selects from it.
    """
    deidentified = deidentify_visits(visits, secret)
    table = Table(
        PUBLIC_VISITS_TABLE,
        "Visits with stand-ins for the identity document",
        deidentified.schema,
    )
    warehouse.replace(table, deidentified)
    view = warehouse.identifier(PUBLIC_VISITS_VIEW)
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {warehouse.identifier(table.name)}"
    )
    return warehouse.spark.table(view)
