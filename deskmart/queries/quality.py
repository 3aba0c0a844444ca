"""Data quality reports on the raw feeds: dropped rows, lost values and double counting."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deskmart import schemas
from deskmart.functions.cells import is_missing
from deskmart.operators import billing, quality
from deskmart.queries import inputs
from deskmart.sources.feeds import feed_path, read_feed


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and values lost during cleaning for each column of the two CSV exports."""
    feed_schemas = {"raw_visits": schemas.VISITS, "raw_customers": schemas.CUSTOMERS}
    return _union_table_reports(
        {
            feed: quality.profile_column_losses(
                read_feed(spark, data_dir, feed), schema
            )
            for feed, schema in feed_schemas.items()
        }
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate visit, customer and event IDs, and whether their rows are identical or conflicting."""
    reports = {
        feed: quality.find_duplicate_keys(
            read_feed(spark, data_dir, feed).filter(~is_missing(key)), key
        )
        for feed, key in (
            ("raw_visits", "id_atencion"),
            ("raw_customers", "id_cliente"),
        )
    }
    reports["raw_events"] = quality.find_duplicate_keys(
        read_feed(spark, data_dir, "raw_events"), "id_evento"
    )
    return _union_table_reports(reports)


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw billed amounts with the segment KPI."""
    return billing.reconcile_billing(
        read_feed(spark, data_dir, "raw_visits"), inputs.customers(spark, data_dir)
    )


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field completeness per app version. The schema is inferred from the files to include new fields."""
    return quality.profile_field_completeness(
        spark.read.parquet(feed_path(data_dir, "raw_events")), "version_app"
    )


def _union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    labelled_reports = (
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )
    return reduce(DataFrame.union, labelled_reports)
