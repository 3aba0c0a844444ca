"""Reports that combine visit and customer data."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.operators import customers, recurrence
from deskmart.queries import inputs
from deskmart.sources import scratch
from deskmart.sources.feeds import read_feed


def enrich_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join visits to customer attributes, which are null for unknown customers."""
    visit_columns = [
        "id_atencion",
        "id_cliente",
        "fecha_atencion",
        "estado",
        "valor_facturado",
    ]
    joined = customers.enrich(
        inputs.visits(spark, data_dir).select(visit_columns),
        inputs.customers(spark, data_dir),
    )
    return joined.select(
        *visit_columns,
        "documento",
        "fecha_registro",
        "segmento",
        "ciudad",
        "score_crediticio"
    )


def orphan_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits excluded from the segment KPI for having no matching customer, with the likely cause."""
    visits = scratch.stage(
        inputs.visits(spark, data_dir).select(
            "id_atencion", "id_cliente", "valor_facturado"
        )
    )
    orphans = customers.find_orphan_visits(
        visits,
        inputs.customers(spark, data_dir),
        read_feed(spark, data_dir, "raw_customers"),
    )
    return orphans.select(*visits.columns, "cause")


def customer_visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's visit dates, with days since the previous visit and cumulative billing."""
    return customers.visit_history(inputs.visits(spark, data_dir))


def customer_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered and served customers per city and segment, with subtotals."""
    return customers.density(
        inputs.customers(spark, data_dir), inputs.visits(spark, data_dir)
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize billing, recurrence and app latency in one row per customer."""
    return customers.overview(
        inputs.customers(spark, data_dir),
        inputs.visits(spark, data_dir),
        inputs.events(spark, data_dir),
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked by shared identity documents, since separate ids can mask a person's recurrence."""
    return customers.resolve_identities(
        inputs.customers(spark, data_dir), inputs.visits(spark, data_dir)
    )


def recurrence_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recurrence KPI by id and by person, treating ids that share an identity document as one person."""
    visits = scratch.stage(
        inputs.visits(spark, data_dir).select(
            "id_cliente", "documento_cliente", "fecha_proceso"
        )
    )
    return recurrence.recurrence_by_person(
        visits, customers.resolve_identities(inputs.customers(spark, data_dir), visits)
    )
