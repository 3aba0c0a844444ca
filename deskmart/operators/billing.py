"""Completed billing by customer segment and city.

Results match an inner join of completed visits to customers on customer id: orphan visits are dropped,
duplicate customer rows fan out their visits, and the mean credit score is weighted by visits. The row-level
join is never materialized. Both sides are pre-aggregated per customer and the aggregates are multiplied, so
neither a walk-in account nor a heavily duplicated customer row can skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    try_divide,
    upper,
    when,
)

from deskmart import schemas
from deskmart.functions.cells import parse_number
from deskmart.functions.text import strip
from deskmart.functions.times import utc_month
from deskmart.operators.cleaning import rejection_reason

COMPLETED = "COMPLETADO"
GROUP_COLUMNS = ("segmento", "ciudad")
# Sums over visit-customer pairs, used to derive the KPI. They are additive across batches of visits.
TOTAL_COLUMNS = ("n_pairs", "n_amounts", "amount", "n_scores", "score")


def has_status(status: str = COMPLETED) -> Column:
    """Check whether a visit's stripped, upper-cased status equals ``status``."""
    return upper(strip("estado")) == status


def segment_totals(
    visits: DataFrame,
    customers: DataFrame,
    by: Sequence[str] = (),
    status: str = COMPLETED,
) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` grouped by segment, city and the visit columns in ``by``."""
    return segment_totals_from_profiles(
        visits, build_customer_profiles(customers), by, status
    )


def build_customer_profiles(customers: DataFrame) -> DataFrame:
    """Pre-aggregate customer row counts and credit scores by id, segment and city."""
    return customers.groupBy("id_cliente", *GROUP_COLUMNS).agg(
        count("*").alias("copies"),
        count("score_crediticio").alias("scores"),
        F.sum(col("score_crediticio").cast("double")).alias("score"),
    )


def segment_totals_from_profiles(
    visits: DataFrame,
    profiles: DataFrame,
    by: Sequence[str] = (),
    status: str = COMPLETED,
) -> DataFrame:
    """Compute ``segment_totals`` from ``build_customer_profiles`` output, which is reusable across visit batches."""
    visit_totals = (
        visits.filter(has_status(status))
        .groupBy("id_cliente", *by)
        .agg(
            count("*").alias("visits"),
            count("valor_facturado").alias("amounts"),
            F.sum("valor_facturado").alias("amount"),
        )
    )
    return (
        visit_totals.join(profiles, "id_cliente")
        .groupBy(*by, *GROUP_COLUMNS)
        .agg(
            expr("sum(visits * copies)").alias("n_pairs"),
            expr("sum(amounts * copies)").alias("n_amounts"),
            expr("sum(amount * copies)").alias("amount"),
            expr("sum(scores * visits)").alias("n_scores"),
            expr("sum(score * visits)").alias("score"),
        )
    )


def merge_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum ``TOTAL_COLUMNS`` and compute ``extra_aggs`` per group, dropping groups with no remaining pairs."""
    return (
        totals.groupBy(*GROUP_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS), *extra_aggs)
        .filter("n_pairs > 0")
    )


def with_segment_value(totals: DataFrame) -> DataFrame:
    """Add the two KPI measures derived from ``TOTAL_COLUMNS``. Each is null when no pair has a value for it."""
    return totals.withColumns(
        {
            "total_facturado": when(col("n_amounts") > 0, col("amount")),
            "promedio_score_crediticio": try_divide("score", "n_scores"),
        }
    )


def value_by_segment(
    visits: DataFrame, customers: DataFrame, status: str = COMPLETED
) -> DataFrame:
    """Compute the segment KPI: billed total and visit-weighted mean credit score per segment and city."""
    return with_segment_value(segment_totals(visits, customers, status=status)).drop(
        *TOTAL_COLUMNS
    )


def top_cities(visits: DataFrame, customers: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` cities by completed billing per month and segment, with their share of the total."""
    billed = visits.filter(col("valor_facturado").isNotNull()).withColumn(
        "visit_month", utc_month("fecha_atencion")
    )
    city_totals = segment_totals(billed, customers, by=["visit_month"]).withColumn(
        "total_facturado", F.round("amount", 2)
    )
    group_keys = ["visit_month", "segmento"]
    # Round again so that offsetting totals sum to exactly zero.
    monthly_totals = city_totals.groupBy(group_keys).agg(
        F.round(F.sum("total_facturado"), 2).alias("segment_total")
    )
    rank = row_number().over(
        Window.partitionBy(group_keys).orderBy(desc("total_facturado"), "ciudad")
    )
    share = try_divide("total_facturado", "segment_total").alias("billing_share")
    top_ranked = city_totals.withColumn("city_rank", rank).filter(
        col("city_rank") <= top_n
    )
    return top_ranked.join(monthly_totals, group_keys).select(
        *group_keys, "city_rank", "ciudad", "total_facturado", share
    )


def reconcile_billing(raw_visits: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile raw visits with the segment KPI by outcome: excluded (by reason), counted once or multiplied."""
    drop_reason = coalesce(
        rejection_reason(raw_visits, schemas.VISITS),
        when(~has_status(), "not_completed"),
    )
    per_customer = (
        raw_visits.withColumn("lost_as", drop_reason)
        .groupBy(
            "lost_as",
            when(col("lost_as").isNull(), upper("id_cliente")).alias("id_cliente"),
        )
        .agg(
            count("*").alias("n_rows"),
            F.sum(coalesce(parse_number(col("valor_facturado")), lit(0.0))).alias(
                "amount"
            ),
        )
    )
    n_matches = col("copies")
    match_status = (
        when(n_matches.isNull(), "orphan")
        .when(n_matches > 1, "multiplied")
        .otherwise("counted_once")
    )
    return (
        per_customer.join(
            customers.groupBy("id_cliente").agg(count("*").alias("copies")),
            "id_cliente",
            "left",
        )
        .groupBy(coalesce("lost_as", match_status).alias("outcome"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("amount").alias("raw_amount"),
            F.sum(coalesce(col("amount") * n_matches, lit(0.0))).alias("kpi_amount"),
        )
    )
