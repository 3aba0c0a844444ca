"""Customer recurrence over a trailing window of processing days.

A customer is recurring on day d if they have a visit on d and at least ``min_visits`` from d - ``window_days``
to d inclusive, regardless of status. Visits are pre-aggregated by customer and day before any window is applied,
so even the busiest customer's window partition has at most one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    trunc,
    unix_date,
)

from deskmart.functions.times import utc_day
from deskmart.operators.skew import skew_join
from deskmart.sources import scratch

WINDOW_DAYS = 30
MIN_VISITS = 2

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def customer_days(visits: DataFrame) -> DataFrame:
    """Count visits per customer and UTC processing day, returning ``(id_cliente, fecha_proceso, n_visits)``."""
    return (
        visits.filter(col("fecha_proceso").isNotNull())
        .groupBy("id_cliente", utc_day("fecha_proceso").alias("fecha_proceso"))
        .agg(count("*").alias("n_visits"))
    )


def mark_recurrence(
    daily_counts: DataFrame,
    window_days: int = WINDOW_DAYS,
    min_visits: int = MIN_VISITS,
) -> DataFrame:
    """Add the rolling visit count ``atenciones_30d`` and the ``recurs`` flag to the output of ``customer_days``."""
    window = (
        Window.partitionBy("id_cliente")
        .orderBy(unix_date("fecha_proceso"))
        .rangeBetween(-window_days, 0)
    )
    rolling_counts = daily_counts.withColumn(
        "atenciones_30d", F.sum("n_visits").over(window)
    )
    return rolling_counts.withColumn("recurs", col("atenciones_30d") >= min_visits)


def recurring_customers(
    visits: DataFrame, window_days: int = WINDOW_DAYS, min_visits: int = MIN_VISITS
) -> DataFrame:
    """Compute the recurrence KPI: the number of recurring customers per day. Days with none are omitted."""
    flagged = mark_recurrence(customer_days(visits), window_days, min_visits)
    return (
        flagged.filter("recurs")
        .groupBy("fecha_proceso")
        .agg(count("id_cliente").alias("clientes_recurrentes_30d"))
    )


def recurrence_deltas(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each day's recurrence KPI delta from applying signed ``customer_days`` changes to existing counts."""
    combined = existing.withColumn("n_before", col("n_visits")).unionByName(
        changes.withColumn("n_before", lit(0))
    )
    counts = combined.groupBy("id_cliente", "fecha_proceso").agg(
        F.sum("n_before").alias("n_before"), F.sum("n_visits").alias("n_after")
    )
    window = (
        Window.partitionBy("id_cliente")
        .orderBy(unix_date("fecha_proceso"))
        .rangeBetween(-WINDOW_DAYS, 0)
    )

    def is_recurring(count_col: str) -> Column:
        return (
            (col(count_col) > 0) & (F.sum(count_col).over(window) >= MIN_VISITS)
        ).cast("int")

    deltas = counts.filter("id_cliente IS NOT NULL").withColumn(
        "move", is_recurring("n_after") - is_recurring("n_before")
    )
    return deltas.groupBy("fecha_proceso").agg(
        F.sum("move").alias("clientes_recurrentes_30d")
    )


def with_rolling_count(visits: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Return each visit with its processing day and the customer's rolling visit count as of that day."""
    counts = mark_recurrence(customer_days(visits), window_days).drop(
        "n_visits", "recurs"
    )
    dated_visits = visits.withColumn("fecha_proceso", utc_day("fecha_proceso"))
    joined = skew_join(dated_visits, counts, ["id_cliente", "fecha_proceso"], "left")
    return joined.select(*visits.columns, "atenciones_30d")


def recurrence_rate(visits: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Compute recurring customers as a percentage of customers with a visit, per processing day."""
    return _aggregate_recurrence_rate(
        mark_recurrence(customer_days(visits), window_days), "fecha_proceso"
    )


def monthly_rate_by_segment(
    visits: DataFrame, customers: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute the percentage of each month's active customers who are recurring on at least one day, by segment.

    A customer counts once in each of their distinct segments. Unmatched customers fall in the null segment.
    """
    customer_months = (
        mark_recurrence(customer_days(visits), window_days)
        .groupBy("id_cliente", trunc("fecha_proceso", "month").alias("process_month"))
        .agg(bool_or("recurs").alias("recurs"))
    )
    segments = customers.select("id_cliente", "segmento").distinct()
    return _aggregate_recurrence_rate(
        customer_months.join(segments, "id_cliente", "left"),
        "segmento",
        "process_month",
    )


def _aggregate_recurrence_rate(customers: DataFrame, *group_cols: str) -> DataFrame:
    return (
        customers.groupBy(*group_cols)
        .agg(
            count("*").alias("active_customers"),
            count_if("recurs").alias("recurring_customers"),
        )
        .withColumn(
            "recurring_pct", 100 * col("recurring_customers") / col("active_customers")
        )
    )


def approximate_active_customers(
    visits: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute the rolling visit count and approximate distinct customer count for each day with a visit.

    Only one HyperLogLog sketch per day is shuffled; an exact count would shuffle every customer into 31 windows.
    """
    daily_sketches = visits.groupBy(utc_day("fecha_proceso").alias("day")).agg(
        count("*").alias("n_visits"),
        hll_sketch_agg("id_cliente", _SKETCH_BITS).alias("customers"),
    )
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(window_days))))
        .groupBy(date_add("day", "age").alias("fecha_proceso"))
        .agg(
            F.sum("n_visits").alias("visits_30d"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_30d"),
            F.min("age").alias("youngest"),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def recurrence_by_person(visits: DataFrame, identities: DataFrame) -> DataFrame:
    """Compare the recurrence KPI by customer id and by person, for each day with a recurring person.

    ``identities`` maps each customer id to its ``group_id``. A person can be recurring even if none of their ids
    is, and several recurring ids can belong to one person.
    """
    by_id = scratch.stage(mark_recurrence(customer_days(visits)).drop("atenciones_30d"))
    by_person = (
        by_id.join(identities, "id_cliente")
        .groupBy(col("group_id").alias("id_cliente"), "fecha_proceso")
        .agg(
            F.sum("n_visits").alias("n_visits"),
            count_if("recurs").alias("recurring_ids"),
        )
    )
    return (
        mark_recurrence(by_person)
        .filter("recurs")
        .groupBy("fecha_proceso")
        .agg(
            F.sum("recurring_ids").alias("recurring_ids"),
            count("*").alias("recurring_people"),
            count_if(col("recurring_ids") == 0).alias("hidden_people"),
        )
    )
