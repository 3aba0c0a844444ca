"""App latency and error metrics, computed from typed events and the JSON detail of events and visits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
)

from deskmart.functions.cells import extract_json_number
from deskmart.functions.columns import prevent_inlining
from deskmart.functions.times import utc_day, utc_month
from deskmart.operators.gauge import band_count_aggregates
from deskmart.operators.ordering import exact_median
from deskmart.operators.skew import find_frequent_values
from deskmart.sources import scratch


def _extract_detail_number(field: str) -> Column:
    return extract_json_number(col("json_detalle"), field)


def platform_latency(events: DataFrame, *by: Column | str) -> DataFrame:
    """Compute the latency KPI per platform and event name. Nulls count toward the volume but not the mean."""
    return events.groupBy(*by, "plataforma", "event_name").agg(
        avg("latencia_ms").alias("latencia_promedio"),
        count("*").alias("volumen_eventos"),
    )


def hourly_platform_latency(events: DataFrame) -> DataFrame:
    """Compute the latency KPI per UTC hour from batch or streaming input. Events with no timestamp are dropped."""
    timestamped = events.withColumn(
        "fecha_evento", prevent_inlining(col("fecha_evento"))
    )
    hourly_stats = platform_latency(timestamped, F.window("fecha_evento", "1 hour"))
    return hourly_stats.select(
        col("window.start").alias("hour_start"),
        "plataforma",
        "event_name",
        "volumen_eventos",
        "latencia_promedio",
    )


def latency_percentiles(events: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p95 and p99 latency per platform and event name, with rank error at most n / ``accuracy``."""
    summaries = events.groupBy("plataforma", "event_name").agg(
        count("latencia_ms").alias("n_measured"),
        percentile_approx("latencia_ms", [0.5, 0.95, 0.99], accuracy).alias(
            "quantiles"
        ),
    )
    names = ("p50_ms", "p95_ms", "p99_ms")
    quantiles = {name: col("quantiles")[index] for index, name in enumerate(names)}
    return summaries.filter("n_measured > 0").withColumns(quantiles).drop("quantiles")


def heavy_hitter_customers(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find every customer with at least ``min_share`` of the events that have a customer id.

    Customers up to ``tolerance`` below that share may also be returned.
    """
    return find_frequent_values(events, "id_cliente", min_share, tolerance).toDF(
        "id_cliente", "n_events", "total_events"
    )


def daily_health(events: DataFrame) -> DataFrame:
    """Count events per platform, day and gauge band, with the mean latency for the day and the preceding week."""
    latency = col("latencia_ms")
    daily_stats = (
        events.withColumn("event_day", prevent_inlining(utc_day("fecha_evento")))
        .groupBy("plataforma", "event_day")
        .agg(
            *band_count_aggregates(latency),
            count(latency).alias("n"),
            F.sum(latency).alias("total"),
        )
        .filter("event_day IS NOT NULL AND n > 0")
    )
    window = (
        Window.partitionBy("plataforma")
        .orderBy(unix_date("event_day"))
        .rangeBetween(-7, -1)
    )
    means = {
        "mean_ms": expr("total / n"),
        "previous_week_ms": F.sum("total").over(window) / F.sum("n").over(window),
    }
    return daily_stats.withColumns(means).drop("n", "total")


def server_latency(
    df: DataFrame, by: Sequence[str] = ("plataforma",), field: str = "latencia_ms"
) -> DataFrame:
    """Compute the mean server-reported latency in ``json_detalle`` and count the rows that report one."""
    return (
        df.select(*by, _extract_detail_number(field).alias("latency"))
        .groupBy(*by)
        .agg(
            count("*").alias("n_events"),
            count("latency").alias("n_measured"),
            avg("latency").alias("latencia_promedio"),
        )
    )


def error_rates(events: DataFrame) -> DataFrame:
    """Compute the rate of 5xx status codes in ``json_detalle`` per platform and app version."""
    is_error = (col("code") >= 500) & (col("code") < 600)
    # Group by customer only for errors, so that all other events aggregate to one row per version.
    per_affected_customer = (
        events.withColumn("code", _extract_detail_number("status_code"))
        .groupBy(
            "plataforma",
            "version_app",
            when(is_error, col("id_cliente")).alias("victim"),
        )
        .agg(
            count("*").alias("n_events"),
            count("code").alias("n_coded"),
            count_if(is_error).alias("n_errors"),
        )
    )
    return per_affected_customer.groupBy("plataforma", "version_app").agg(
        *(F.sum(name).alias(name) for name in ("n_events", "n_coded", "n_errors")),
        try_divide(F.sum("n_errors"), F.sum("n_coded")).alias("error_rate"),
        count("victim").alias("customers_affected"),
    )


def channel_latency(visits: DataFrame) -> DataFrame:
    """Compute the mean and exact median latency from the visits' JSON detail, per intake channel and month."""
    group_key = struct(
        "canal_ingreso", utc_month("fecha_atencion").alias("visit_month")
    ).alias("group")
    histogram = scratch.checkpoint(
        visits.groupBy(
            group_key, _extract_detail_number("latencia_ms").alias("latency")
        ).count()
    )
    has_latency = col("latency").isNotNull()
    n_measured = F.sum(when(has_latency, col("count")).otherwise(0))
    means = histogram.groupBy("group").agg(
        F.sum("count").alias("n_visits"),
        n_measured.alias("n_measured"),
        try_divide(F.sum(col("latency") * col("count")), n_measured).alias("mean_ms"),
    )
    medians = exact_median(histogram.filter(has_latency), "group", "latency", "count")
    return means.join(medians, "group", "left").select(
        "group.*", "n_visits", "n_measured", "mean_ms", col("median").alias("median_ms")
    )
