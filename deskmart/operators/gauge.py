"""Metrics for the dashboard's latency gauge, computed from the answering service's request timings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    struct,
    when,
)

from deskmart.functions.cells import is_finite
from deskmart.functions.times import format_iso_seconds, utc_day

# The gauge's scale in milliseconds, and the labels of its three bands.
EXCELLENT_MS = 300
ACCEPTABLE_MS = 800
FULL_SCALE_MS = 2000
EXCELLENT = "Excelente"
ACCEPTABLE = "Aceptable"
CRITICAL = "Crítico"
# The service aims to respond in under a second.
TARGET_MS = 1000


def assign_latency_bands(requests: DataFrame) -> DataFrame:
    """Return each request's latency band and gauge value. The band is assigned before rounding."""
    latency = coalesce(nanvl("latency_ms", lit(0.0)), lit(0.0))
    clamped = least(greatest(latency, lit(0.0)), lit(FULL_SCALE_MS))
    band = (
        when(clamped <= EXCELLENT_MS, EXCELLENT)
        .when(clamped <= ACCEPTABLE_MS, ACCEPTABLE)
        .otherwise(CRITICAL)
    )
    deduped = requests.select("request_id", "route", "latency_ms").distinct()
    return deduped.select(
        "request_id",
        "route",
        (floor(10 * clamped + 0.5) / 10).alias("gauge_ms"),
        band.alias("band"),
    )


def latest_latency(requests: DataFrame, *by: str) -> DataFrame:
    """Return the latest finished request with a finite latency per ``by`` group, for batch or streaming input.

    Without ``by``, the result always has one row, whose latency is 0 until a request has been measured.
    """
    latest = F.max(struct("finished_at", "request_id", "latency_ms")).alias("latest")
    return (
        requests.filter(is_finite(col("latency_ms")))
        .groupBy(*by)
        .agg(latest)
        .select(
            *by,
            "latest.request_id",
            coalesce(F.round("latest.latency_ms", 2), lit(0.0)).alias(
                "last_latency_ms"
            ),
            format_iso_seconds("latest.finished_at").alias("updated_at"),
        )
    )


def route_service_levels(
    requests: DataFrame, target_ms: float = TARGET_MS
) -> DataFrame:
    """Summarize measured requests per route and UTC day: band counts, mean latency and share within target."""
    latency = col("latency_ms")
    return (
        requests.filter(is_finite(latency))
        .distinct()
        .groupBy("route", utc_day("finished_at").alias("request_day"))
        .agg(
            *band_count_aggregates(latency),
            avg(latency).alias("mean_ms"),
            (count_if(latency < target_ms) / count("*")).alias("share_within_target"),
        )
    )


def band_count_aggregates(latency: Column) -> list[Column]:
    """Return aggregate expressions that count the latencies in each gauge band."""
    return [
        count_if(latency <= EXCELLENT_MS).alias("n_excellent"),
        count_if((latency > EXCELLENT_MS) & (latency <= ACCEPTABLE_MS)).alias(
            "n_acceptable"
        ),
        count_if(latency > ACCEPTABLE_MS).alias("n_critical"),
    ]
