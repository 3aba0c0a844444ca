"""Streaming KPIs and monitors. Read their output with ``sinks.read_result``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from deskmart.operators import audit, billing, gauge, telemetry
from deskmart.operators.cleaning import clean_visits
from deskmart.operators.events import map_events
from deskmart.operators.recurrence import customer_days
from deskmart.operators.sizing import prefilter_by_changed_keys
from deskmart.plans.visit_counts import add_to_recurrence
from deskmart.sources import scratch
from deskmart.sources.outputs import write_output
from deskmart.sources.published import PublishedTable
from deskmart.streaming import sinks


def start_latest_latency(
    requests: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Track the latest latency per route. The state holds one row per route, which late data never overwrites."""
    latest = gauge.latest_latency(requests, "route")
    return sinks.start_upserting(
        latest, ["route"], output_dir, trigger_interval, state_partitions
    )


def start_platform_latency(
    raw_events: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain the latency KPI per hour, platform and event name."""
    hourly_latency = telemetry.hourly_platform_latency(map_events(raw_events))
    return sinks.start_upserting(
        hourly_latency,
        ["hour_start", "plataforma", "event_name"],
        output_dir,
        trigger_interval,
        state_partitions,
    )


def start_unanswered_share(
    audit_log: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Track the share of unanswered questions over 24-hour windows that slide every 6 hours."""
    return sinks.start_upserting(
        audit.sliding_unanswered_rate(audit_log),
        ["window_start"],
        output_dir,
        trigger_interval,
        state_partitions,
    )


def start_segment_value(
    raw_visits: DataFrame,
    customers: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the segment KPI against a static customer table, which is read once at startup.

    A stream cannot aggregate before a join, so a stream-static join would skew all of a walk-in account's visits
    onto one task. Instead, each micro-batch is aggregated as a static DataFrame and merged into the stored totals.
    """
    profiles = write_output(
        billing.build_customer_profiles(customers), output_dir, "customer_profiles"
    )

    def merge_batch(
        batch_df: DataFrame, batch_id: int, kpi_table: PublishedTable
    ) -> None:
        with scratch.cached(batch_df):
            # Materialize the cache so Spark has the size statistics to decide whether to broadcast the batch.
            batch_df.count()
            batch_totals = billing.segment_totals_from_profiles(
                batch_df, prefilter_by_changed_keys(profiles, batch_df, "id_cliente")
            )
            totals = billing.merge_totals(
                batch_totals.union(kpi_table.read().select(batch_totals.columns))
            )
            kpi_table.replace(billing.with_segment_value(totals), batch_id=batch_id)

    visits = (
        clean_visits(raw_visits)
        .filter(billing.has_status())
        .select("id_cliente", "estado", "valor_facturado")
    )
    schema_df = billing.with_segment_value(billing.segment_totals(visits, customers))
    return sinks.start_incremental_merge(
        visits, schema_df, merge_batch, output_dir, trigger_interval
    )


def start_recurrence(
    raw_visits: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the recurrence KPI, correcting already published days when late visits arrive.

    Each micro-batch recomputes only its own customers, within 30 days of its dates; see ``plans.visit_counts``.
    """

    def merge_batch(
        batch_df: DataFrame, batch_id: int, kpi_table: PublishedTable
    ) -> None:
        add_to_recurrence(
            kpi_table,
            customer_days(batch_df),
            start_anew=batch_id == 0,
            batch_id=batch_id,
        )

    visits = clean_visits(raw_visits).select("id_cliente", "fecha_proceso")
    schema_df = customer_days(visits).select(
        "fecha_proceso", col("n_visits").alias("clientes_recurrentes_30d")
    )
    return sinks.start_incremental_merge(
        visits, schema_df, merge_batch, output_dir, trigger_interval
    )
