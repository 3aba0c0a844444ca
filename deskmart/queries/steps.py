"""Individual pipeline steps, each applied to a full feed to inspect its effect on real data.

Type conversions return the raw value alongside the converted value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col
from pyspark.sql.types import StringType

from deskmart import schemas
from deskmart.functions import cells, text, times
from deskmart.operators import (
    answers,
    billing,
    cleaning,
    customers,
    events,
    ordering,
    recurrence,
    vocabulary,
)
from deskmart.operators.sizing import repartition_small_scan
from deskmart.queries import inputs
from deskmart.search import exact
from deskmart.search.encoders import DEFAULT_ENCODER, Encoder, embed
from deskmart.sources.feeds import read_feed


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw visits with any missing value, leaving the remaining rows unchanged."""
    return cleaning.drop_incomplete(read_feed(spark, data_dir, "raw_visits"))


def upper_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase all string columns in the raw customer feed."""
    return cleaning.uppercase_strings(read_feed(spark, data_dir, "raw_customers"))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project and cast the visit updates to the visit table's schema."""
    return cleaning.conform_to_schema(
        read_feed(spark, data_dir, "visit_updates"), schemas.VISITS
    )


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested event fields, using underscores so the column names need no quoting in SQL."""
    return events.flatten(read_feed(spark, data_dir, "raw_events"), separator="_")


def map_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw events to the event table's eight-column schema."""
    return inputs.events(spark, data_dir)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw and parsed timestamp."""
    parsed_ts = times.parse_time(col("event_ts")).alias("fecha_evento")
    return read_feed(spark, data_dir, "raw_events").select(
        "id_evento", "event_ts", parsed_ts
    )


def truncate_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's raw processing timestamp and the UTC date used for recurrence."""
    day = times.utc_day(times.parse_time(col("fecha_proceso"))).alias("process_day")
    return read_feed(spark, data_dir, "raw_visits").select(
        "id_atencion", "fecha_proceso", day
    )


def coerce_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw billed amount and its value parsed as a double."""
    amount = cells.parse_number(col("valor_facturado")).alias("amount")
    return read_feed(spark, data_dir, "raw_visits").select(
        "id_atencion", "valor_facturado", amount
    )


def coerce_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw credit score and its value parsed as an integer."""
    score = cells.parse_whole_number(col("score_crediticio")).alias("score")
    return read_feed(spark, data_dir, "raw_customers").select(
        "id_cliente", "score_crediticio", score
    )


def normalize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each event's nested metadata to the JSON string the warehouse would store."""
    metadata_json = cleaning.cast_or_null(
        col("metadata"), schemas.RAW_EVENTS["metadata"].dataType, StringType()
    )
    return read_feed(spark, data_dir, "raw_events").select(
        "id_evento", cells.coalesce_empty_json(metadata_json).alias("metadata")
    )


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to completed visits, ignoring whitespace around the status."""
    return inputs.visits(spark, data_dir).filter(billing.has_status())


def filter_recurring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-day rows counted by the recurrence KPI."""
    customer_days = recurrence.mark_recurrence(
        recurrence.customer_days(inputs.visits(spark, data_dir))
    )
    return customer_days.filter("recurs").select(
        "id_cliente", "fecha_proceso", "atenciones_30d"
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join completed visits to customers, producing the rows the segment KPI aggregates."""
    visits = filter_status(spark, data_dir).select(
        "id_cliente", "id_atencion", "valor_facturado"
    )
    profiles = inputs.customers(spark, data_dir).select(
        "id_cliente", *billing.GROUP_COLUMNS, "score_crediticio"
    )
    return customers.enrich(visits, profiles, how="inner")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each visit's detail and return the tokens as a space-separated string."""
    tokens = array_join(text.tokenize("json_detalle"), " ").alias("tokens")
    return inputs.visits(spark, data_dir).select("id_atencion", tokens)


def train_val_split(
    spark: SparkSession, data_dir: str, train_share: float = 0.95, seed: int = 42
) -> DataFrame:
    """Return each visit's position in a seeded shuffle and its assignment in an exact train/validation split."""
    shuffled = ordering.seeded_shuffle(
        inputs.visits(spark, data_dir).select("id_atencion"), seed
    )
    return vocabulary.with_train_val_split(shuffled, train_share)


def embed_text(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Re-embed the indexed chunks with ``encoder``."""
    chunks = repartition_small_scan(
        read_feed(spark, data_dir, "kb_index").select("chunk_id", "texto")
    )
    return embed(chunks, "texto", encoder).drop("texto")


def distance_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search hits within the distance cutoff, with the chunk text used to build answers."""
    index = read_feed(spark, data_dir, "kb_index")
    hits = answers.within_cutoff(
        exact.nearest_chunks(inputs.questions(spark, data_dir), index)
    )
    return exact.attach_chunks(hits, index, "texto").select(*hits.columns, "texto")


def truncate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each logged question for use as a graph label."""
    label = text.truncate(col("pregunta"), answers.LABEL_LENGTH, "…").alias("label")
    return read_feed(spark, data_dir, "ask_audit").select("audit_id", label)


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's timestamp as the ISO 8601 string used by the gauge and the audit log."""
    return read_feed(spark, data_dir, "api_requests").select(
        "request_id", times.format_iso_seconds("finished_at").alias("ts")
    )
