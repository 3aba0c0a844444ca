"""Vocabulary building and model training on the landed visits and events."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deskmart.functions.times import start_of_day_literal
from deskmart.operators.vocabulary import summarize_token_ids
from deskmart.plans import indexing, modelling, training_text
from deskmart.plans.parallel import run_in_parallel
from deskmart.queries import inputs
from deskmart.queries.manuals import build_index
from deskmart.search.encoders import DEFAULT_ENCODER, Encoder
from deskmart.sources import scratch


def build_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the visit-detail vocabulary, assigning token IDs by earliest occurrence."""
    output_dir = output_dir or scratch.new_folder(spark, "text")
    return training_text.save_visit_vocabulary(
        inputs.visits(spark, data_dir), output_dir
    )


def encode_new_visits(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2026, 2, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Encode visits on or after ``cutoff`` with a vocabulary built from earlier visits, and count unknown tokens."""
    output_dir = output_dir or scratch.new_folder(spark, "text")
    visits = inputs.visits(spark, data_dir)
    before_cutoff = col("fecha_atencion") < start_of_day_literal(cutoff)
    training_text.save_visit_vocabulary(visits.filter(before_cutoff), output_dir)
    return summarize_token_ids(
        training_text.encode_visits(
            visits.filter(~before_cutoff), output_dir, output_dir
        )
    )


def run_summary(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = DEFAULT_ENCODER,
    output_dir: str | None = None,
) -> DataFrame:
    """Prepare the training text, rebuild the search index, and return both jobs' output counts in one row."""
    output_dir = output_dir or scratch.new_folder(spark, "run")
    visits = inputs.visits(spark, data_dir)
    customers = inputs.customers(spark, data_dir)
    training_data, index = run_in_parallel(
        spark,
        partial(
            training_text.encode_for_training, visits, customers, f"{output_dir}/text"
        ),
        partial(build_index, spark, data_dir, encoder, f"{output_dir}/index"),
    )
    counts = {
        "train_rows": training_data.train_rows,
        "val_rows": training_data.validation_rows,
        "vocab_size": training_data.vocabulary_size,
        "val_only_tokens": training_data.unknown_tokens().count(),
        "n_chunks": indexing.get_chunk_store(spark, index.root).read().count(),
        "n_vectors": index.chunks().count(),
    }
    return spark.range(1).select(
        [lit(count).cast("long").alias(name) for name, count in counts.items()]
    )


def classify_visit_text(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2026, 2, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Return the actual and predicted service group for each visit on or after ``cutoff``."""
    output_dir = output_dir or scratch.new_folder(spark, "service-groups")
    return modelling.classify_visits(
        inputs.visits(spark, data_dir), cutoff, output_dir
    ).predictions


def predict_customer_return(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2026, 1, 30),
    output_dir: str | None = None,
) -> DataFrame:
    """Return each known customer's probability of a visit in the 30 days from ``cutoff``, with the actual outcome."""
    output_dir = output_dir or scratch.new_folder(spark, "returns")
    return modelling.predict_returns(
        inputs.visits(spark, data_dir), cutoff, output_dir
    ).predictions


def expected_latency_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2026, 2, 15),
    output_dir: str | None = None,
) -> DataFrame:
    """Return the observed and predicted latency for each event on or after ``cutoff``."""
    output_dir = output_dir or scratch.new_folder(spark, "latencies")
    return modelling.predict_latencies(
        inputs.events(spark, data_dir), cutoff, output_dir
    ).predictions
