"""Build training data from visit detail text: a vocabulary and shuffled train/validation splits of token ids."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, explode

from deskmart.functions.text import tokenize
from deskmart.operators.cleaning import clean_customers, clean_visits
from deskmart.operators.customers import enrich
from deskmart.operators.ordering import seeded_shuffle, with_global_row_number
from deskmart.operators.sizing import fits_broadcast, estimate_task_count
from deskmart.operators.skew import skew_join
from deskmart.operators.vocabulary import (
    TRAIN,
    VALIDATION,
    encode,
    fit_vocabulary,
    with_train_val_split,
)
from deskmart.sources import exports, scratch
from deskmart.sources.outputs import write_output

logger = logging.getLogger(__name__)

TEXT_COLUMN = "json_detalle"
# Subdirectories that these jobs write under their output directory.
VOCABULARY = "vocabulary"
ENCODED = "encoded"
REJECTED = "rejected"


@dataclass(frozen=True)
class TrainingText:
    """The saved outputs of ``prepare_training_text`` and their row counts."""

    encoded: DataFrame
    vocabulary: DataFrame
    train_rows: int
    validation_rows: int
    vocabulary_size: int

    def unknown_tokens(self, text_column: str = TEXT_COLUMN) -> DataFrame:
        """Return the distinct out-of-vocabulary tokens in the validation split."""
        validation_df = self.encoded.filter(col("split") == VALIDATION)
        tokens = validation_df.select(
            explode(tokenize(text_column)).alias("token")
        ).distinct()
        return (
            tokens.join(self.vocabulary, "token", "left")
            .filter("token_id IS NULL")
            .select("token")
        )


def prepare_training_text(
    spark: SparkSession,
    visits_path: str,
    customers_path: str,
    output_dir: str,
    text_column: str = TEXT_COLUMN,
    train_share: float = 0.95,
    seed: int = 42,
) -> TrainingText:
    """Clean the two CSV exports and run ``encode_for_training``. Malformed rows are written to ``rejected``."""
    with (
        scratch.cached(exports.scan_csv(spark, visits_path)) as visits,
        scratch.cached(exports.scan_csv(spark, customers_path)) as customers,
    ):
        write_output(
            exports.unparsed_rows(visits).union(exports.unparsed_rows(customers)),
            output_dir,
            REJECTED,
        )
        cleaned = clean_visits(exports.parsed_rows(visits)), clean_customers(
            exports.parsed_rows(customers)
        )
        return encode_for_training(*cleaned, output_dir, text_column, train_share, seed)


def encode_for_training(
    visits: DataFrame,
    customers: DataFrame,
    output_dir: str,
    text_column: str = TEXT_COLUMN,
    train_share: float = 0.95,
    seed: int = 42,
) -> TrainingText:
    """Write ``vocabulary`` and ``encoded`` (partitioned by ``split``) to ``output_dir``, overwriting both.

    Visits are joined to their customers, shuffled and split. The vocabulary is fitted on the training split only,
    so the validation split shows how a model handles out-of-vocabulary tokens.
    """
    if text_column not in visits.columns + customers.columns:
        raise ValueError(f"The exports have no text column {text_column!r}")
    # After column pruning and staging, customers fit in a broadcast far more often than the CSV size suggests.
    lookup = scratch.stage(_select_columns(customers, "id_cliente", text_column))
    if text_column in visits.columns and not fits_broadcast(lookup):
        # The lookup adds no columns, so only duplicate join keys can affect the result of the left join.
        lookup = scratch.stage(_find_duplicate_customers(lookup))
    joined = enrich(visits, lookup)
    dataset = with_train_val_split(
        seeded_shuffle(_select_columns(joined, "id_atencion", text_column), seed),
        train_share,
    )

    fitted_vocab = fit_vocabulary(
        dataset.filter(col("split") == TRAIN), text_column, "shuffle_position"
    )
    # Use observations to collect row counts during the writes.
    vocab_obs = Observation()
    split_obs = Observation()
    vocabulary = write_output(
        fitted_vocab.observe(vocab_obs, count("*").alias("count")),
        output_dir,
        VOCABULARY,
    )
    split_counts = (
        count_if(col("split") == split).alias(split) for split in (TRAIN, VALIDATION)
    )
    with_token_ids = encode(dataset, text_column, vocabulary).observe(
        split_obs, *split_counts
    )
    encoded = write_output(with_token_ids, output_dir, ENCODED, partition_by="split")

    result = TrainingText(
        encoded,
        vocabulary,
        split_obs.get[TRAIN],
        split_obs.get[VALIDATION],
        vocab_obs.get["count"],
    )
    logger.info(
        "%d training rows, %d validation rows, %d tokens",
        result.train_rows,
        result.validation_rows,
        result.vocabulary_size,
    )
    return result


def save_visit_vocabulary(visits: DataFrame, output_dir: str) -> DataFrame:
    """Fit and save a vocabulary of the visit details, assigning token ids in chronological order of first use."""
    sort_columns = ["fecha_atencion", "id_atencion", TEXT_COLUMN]
    # Range partitioning cannot spread exact duplicates across tasks, so aggregate them into counts first.
    texts = with_global_row_number(
        visits.groupBy(sort_columns).count(),
        sort_columns,
        "position",
        tasks=estimate_task_count(visits),
    )
    return write_output(
        fit_vocabulary(texts, TEXT_COLUMN, "position", col("count")),
        output_dir,
        VOCABULARY,
    )


def encode_visits(visits: DataFrame, vocabulary_dir: str, output_dir: str) -> DataFrame:
    """Encode visits with the vocabulary saved in ``vocabulary_dir`` and write ``(id_atencion, token_ids)``."""
    vocabulary = visits.sparkSession.read.parquet(f"{vocabulary_dir}/{VOCABULARY}")
    encoded = encode(visits.select("id_atencion", TEXT_COLUMN), TEXT_COLUMN, vocabulary)
    return write_output(encoded.drop(TEXT_COLUMN), output_dir, ENCODED)


def _find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return all rows whose customer id appears more than once."""
    duplicate_ids = (
        customers.groupBy("id_cliente").count().filter("count > 1").select("id_cliente")
    )
    return skew_join(customers, scratch.stage(duplicate_ids), "id_cliente", "left_semi")


def _select_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.select([name for name in df.columns if name in columns])
