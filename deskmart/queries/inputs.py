"""Readers that load and clean the landed feeds used by most queries."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.operators.answers import valid_questions
from deskmart.operators.cleaning import clean_customers, clean_visits
from deskmart.operators.events import map_events
from deskmart.sources.feeds import read_feed


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read visits, dropping incomplete rows, casting types and upper-casing strings."""
    return clean_visits(read_feed(spark, data_dir, "raw_visits"))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers, dropping incomplete rows, casting types and upper-casing strings."""
    return clean_customers(read_feed(spark, data_dir, "raw_customers"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all app events, flattening nested fields and casting types."""
    return map_events(read_feed(spark, data_dir, "raw_events"))


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the valid questions."""
    return valid_questions(read_feed(spark, data_dir, "questions"))
