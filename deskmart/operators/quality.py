"""Data quality reports that explain how the loads affect the raw exports."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.types import StructType

from deskmart.functions.cells import is_missing
from deskmart.functions.columns import column
from deskmart.operators.cleaning import PARSERS
from deskmart.operators.events import flatten


def profile_column_losses(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Count missing and unparseable values for each declared column of a text export, in a single pass.

    ``n_only_missing`` counts the rows in which this is the only missing column, and ``n_unparsed`` counts the
    values that are present but cannot be parsed as the declared type.
    """
    fields = [field for field in schema if field.name in raw_df.columns]
    flagged_df = raw_df.withColumns(
        {f"{field.name} missing": is_missing(field.name) for field in fields}
    )
    n_missing_cols = reduce(
        operator.add, (column(f"{field.name} missing").cast("int") for field in fields)
    )
    column_stats = []
    for field in fields:
        missing = column(f"{field.name} missing")
        parser = PARSERS.get(field.dataType)
        unparsed = (
            ~missing & parser(column(field.name)).isNull() if parser else lit(False)
        )
        column_stats.append(
            struct(
                lit(field.name).alias("column_name"),
                count("*").alias("n_rows"),
                count_if(missing).alias("n_missing"),
                count_if(missing & (col("_gaps") == 1)).alias("n_only_missing"),
                count_if(unparsed).alias("n_unparsed"),
            )
        )
    return (
        flagged_df.withColumn("_gaps", n_missing_cols)
        .agg(array(*column_stats).alias("lines"))
        .select(inline("lines"))
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null values of ``key`` with their total and distinct row counts.

    Rows are compared by SHA-256 digest, so only 32 bytes are shuffled instead of each full row.
    """
    digest = unhex(sha2(to_json(struct("*")), 256))
    return (
        df.filter(column(key).isNotNull())
        .select(column(key).alias("id_value"), digest.alias("version"))
        .groupBy("id_value", "version")
        .count()
        .groupBy("id_value")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .filter("n_rows > 1")
    )


def profile_field_completeness(df: DataFrame, by: str) -> DataFrame:
    """Count the non-null values of every field in ``df``, including nested fields, grouped by ``by``."""
    flat_df = flatten(df)
    non_null_counts = [
        struct(lit(name).alias("field_path"), count(column(name)).alias("n_filled"))
        for name in flat_df.columns
    ]
    return (
        flat_df.groupBy(column(by))
        .agg(count("*").alias("n_events"), array(*non_null_counts).alias("filled"))
        .withColumn("filled", explode("filled"))
        .select(column(by), "filled.field_path", "n_events", "filled.n_filled")
    )
