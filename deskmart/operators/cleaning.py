"""Clean the raw visit and customer exports and cast them to typed rows.

Cleaning drops incomplete rows and upper-cases strings. It does not trim or deduplicate. Rows with an
unparseable amount or score are kept, with that value set to null.
"""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    to_json,
    trim,
    try_to_timestamp,
    upper,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from deskmart import schemas
from deskmart.functions.cells import (
    is_missing,
    coalesce_empty_json,
    parse_number,
    parse_whole_number,
)
from deskmart.functions.columns import column, prevent_inlining, quoted
from deskmart.functions.times import format_iso_seconds, parse_time, truncate_to_utc_day

PARSERS = {
    TimestampType(): parse_time,
    DoubleType(): parse_number,
    LongType(): parse_whole_number,
}


def any_of(conditions: Collection[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def is_incomplete(df: DataFrame) -> Column:
    """Check whether a row has any missing value."""
    non_string_cols = [
        (column(name), dtype) for name, dtype in df.dtypes if dtype != "string"
    ]
    return any_of(
        [
            is_missing(*(name for name, dtype in df.dtypes if dtype == "string")),
            *(col.isNull() for col, _ in non_string_cols),
            *(
                col.isNaN()
                for col, dtype in non_string_cols
                if dtype in ("float", "double")
            ),
        ]
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any missing value."""
    return df.filter(~is_incomplete(df))


def uppercase_strings(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Upper-case all string columns except those in ``exclude``."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    ]
    return df.withColumns({name: upper(column(name)) for name in string_cols})


def cast_or_null(col: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column to ``target_type``, returning null for invalid values. Nested values are serialized as JSON."""
    if source_type == target_type:
        return col
    text = (
        to_json(col)
        if isinstance(source_type, StructType | ArrayType | MapType)
        else col.cast("string")
    )
    return text if target_type == StringType() else PARSERS[target_type](text)


def conform_to_schema(
    df: DataFrame, schema: StructType, carry: Collection[str] = ()
) -> DataFrame:
    """Select and cast the ``schema`` columns present in ``df``, in schema order, followed by those in ``carry``."""
    source_types = {field.name: field.dataType for field in df.schema}
    target_fields = [field for field in schema if field.name in source_types]
    casts = {
        field.name: cast_or_null(
            column(field.name), source_types[field.name], field.dataType
        )
        for field in target_fields
        if field.dataType != source_types[field.name]
    }
    return df.selectExpr(
        *(quoted(field.name) for field in target_fields), *carry
    ).withColumns(casts)


def _columns_declared_as(
    df: DataFrame, schema: StructType, dtype: DataType
) -> list[str]:
    return [
        field.name
        for field in schema
        if field.dataType == dtype and field.name in df.columns
    ]


def normalize_timestamps(
    raw_df: DataFrame, schema: StructType, formats: Collection[str]
) -> DataFrame:
    """Convert raw timestamp strings that match one of ``formats`` to ISO 8601."""

    def to_iso(col: Column) -> Column:
        # Append an explicit UTC offset so that parsing is independent of the session time zone.
        candidates = (
            try_to_timestamp(concat(trim(col), lit(" Z")), lit(f"{fmt} X"))
            for fmt in formats
        )
        return coalesce(format_iso_seconds(coalesce(*candidates)), col)

    timestamp_cols = (
        _columns_declared_as(raw_df, schema, TimestampType()) if formats else []
    )
    return raw_df.withColumns({name: to_iso(column(name)) for name in timestamp_cols})


def has_invalid_timestamp(df: DataFrame, schema: StructType) -> Column:
    """Check whether any column that ``schema`` declares as a timestamp is null or unparseable."""
    timestamp_cols = _columns_declared_as(df, schema, TimestampType())
    return any_of(
        [
            cast_or_null(
                column(name), df.schema[name].dataType, TimestampType()
            ).isNull()
            for name in timestamp_cols
        ]
    )


def has_invalid_integer(df: DataFrame, schema: StructType) -> Column:
    """Check whether any column declared as an integer holds a fractional or out-of-range number."""
    integer_cols = [
        column(name).cast("string")
        for name in _columns_declared_as(df, schema, LongType())
    ]
    return any_of(
        [
            parse_number(col).isNotNull() & parse_whole_number(col).isNull()
            for col in integer_cols
        ]
    )


def rejection_reason(df: DataFrame, schema: StructType) -> Column:
    """Return the reason cleaning rejects a row (``incomplete`` or ``bad_time``), or null for a valid row."""
    return when(is_incomplete(df), "incomplete").when(
        has_invalid_timestamp(df, schema), "bad_time"
    )


def clean_table(
    raw_df: DataFrame,
    schema: StructType,
    keep_case: Collection[str] = (),
    carry: Collection[str] = (),
) -> DataFrame:
    """Drop rows with missing values or invalid timestamps, cast to ``schema`` and upper-case strings."""
    typed_df = conform_to_schema(drop_incomplete(raw_df), schema, carry)
    for name in _columns_declared_as(typed_df, schema, TimestampType()):
        typed_df = typed_df.withColumn(name, prevent_inlining(column(name)))
    return uppercase_strings(
        typed_df.filter(~has_invalid_timestamp(typed_df, schema)), exclude=keep_case
    )


def clean_visits(
    raw_df: DataFrame, keep_case: Collection[str] = (), carry: Collection[str] = ()
) -> DataFrame:
    """Clean and cast raw visits, truncating the processing time to midnight UTC.

    Upper-casing breaks JSON literals and keys, so pass ``keep_case=["json_detalle"]`` to extract values
    from that column.
    """
    return normalize_visits(clean_table(raw_df, schemas.VISITS, keep_case, carry))


def normalize_visits(visits: DataFrame) -> DataFrame:
    """Truncate typed visits' processing time to midnight UTC and replace null details with an empty JSON object."""
    normalized_cols = {
        "fecha_proceso": truncate_to_utc_day("fecha_proceso"),
        "json_detalle": coalesce_empty_json(F.col("json_detalle")),
    }
    return visits.withColumns(
        {name: col for name, col in normalized_cols.items() if name in visits.columns}
    )


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Clean raw customers and cast them to the customer schema."""
    return clean_table(raw_df, schemas.CUSTOMERS)
