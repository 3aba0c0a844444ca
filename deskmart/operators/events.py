"""Flatten nested app events and map them to the event table schema."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from deskmart import schemas
from deskmart.functions.columns import column, quoted
from deskmart.operators.cleaning import cast_or_null

# Candidate source fields for each event column, in priority order.
SOURCE_FIELDS = {
    "event_id": ("id_evento",),
    "id_cliente": ("id_cliente",),
    "event_name": ("tipo_evento", "event_name"),
    "plataforma": ("plataforma",),
    "fecha_evento": ("timestamp", "event_ts"),
    "version_app": ("version_app",),
    "ip_origen": ("metadata.ip",),
    "latencia_ms": ("latencia_ms",),
}


def flatten(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into columns named by their ``separator``-joined path. Arrays are not exploded."""
    paths = _iter_leaf_paths(df.schema)
    return df.select(
        [col(".".join(map(quoted, path))).alias(separator.join(path)) for path in paths]
    )


def _iter_leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        child_paths = (
            _iter_leaf_paths(field.dataType)
            if isinstance(field.dataType, StructType)
            else [()]
        )
        yield from ((field.name, *path) for path in child_paths)


def map_events(raw_df: DataFrame) -> DataFrame:
    """Map each raw record to a typed event using the fields available in its export.

    The available fields are the columns of ``raw_df``, or those listed in ``schemas.EXPORT_FIELDS``. Fallbacks
    and defaults apply only to fields missing from the entire export, never to individual nulls. A missing string
    field defaults to ``''``, and a missing timestamp or latency to null.
    """
    flat_df = flatten(raw_df)
    source_types = {field.name: field.dataType for field in flat_df.schema}

    def resolve_field(target: StructField) -> Column:
        is_string = target.dataType == StringType()
        resolved = lit("" if is_string else None).cast(target.dataType)
        for name in reversed(
            [name for name in SOURCE_FIELDS[target.name] if name in source_types]
        ):
            value = cast_or_null(column(name), source_types[name], target.dataType)
            if is_string and schemas.EXPORT_FIELDS in source_types:
                value = when(
                    array_contains(schemas.EXPORT_FIELDS, name), value
                ).otherwise(resolved)
            resolved = value
        return resolved

    return flat_df.select(
        [resolve_field(field).alias(field.name) for field in schemas.EVENTS]
    )
