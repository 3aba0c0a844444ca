"""Ingest the CSV and JSON exports into the three warehouse tables and publish the three KPI views.

Every output is overwritten rather than appended to, so runs are idempotent and can be retried after any failure.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from deskmart import schemas
from deskmart.functions.columns import prevent_inlining
from deskmart.functions.times import parse_time, utc_day
from deskmart.operators import cleaning
from deskmart.operators.events import map_events
from deskmart.plans import kpi_views
from deskmart.plans.parallel import run_in_parallel
from deskmart.sources import exports, files, scratch
from deskmart.sources.warehouse import CUSTOMERS, EVENTS, VISITS, Table, Warehouse

logger = logging.getLogger(__name__)

VISITS_FILE = "atenciones.csv"
CUSTOMERS_FILE = "clientes.csv"
EVENTS_FILE = "eventos_app.json"
# Additional event exports, such as eventos_app_2025.json.gz, are loaded along with the default file.
_EVENT_EXPORT_GLOB = "eventos_app*.{json,json.gz}"


class InvalidExportError(ValueError):
    """Raised when an export has none of the expected columns, or a strict load finds data that would be lost."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for reading the CSV exports.

    ``strict`` fails the load on malformed rows, invalid timestamps and non-integer scores. ``multiline=False`` assumes
    that no field contains a line break, which saves a pass over large files. ``time_formats`` are Spark datetime
    patterns, such as ``dd/MM/yyyy``, that are accepted in addition to ISO 8601 and parsed as UTC.
    """

    strict: bool = False
    multiline: bool = True
    time_formats: tuple[str, ...] = ()


DEFAULT_OPTIONS = LoadOptions()


def get_rejects_path(warehouse: Warehouse, table: Table) -> str:
    """Return the path where a load writes rejected source rows as Parquet."""
    return warehouse.folder(f"rejected/{table.name}")


def ingest(
    spark: SparkSession,
    source_dir: str,
    namespace: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the full ingestion and return a report of ``(object_name, object_kind, row_count, rows_dropped)``.

    In strict mode, both CSV exports are validated before any table is modified.
    """
    warehouse = Warehouse(spark, namespace)
    with (
        _open_export(
            spark, f"{source_dir}/{VISITS_FILE}", schemas.VISITS, options
        ) as visits,
        _open_export(
            spark, f"{source_dir}/{CUSTOMERS_FILE}", schemas.CUSTOMERS, options
        ) as customers,
    ):
        # Count first to materialize both caches, so that the writes do not each re-parse the files.
        source_counts = dict(
            zip(
                (VISITS.name, CUSTOMERS.name),
                run_in_parallel(spark, visits.count, customers.count),
            )
        )
        n_malformed, *_ = run_in_parallel(
            spark,
            partial(
                load_events,
                warehouse,
                *files.matches(spark, f"{source_dir}/{_EVENT_EXPORT_GLOB}"),
            ),
            partial(_store_visits, warehouse, visits),
            partial(_store_customers, warehouse, customers),
            partial(
                write_cleaned_files, visits, customers, warehouse.folder("cleaned")
            ),
        )
    views = kpi_views.publish_views(warehouse)

    # Count the tables first so that the views reuse their file listings. Concurrent scans would each list the files.
    tables = (VISITS, CUSTOMERS, EVENTS)
    counts = run_in_parallel(spark, *(warehouse.read(table).count for table in tables))
    loaded_counts = {table.name: count for table, count in zip(tables, counts)}
    dropped = {
        name: count - loaded_counts[name] for name, count in source_counts.items()
    } | {EVENTS.name: n_malformed}
    one_row = spark.range(1, numPartitions=1)
    report = [
        *(
            one_row.select(_row_count_columns(name, "table", lit(count), dropped[name]))
            for name, count in loaded_counts.items()
        ),
        *(
            spark.table(warehouse.identifier(name)).select(
                _row_count_columns(name, "view", F.count("*"))
            )
            for name in views
        ),
    ]
    return reduce(DataFrame.union, report)


def clean_files(
    spark: SparkSession,
    source_dir: str,
    cleaned_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Clean both CSV exports in ``source_dir`` and write them to ``cleaned_dir``, without loading any table."""
    with (
        _open_export(
            spark, f"{source_dir}/{VISITS_FILE}", schemas.VISITS, options
        ) as visits,
        _open_export(
            spark, f"{source_dir}/{CUSTOMERS_FILE}", schemas.CUSTOMERS, options
        ) as customers,
    ):
        write_cleaned_files(visits, customers, cleaned_dir)


def write_cleaned_files(
    scanned_visits: DataFrame, scanned_customers: DataFrame, cleaned_dir: str
) -> None:
    """Overwrite the cleaned CSV files with complete, uppercased rows, truncating the processing timestamp to a date.

    Malformed rows and visits with an invalid processing timestamp go to files of the same names under ``rejected``.
    """
    visits, customers = (
        cleaning.drop_incomplete(exports.parsed_rows(scanned))
        for scanned in (scanned_visits, scanned_customers)
    )
    rejected = exports.unparsed_rows(scanned_visits)
    if "fecha_proceso" in visits.columns:
        day = utc_day(parse_time(col("fecha_proceso")))
        rejected = visits.filter(day.isNull()).unionByName(
            rejected, allowMissingColumns=True
        )
        visits = visits.withColumn(
            "fecha_proceso", prevent_inlining(day.cast("string"))
        ).dropna(subset="fecha_proceso")
    outputs = {
        VISITS_FILE: cleaning.uppercase_strings(visits),
        CUSTOMERS_FILE: cleaning.uppercase_strings(customers),
        f"rejected/{VISITS_FILE}": rejected,
        f"rejected/{CUSTOMERS_FILE}": exports.unparsed_rows(scanned_customers),
    }
    for name, df in outputs.items():
        exports.write_csv(df, f"{cleaned_dir}/{name}", "overwrite")


def read_cleaned_file(
    spark: SparkSession, cleaned_dir: str, file_name: str = VISITS_FILE
) -> DataFrame:
    """Read a cleaned file as written. No value is treated as null, even if uppercasing turned ``na`` into ``NA``."""
    return exports.read_csv(spark, f"{cleaned_dir}/{file_name}", missing_as_null=False)


def load_visits(
    warehouse: Warehouse, path: str, options: LoadOptions = DEFAULT_OPTIONS
) -> None:
    """Overwrite the visit table from a CSV export. Rows with invalid timestamps are rejected, or fail a strict load."""
    with _open_export(warehouse.spark, path, schemas.VISITS, options) as raw:
        _store_visits(warehouse, raw)


def load_customers(
    warehouse: Warehouse, path: str, options: LoadOptions = DEFAULT_OPTIONS
) -> None:
    """Overwrite the customer table from a CSV export. Non-integer scores become null, or fail a strict load."""
    with _open_export(warehouse.spark, path, schemas.CUSTOMERS, options) as raw:
        _store_customers(warehouse, raw)


def load_events(warehouse: Warehouse, *paths: str) -> int:
    """Overwrite the event table from JSON exports of any version or layout, unless they contain no events.

    Malformed JSON records are written to the rejects path, and their count is returned. They are detected
    during the write, so valid exports need no second pass.
    """
    spark = warehouse.spark
    rejects_path = get_rejects_path(warehouse, EVENTS)
    records = exports.read_events(spark, *paths)
    malformed = exports.unparsed_rows(records)
    # take(1) stops scanning at the first event, whereas isEmpty starts a task on every split.
    if not exports.parsed_rows(records).select(lit(True)).take(1):
        logger.warning("No events in %s; %s stays as it is", list(paths), EVENTS.name)
    else:
        observation = Observation()
        observed = records.observe(
            observation, F.count(exports.UNPARSED_RECORD).alias("broken")
        )
        warehouse.replace(EVENTS, map_events(exports.parsed_rows(observed)))
        if not observation.get["broken"]:
            malformed.limit(0).write.parquet(rejects_path, mode="overwrite")
            return 0
    malformed.write.parquet(rejects_path, mode="overwrite")
    return spark.read.schema(malformed.schema).parquet(rejects_path).count()


@contextmanager
def _open_export(
    spark: SparkSession, path: str, schema: StructType, options: LoadOptions
) -> Iterator[DataFrame]:
    """Yield a CSV export, cached so that it is parsed once for all outputs. In strict mode, validate it first."""
    raw = cleaning.normalize_timestamps(
        exports.scan_csv(spark, path, options.multiline), schema, options.time_formats
    )
    if not set(raw.columns) & set(schema.names):
        raise InvalidExportError(
            f"{path} has none of the expected columns; its header is {raw.columns[:-1]}"
        )
    with scratch.cached(raw):
        if options.strict:
            _validate_export(raw, schema)
        yield raw


def _row_count_columns(
    name: str, kind: str, row_count: Column, rows_dropped: int | None = None
) -> list[Column]:
    return [
        lit(name).alias("object_name"),
        lit(kind).alias("object_kind"),
        row_count.cast("long").alias("row_count"),
        lit(rows_dropped).cast("long").alias("rows_dropped"),
    ]


def _store_visits(warehouse: Warehouse, raw: DataFrame) -> None:
    _write_rejected_rows(raw, schemas.VISITS, get_rejects_path(warehouse, VISITS))
    warehouse.replace(VISITS, cleaning.clean_visits(exports.parsed_rows(raw)))


def _store_customers(warehouse: Warehouse, raw: DataFrame) -> None:
    _write_rejected_rows(raw, schemas.CUSTOMERS, get_rejects_path(warehouse, CUSTOMERS))
    warehouse.replace(CUSTOMERS, cleaning.clean_customers(exports.parsed_rows(raw)))


def _write_rejected_rows(raw: DataFrame, schema: StructType, path: str) -> None:
    invalid = cleaning.drop_incomplete(exports.parsed_rows(raw)).filter(
        cleaning.has_invalid_timestamp(raw, schema)
    )
    invalid.unionByName(
        exports.unparsed_rows(raw), allowMissingColumns=True
    ).write.parquet(path, mode="overwrite")


def _validate_export(raw: DataFrame, schema: StructType) -> None:
    if n_malformed := exports.unparsed_rows(raw).count():
        raise InvalidExportError(
            f"{n_malformed} rows have surplus cells or an unclosed quote"
        )
    n_invalid_timestamps, n_invalid_scores = (
        cleaning.drop_incomplete(exports.parsed_rows(raw))
        .agg(
            count_if(cleaning.has_invalid_timestamp(raw, schema)),
            count_if(cleaning.has_invalid_integer(raw, schema)),
        )
        .first()
    )
    if n_invalid_timestamps or n_invalid_scores:
        raise InvalidExportError(
            f"{n_invalid_timestamps} rows have an unreadable time and {n_invalid_scores} a score that is not whole"
        )
