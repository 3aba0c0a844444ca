"""Readers and writers for the source systems' CSV and JSON exports. Each path can be a file or a directory."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    assert_true,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    flatten,
    from_csv,
    from_json,
    inline,
    json_object_keys,
    left,
    lit,
    map_contains_key,
    map_keys,
    split,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from deskmart import schemas
from deskmart.functions.cells import UNLIMITED_JSON_STRING_OPTIONS, null_if_missing
from deskmart.functions.columns import prevent_inlining
from deskmart.sources import csv_records, files, json_arrays

# RFC 4180: quotes are escaped by doubling and backslashes are literal. Spark's default would split a
# quoted JSON cell across several columns.
_CSV_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Corrupt record column: the raw text of a record that failed to parse, otherwise null.
UNPARSED_RECORD = "unparsed_record"
_EVENT_OPTIONS = {
    "columnNameOfCorruptRecord": UNPARSED_RECORD,
    **UNLIMITED_JSON_STRING_OPTIONS,
}

# The event time field is named "timestamp" in app exports and "event_ts" in the landed feed.
_EVENT_RECORD = StructType(
    [
        *schemas.RAW_EVENTS,
        StructField("timestamp", StringType()),
        StructField(UNPARSED_RECORD, StringType()),
    ]
)


def scan_csv(
    spark: SparkSession, path: str, multiline: bool = True, missing_as_null: bool = True
) -> DataFrame:
    """Read a CSV export with a header, keeping values as strings to preserve leading zeros in ids.

    Missing values become null by default. A row with extra cells or an unclosed quote has all data columns set to
    null and its raw text in ``UNPARSED_RECORD``. Short rows are padded with nulls. Even a single file is read in
    parallel; see ``csv_records`` for ``multiline``.
    """
    header, records = csv_records.read_records(spark, path, multiline)
    lower_names = [name.lower() for name in (*header, UNPARSED_RECORD)]
    names = [
        name if name and lower_names.count(name.lower()) == 1 else f"{name}_{i}"
        for i, name in enumerate(header)
    ]
    schema = ", ".join(
        [*(f"cell_{i} string" for i in range(len(names))), "misfit string"]
    )
    parsed = from_csv(
        "record", schema, _CSV_DIALECT | {"columnNameOfCorruptRecord": "misfit"}
    )
    has_extra_cells = col("record").rlike(
        rf'\A(?:(?:"(?:[^"]++|"")*+")?+[^,]*+,){{{len(names)}}}+'
    )
    is_malformed = col("is_unclosed") | (
        col("parsed.misfit").isNotNull() & has_extra_cells
    )
    df = (
        records.withColumn("parsed", prevent_inlining(parsed))
        .withColumn("is_malformed", is_malformed)
        .select(
            *(
                expr(f"if(is_malformed, NULL, parsed.cell_{i})").alias(name)
                for i, name in enumerate(names)
            ),
            expr("if(is_malformed, record, NULL)").alias(UNPARSED_RECORD),
        )
    )
    return (
        df.select(*map(null_if_missing, names), UNPARSED_RECORD)
        if missing_as_null
        else df
    )


def read_csv(
    spark: SparkSession, path: str, multiline: bool = True, missing_as_null: bool = True
) -> DataFrame:
    """Read a CSV export like ``scan_csv``, but fail when a malformed row is read."""
    unparsed = col(UNPARSED_RECORD)
    check = assert_true(
        unparsed.isNull(), concat(lit("Malformed CSV row: "), left(unparsed, lit(200)))
    )
    return (
        scan_csv(spark, path, multiline, missing_as_null)
        .filter(check.isNull())
        .drop(UNPARSED_RECORD)
    )


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write CSV files with a header, in a format that round-trips through ``read_csv``."""
    df.write.options(**_CSV_DIALECT).csv(
        path,
        mode=mode,
        header=True,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def parsed_rows(records: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return records.filter(col(UNPARSED_RECORD).isNull()).drop(UNPARSED_RECORD)


def unparsed_rows(records: DataFrame) -> DataFrame:
    """Return the raw text of the records that failed to parse."""
    return records.select(UNPARSED_RECORD).dropna()


def read_events(spark: SparkSession, *paths: str) -> DataFrame:
    """Read app events with their declared schema, plus ``UNPARSED_RECORD`` and ``schemas.EXPORT_FIELDS``.

    JSON Lines and JSON array files can be mixed, and both are read in parallel. Each file is a separate export,
    except that ``part-*`` files in the same directory form a single export. Detecting an export's fields requires
    a full scan because any record may introduce a new field. Missing paths are skipped.
    """
    paths = [path for path in paths if files.exists(spark, path)]
    array_files = json_arrays.find_array_files(spark, paths)
    lines = spark.read.text(paths).selectExpr(
        "_metadata.file_path AS file", "value", "false AS is_array"
    )
    raw_records = lines.filter(
        ~col("file").isin(array_files) & col("value").rlike(r"\S")
    )
    if array_files:
        raw_records = raw_records.union(
            json_arrays.read_elements(spark, paths, array_files).withColumn(
                "is_array", lit(True)
            )
        )
    file_summaries = _inspect_files(raw_records)
    record = from_json("value", _EVENT_RECORD, _EVENT_OPTIONS)
    return _normalize_events(
        raw_records.select(
            inline(array(record)),
            _export_fields(file_summaries).alias(schemas.EXPORT_FIELDS),
        )
    )


def stream_events(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream app events from JSON Lines files in ``input_dir`` using the declared schema."""
    reader = spark.readStream.schema(_EVENT_RECORD).options(**_EVENT_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _normalize_events(reader.json(input_dir))


def _inspect_files(raw_records: DataFrame) -> list[Row]:
    """Return one row per ``file`` with its ``is_array`` flag and the known ``fields`` found in any of its records."""
    members = col("members")
    # Null metadata counts as a null IP. The field is absent only if the metadata objects never have an "ip" key.
    has_ip = coalesce(
        array_contains(json_object_keys(members["metadata"]), "ip"), lit(True)
    )
    ip_field = when(map_contains_key(members, "metadata") & has_ip, "metadata.ip")
    known_fields = array_intersect(lit(_EVENT_RECORD.names), map_keys(members))
    fields = array_distinct(flatten(collect_set(split("fields", " ")))).alias("fields")
    return (
        raw_records.withColumn(
            "members",
            prevent_inlining(
                from_json("value", "map<string, string>", UNLIMITED_JSON_STRING_OPTIONS)
            ),
        )
        .select(
            "file", "is_array", concat_ws(" ", known_fields, ip_field).alias("fields")
        )
        .distinct()
        .groupBy("file", "is_array")
        .agg(fields)
        .collect()
    )


def _export_fields(file_summaries: Iterable[Row]) -> Column:
    """Build an expression that maps the ``file`` column to the fields present in that file's export."""
    files_by_export = defaultdict(list)
    fields_by_export = defaultdict(set)
    for summary in file_summaries:
        directory, _, name = summary.file.rpartition("/")
        export = (
            (directory, summary.is_array) if name.startswith("part-") else summary.file
        )
        files_by_export[export].append(summary.file)
        fields_by_export[export].update(filter(None, summary.fields))
    files_by_fields = defaultdict(list)
    for export, export_files in files_by_export.items():
        files_by_fields[tuple(sorted(fields_by_export[export]))] += export_files
    # Use the most common field set as the default to keep its file paths out of the query plan.
    *other_field_sets, default_fields = sorted(
        files_by_fields, key=lambda names: len(files_by_fields[names])
    ) or [()]
    cases = (
        when(col("file").isin(files_by_fields[names]), lit(list(names)))
        for names in other_field_sets
    )
    return coalesce(*cases, lit(list(default_fields)).cast("array<string>"))


def _normalize_events(records: DataFrame) -> DataFrame:
    records = records.withColumn("event_ts", coalesce("event_ts", "timestamp")).drop(
        "timestamp"
    )
    # Spark also flags a record as corrupt when a single field has the wrong type. Keep those records as events.
    all_fields_null = expr(
        " AND ".join(f"{name} IS NULL" for name in schemas.RAW_EVENTS.names)
    )
    return records.withColumn(
        UNPARSED_RECORD, when(all_fields_null, col(UNPARSED_RECORD))
    )
