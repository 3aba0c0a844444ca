"""Typed warehouse tables, stored as Parquet in a Spark catalog namespace."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, substring_index
from pyspark.sql.types import DateType, LongType, StructField, StructType

from deskmart import schemas
from deskmart.functions.columns import quoted
from deskmart.functions.times import utc_day
from deskmart.sources import files, listings, scratch

# The partition column. Spark prunes partitions only when a filter references it.
DAY = "dia"
# Spark's partition value for rows with a null day.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Small marker files. Spark ignores files and directories whose names start with an underscore.
_OWN_TABLES_FOLDER = "_tables"
_LOAD_ID_FILE = "_load_id"
_DROPPED_DAY_FILE = "_dropped"
_INCOMING_FOLDER = "_incoming"


@dataclass(frozen=True)
class Table:
    """A table definition. If ``time_column`` is set, the table is partitioned by that column's UTC day."""

    name: str
    description: str
    schema: StructType
    cluster_by: tuple[str, ...] = ()
    time_column: str | None = None


_UPDATE_ID = StructField(
    "update_id", LongType(), metadata={"comment": "Update that wrote the row, if any"}
)

VISITS = Table(
    "atenciones",
    "Service visits, partitioned by visit day and clustered by customer and status",
    StructType([*schemas.VISITS, _UPDATE_ID]),
    cluster_by=("id_cliente", "estado"),
    time_column="fecha_atencion",
)
CUSTOMERS = Table(
    "clientes",
    "Customers, clustered by city and segment",
    schemas.CUSTOMERS,
    cluster_by=("ciudad", "segmento"),
)
EVENTS = Table(
    "eventos_app",
    "App events, partitioned by event day and clustered by event name and customer",
    schemas.EVENTS,
    cluster_by=("event_name", "id_cliente"),
    time_column="fecha_evento",
)


def apply_storage_layout(table: Table, df: DataFrame) -> DataFrame:
    """Conform ``df`` to the table schema (missing columns become null), then rebalance and sort it for writing.

    Rebalancing, unlike repartitioning, splits skewed day partitions and coalesces small ones. Sorting lets
    readers use Parquet min/max statistics for data skipping on the clustering columns.
    """
    df = df.to(table.schema)
    if table.time_column:
        rebalanced_df = df.withColumn(DAY, utc_day(table.time_column)).hint(
            "rebalance", DAY
        )
        return rebalanced_df.sortWithinPartitions(DAY, *table.cluster_by)
    if table.cluster_by:
        return df.hint("rebalance", *table.cluster_by).sortWithinPartitions(
            *table.cluster_by
        )
    return df


class Warehouse:
    """A catalog namespace, created if missing at ``location`` or the catalog's default location."""

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        self.spark = spark
        self.namespace = namespace
        statement = f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)}"
        if location:
            spark.sql(
                f"{statement} LOCATION :location",
                {"location": files.qualify_path(spark, location)},
            )
        else:
            spark.sql(statement)
        self.location = unquote(spark.catalog.getDatabase(namespace).locationUri)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(
            spark,
            f"deskmart_{uuid.uuid4().hex}",
            scratch.new_folder(spark, "warehouse"),
        )

    def identifier(self, name: str) -> str:
        """Return the qualified SQL identifier of a table or view in this warehouse."""
        return f"{quoted(self.namespace)}.{quoted(name)}"

    def folder(self, name: str) -> str:
        """Return a path inside the warehouse. Each table is stored in a directory named after it."""
        return f"{self.location}/{name}"

    def create(self, table: Table) -> None:
        """Create the table in the catalog if it does not exist.

        Without a metastore, table definitions are lost when the session ends. A table created by an earlier
        session is re-registered over its existing files. Directories without an ownership marker are never reused.
        """
        table_name = self.identifier(table.name)
        if self.spark.catalog.tableExists(table_name):
            return
        schema, partition_clause = table.schema, ""
        if table.time_column:
            day_field = StructField(
                DAY, DateType(), metadata={"comment": f"UTC day of {table.time_column}"}
            )
            schema = StructType([*schema, day_field])
            partition_clause = f"PARTITIONED BY ({DAY})"
        statement = f"""
            CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
            OPTIONS (partitionOverwriteMode 'static') {partition_clause} COMMENT :description"""
        params = {"description": table.description, "folder": self.folder(table.name)}
        ownership_marker = self._ownership_mark(table)
        if files.exists(self.spark, ownership_marker) and files.exists(
            self.spark, params["folder"]
        ):
            self.spark.sql(f"{statement} LOCATION :folder", params)
            if table.time_column:
                self._recover_days(table)
        else:
            self.spark.sql(statement, params)
            files.write_text(self.spark, ownership_marker, "")

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, recreating it if its schema has changed."""
        table_name = self.identifier(table.name)
        output_df = apply_storage_layout(table, df)
        if (
            self.spark.catalog.tableExists(table_name)
            and self.spark.table(table_name).dtypes != output_df.dtypes
        ):
            self.spark.sql(f"DROP TABLE {table_name}")
        self.create(table)
        output_df.write.insertInto(table_name, overwrite=True)
        self._renew_load_id(table)

    def append_once(
        self, table: Table, df: DataFrame, stream_id: str, batch_id: int
    ) -> None:
        """Idempotently append a micro-batch to a partitioned table. A retry only completes unfinished work.

        Files are first written to a staging directory, range-partitioned by day and clustering key to produce few,
        sorted files and to split skewed days. Once all are written, they are moved into the table.
        """
        self.create(table)
        staging_dir = self.folder(f"{_INCOMING_FOLDER}/{table.name}/{stream_id}")
        success_marker = f"{staging_dir}/_batch_{batch_id}"
        if not files.exists(self.spark, success_marker):
            sort_keys = [DAY, *table.cluster_by]
            output_df = df.to(table.schema).withColumn(DAY, utc_day(table.time_column))
            output_df.repartitionByRange(*sort_keys).sortWithinPartitions(
                sort_keys
            ).write.parquet(staging_dir, "overwrite", DAY)
            files.write_text(self.spark, success_marker, "")
        for path in files.matches(self.spark, f"{staging_dir}/{DAY}=*/*.parquet"):
            files.move(
                self.spark,
                path,
                self.folder("/".join([table.name, *path.split("/")[-2:]])),
            )
        days = [
            folder.rpartition("=")[2]
            for folder in files.matches(self.spark, f"{staging_dir}/{DAY}=*")
        ]
        self._add_days(
            table,
            [date.fromisoformat(day) if day[0].isdigit() else None for day in days],
        )
        self._renew_load_id(table)

    def load_id(self, table: Table) -> str | None:
        """Return a token that changes on every load, used to detect stale derived results."""
        path = self.folder(f"{table.name}/{_LOAD_ID_FILE}")
        return (
            files.read_text(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table, including the ``DAY`` column if it is partitioned."""
        self.create(table)
        return self.spark.table(self.identifier(table.name))

    def days(self, table: Table) -> list[date]:
        """Return the table's partition dates from the catalog, without reading any data."""
        self.create(table)
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.identifier(table.name)}")
        days = partitions.select(
            substring_index("partition", "=", -1).try_cast("date").alias(DAY)
        )
        return sorted(row[DAY] for row in days.dropna().collect())

    def day_signatures(self, table: Table) -> dict[str, int]:
        """Return a file listing signature for each registered partition, including ``NULL_DAY_PARTITION``.

        Also refreshes the table, so that later reads see every file the signatures cover.
        """
        self.create(table)
        table_name = self.identifier(table.name)
        partition_value = regexp_extract("path", f"/{DAY}=([^/]+)/[^/]+$", 1)
        signatures = listings.compute_signatures(
            self.spark, [self.folder(table.name)], partition_value
        )
        self.spark.catalog.refreshTable(table_name)
        catalog_partitions = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
        return {
            day: signature
            for day, signature in signatures.items()
            if f"{DAY}={day}" in catalog_partitions
        }

    def overwrite_days(
        self, table: Table, df: DataFrame, days: Collection[date]
    ) -> None:
        """Overwrite only the partitions for ``days``, which must be exactly the days present in ``df``."""
        if not days:
            return
        writer = apply_storage_layout(table, df).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder(table.name), mode="overwrite", partitionBy=DAY)
        self._add_days(table, days)

    def drop_days(self, table: Table, days: Collection[date]) -> None:
        """Drop the partitions for ``days`` without rewriting the others.

        The catalog deletes the files of a managed table. A table re-registered by this library is external, so
        its partitions are truncated first. For any other table, they are only removed from the catalog.
        """
        if not days:
            return
        table_name = self.identifier(table.name)
        is_external = self.spark.catalog.getTable(table_name).tableType == "EXTERNAL"
        if is_external and files.exists(self.spark, self._ownership_mark(table)):
            empty_query = (
                f"SELECT {', '.join('NULL' for _ in table.schema)} WHERE false"
            )
            for day in days:
                self.spark.sql(
                    f"INSERT OVERWRITE {table_name} {_partition_spec(day)} {empty_query}"
                )
        self.spark.sql(
            f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(map(_partition_spec, days))}"
        )

    def _add_days(self, table: Table, days: Collection[date | None]) -> None:
        table_name = self.identifier(table.name)
        if days:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(_partition_spec, days))}"
            )
        self.spark.catalog.refreshTable(table_name)

    def _ownership_mark(self, table: Table) -> str:
        return self.folder(f"{_OWN_TABLES_FOLDER}/{table.name}")

    def _renew_load_id(self, table: Table) -> None:
        files.write_text(
            self.spark, self.folder(f"{table.name}/{_LOAD_ID_FILE}"), uuid.uuid4().hex
        )

    def _recover_days(self, table: Table) -> None:
        """Recover partitions from disk, then drop those that version 0.1 only marked as dropped."""
        self.spark.catalog.recoverPartitions(self.identifier(table.name))
        tombstones = files.matches(
            self.spark, self.folder(f"{table.name}/{DAY}=*/{_DROPPED_DAY_FILE}")
        )
        self.drop_days(
            table,
            [
                date.fromisoformat(path.split("/")[-2].removeprefix(f"{DAY}="))
                for path in tombstones
            ],
        )


def _partition_spec(day: date | None) -> str:
    return (
        f"PARTITION ({DAY} = '{day.isoformat()}')"
        if day
        else f"PARTITION ({DAY} = NULL)"
    )
