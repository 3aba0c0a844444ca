"""Upsert new and corrected visits into the visit table, rewriting only the affected daily partitions.

Overwriting multiple partitions is not atomic, so a merge first stages their new contents, then publishes a journal
entry, and only then copies the partitions into the table. A run that finds an unapplied entry replays it before
doing anything else. Each entry records the KPI input columns of the removed and added rows, which are used to keep
the materialized KPIs up to date. Expired partitions are dropped through the same journal.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
)

from deskmart import schemas
from deskmart.functions.times import date_partition_filter, utc_day
from deskmart.operators.cleaning import clean_visits, rejection_reason
from deskmart.operators.ordering import latest_per_key
from deskmart.operators.skew import skew_join
from deskmart.sources import files, scratch
from deskmart.sources.published import PublishedTable, Version
from deskmart.sources.warehouse import DAY, VISITS, Warehouse

REJECTED_UPDATES = "rejected/visit_updates"

# Values of a journal row's "sign" column: the visit was deleted, unchanged or inserted.
REMOVED, KEPT, ADDED = -1, 0, 1
_JOURNAL_COLUMNS = ["id_cliente", "fecha_proceso", "estado", "valor_facturado", "sign"]


def get_journal(warehouse: Warehouse) -> PublishedTable:
    """Return the journal table, which has one version per merge or partition expiry.

    It is stored in the visit table's directory, so a full reload resets it.
    """
    return PublishedTable(warehouse.spark, warehouse.folder(f"{VISITS.name}/_journal"))


def upsert_visits(warehouse: Warehouse, raw_updates: DataFrame) -> None:
    """Upsert the latest valid update for each visit, replacing all existing rows with the same id.

    An update is ignored unless it is newer than the stored row, so out-of-order and duplicate updates are safe.
    Invalid updates are written to the warehouse's ``REJECTED_UPDATES`` directory with their rejection reason.
    """
    finish_pending_merge(warehouse)
    validated = raw_updates.withColumn(
        "reason", rejection_reason(raw_updates, schemas.VISITS)
    )
    validated.filter(col("reason").isNotNull()).write.parquet(
        warehouse.folder(REJECTED_UPDATES), mode="overwrite"
    )

    existing = warehouse.read(VISITS)
    updates = _get_effective_updates(
        existing, clean_visits(raw_updates, carry=["update_id"])
    )
    affected_days = updates.select(
        explode(array_append(coalesce("old_days", array()), col(DAY)))
    )
    days = sorted(day for (day,) in affected_days.distinct().collect())
    if not days:
        return

    delete_markers = updates.select("id_atencion", lit(REMOVED).alias("sign"))
    marked_rows = skew_join(
        existing.filter(date_partition_filter(DAY, days)),
        delete_markers,
        "id_atencion",
        "left",
    ).fillna({"sign": KEPT})
    pending_rows = marked_rows.unionByName(
        updates.select(*existing.columns, lit(ADDED).alias("sign"))
    )
    pending_rows.write.parquet(_pending_folder(warehouse), mode="overwrite")
    _commit(warehouse, _read_pending_days(warehouse).filter(col("sign") != KEPT), days)


def remove_days(warehouse: Warehouse, days: Collection[date]) -> None:
    """Drop daily visit partitions, journaling the deletes so that they propagate to the materialized KPIs."""
    finish_pending_merge(warehouse)
    if days:
        _clear_pending_days(warehouse)
        _commit(
            warehouse,
            warehouse.read(VISITS)
            .filter(date_partition_filter(DAY, days))
            .withColumn("sign", lit(REMOVED)),
            days,
        )


def finish_pending_merge(warehouse: Warehouse) -> int:
    """Complete a merge that stopped midway, if any, and return the number of merges since the last full load."""
    entry = get_journal(warehouse).current()
    if entry and not files.exists(
        warehouse.spark, _applied_marker_path(warehouse, entry)
    ):
        _apply_journal_entry(warehouse, entry)
    return entry.number if entry else 0


def read_changed_rows(warehouse: Warehouse, versions: range) -> DataFrame:
    """Return the visits removed or added in the given journal versions, with their ``sign``."""
    journal = get_journal(warehouse)
    return reduce(
        DataFrame.unionByName,
        (journal.read(journal.version(number)) for number in versions),
    )


def _get_effective_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates to apply, each with its partition date and the ``old_days`` of the rows it replaces."""
    latest = scratch.stage(latest_per_key(updates, ["id_atencion"], "update_id"))
    # This is the only full table scan, and it reads just two narrow columns.
    matches = (
        skew_join(
            existing.select("id_atencion", "update_id", DAY),
            latest.select("id_atencion"),
            "id_atencion",
        )
        .groupBy("id_atencion")
        .agg(F.max("update_id").alias("in_force"), collect_set(DAY).alias("old_days"))
    )
    effective_updates = latest.join(matches, "id_atencion", "left").filter(
        "in_force IS NULL OR update_id > in_force"
    )
    return scratch.stage(effective_updates.withColumn(DAY, utc_day(VISITS.time_column)))


def _commit(warehouse: Warehouse, changes: DataFrame, days: Collection[date]) -> None:
    """Journal the changes, then overwrite each partition in ``days`` with its staged rows, or drop it if empty."""
    entry = get_journal(warehouse).replace(
        changes.select(_JOURNAL_COLUMNS), days=[day.isoformat() for day in days]
    )
    _apply_journal_entry(warehouse, entry)


def _apply_journal_entry(warehouse: Warehouse, entry: Version) -> None:
    rows_to_write = _read_pending_days(warehouse).filter(col("sign") != REMOVED)
    non_empty_days = {day for (day,) in rows_to_write.select(DAY).distinct().collect()}
    warehouse.create(VISITS)
    warehouse.overwrite_days(VISITS, rows_to_write, non_empty_days)
    warehouse.drop_days(
        VISITS, set(map(date.fromisoformat, entry.notes["days"])) - non_empty_days
    )
    files.write_text(warehouse.spark, _applied_marker_path(warehouse, entry), "")


def _pending_folder(warehouse: Warehouse) -> str:
    return f"{get_journal(warehouse).root}/pending"


def _read_pending_days(warehouse: Warehouse) -> DataFrame:
    schema = f"{VISITS.schema.toDDL()}, {DAY} date, sign int"
    return warehouse.spark.read.schema(schema).parquet(_pending_folder(warehouse))


def _clear_pending_days(warehouse: Warehouse) -> None:
    """Clear staged rows so none are applied. This also purges the last merge's copy of rows that may now expire."""
    warehouse.read(VISITS).limit(0).write.parquet(
        _pending_folder(warehouse), mode="overwrite"
    )


def _applied_marker_path(warehouse: Warehouse, entry: Version) -> str:
    return f"{get_journal(warehouse).root}/applied/{entry.number}"
