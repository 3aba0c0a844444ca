"""Visits and customers seen together."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    grouping_id,
    lag,
    length,
    lit,
    ltrim,
    regexp_replace,
    row_number,
    upper,
    when,
)

from deskmart.functions.privacy import masked_tail, pseudonymize
from deskmart.functions.text import strip
from deskmart.functions.times import utc_day
from deskmart.operators.billing import has_status
from deskmart.operators.components import label_components
from deskmart.operators.recurrence import mark_recurrence
from deskmart.operators.skew import many_to_many_join, skew_join
from deskmart.sources import scratch

# Documents up to this length are placeholders that the desk types in, not identities.
PLACEHOLDER_LENGTH = 4


def enrich(
    visits: DataFrame, customers: DataFrame, how: str = "left", suffix: str = "_cliente"
) -> DataFrame:
    """Pair each visit with every customer row of its id. Customer columns that clash get ``suffix``."""
    clashes = set(customers.columns) & set(visits.columns) - {"id_cliente"}
    renamed = customers.withColumnsRenamed({name: name + suffix for name in clashes})
    return many_to_many_join(visits, renamed, "id_cliente", how)


def _normalize_id(customer_id: Column | str) -> Column:
    """An id without the padding, final ``.0`` and leading zeros that a trip through a spreadsheet changes."""
    return ltrim(regexp_replace(strip(customer_id), r"\.0\z", ""), lit("0"))


def find_orphan_visits(
    visits: DataFrame, customers: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """The visits whose id matches no customer, with the likely ``cause``.

    That is ``customer_dropped`` if cleaning lost the customer's row, ``id_encoding`` if a customer has the
    same id in another spelling, and otherwise ``unknown``.
    """
    exported = raw_customers.select(
        upper("id_cliente").alias("id_cliente"), lit(True).alias("exported")
    )
    respelled = customers.select(
        _normalize_id("id_cliente").alias("bare_id"), lit(True).alias("respelled")
    )
    cause = when(col("exported"), "customer_dropped").when(
        col("respelled"), "id_encoding"
    )
    causes = (
        visits.select("id_cliente")
        .distinct()
        .join(
            customers.select("id_cliente", lit(True).alias("known")).distinct(),
            "id_cliente",
            "left",
        )
        .filter(col("known").isNull())
        .join(exported.distinct(), "id_cliente", "left")
        .withColumn("bare_id", _normalize_id("id_cliente"))
        .join(respelled.distinct(), "bare_id", "left")
        .select("id_cliente", cause.otherwise("unknown").alias("cause"))
    )
    # Orphan ids are usually few. Once staged, their size is known and the visits need no shuffle.
    return skew_join(visits, scratch.stage(causes), "id_cliente")


def visit_history(visits: DataFrame) -> DataFrame:
    """Each customer's visit days in order, with the gap since the previous one and the billing so far."""
    days = visits.groupBy(
        "id_cliente", utc_day("fecha_atencion").alias("visit_day")
    ).agg(
        count("*").alias("n_visits"),
        coalesce(F.sum("valor_facturado"), lit(0.0)).alias("billed"),
    )
    history = Window.partitionBy("id_cliente").orderBy("visit_day")
    return days.withColumns(
        {
            "day_number": row_number().over(history),
            "days_since_previous": datediff(
                "visit_day", lag("visit_day").over(history)
            ),
            "billed_to_date": F.sum("billed").over(history),
        }
    ).drop("billed")


def density(customers: DataFrame, visits: DataFrame) -> DataFrame:
    """Distinct registered and served customers per city and segment, per city, per segment and in all."""
    served = visits.select("id_cliente", lit(True).alias("served")).distinct()
    placed = (
        customers.select("id_cliente", "ciudad", "segmento")
        .distinct()
        .join(served, "id_cliente", "left")
    )
    levels = {
        "city_segment": ["ciudad", "segmento"],
        "city": ["ciudad"],
        "segment": ["segmento"],
        "all": [],
    }
    # One row per customer and group first, so that no distinct count is needed afterwards.
    memberships = placed.groupingSets(
        [["id_cliente", *columns] for columns in levels.values()],
        "id_cliente",
        "ciudad",
        "segmento",
    ).agg(
        lit(list(levels))[grouping_id()].alias("group_level"),
        F.max("served").alias("served"),
    )
    return memberships.groupBy("group_level", "ciudad", "segmento").agg(
        count("*").alias("n_customers"), count("served").alias("n_served")
    )


def overview(customers: DataFrame, visits: DataFrame, events: DataFrame) -> DataFrame:
    """One row per customer id with its billing, recurrence and app latency."""
    days = visits.groupBy(
        "id_cliente", utc_day("fecha_proceso").alias("fecha_proceso")
    ).agg(
        count("*").alias("n_visits"),
        F.sum(when(has_status(), col("valor_facturado"))).alias("billed"),
        F.max("fecha_atencion").alias("last_visit"),
    )
    served = (
        mark_recurrence(days)
        .groupBy("id_cliente")
        .agg(
            F.sum("n_visits").alias("n_visits"),
            F.sum("billed").alias("completed_billing"),
            utc_day(F.max("last_visit")).alias("last_visit_day"),
            bool_or("recurs").alias("ever_recurred"),
        )
    )
    app_use = events.groupBy(upper("id_cliente").alias("id_cliente")).agg(
        count("*").alias("n_events"), avg("latencia_ms").alias("mean_latency_ms")
    )
    return (
        customers.select("id_cliente")
        .distinct()
        .join(served, "id_cliente", "left")
        .join(app_use, "id_cliente", "left")
        .fillna(
            {
                "n_visits": 0,
                "completed_billing": 0.0,
                "ever_recurred": False,
                "n_events": 0,
            }
        )
    )


def resolve_identities(customers: DataFrame, visits: DataFrame) -> DataFrame:
    """Group the customer ids that chains of shared identity documents tie to one person."""
    shown = visits.select("id_cliente", col("documento_cliente").alias("documento"))
    uses = scratch.stage(
        customers.select("id_cliente", "documento").unionByName(shown).distinct()
    )
    # Linking each user of a document to its smallest user connects the same ids as linking all pairs.
    shared = (
        uses.filter(length("documento") > PLACEHOLDER_LENGTH)
        .groupBy("documento")
        .agg(F.min("id_cliente").alias("first_user"), count("*").alias("users"))
        .filter("users > 1")
    )
    links = skew_join(uses, shared, "documento").select("id_cliente", "first_user")
    return label_components(uses.select("id_cliente").distinct(), links)


def deidentify_visits(visits: DataFrame, secret: str) -> DataFrame:
    """The visit columns that segmentation needs, with two stand-ins for the identity document."""
    document = col("documento_cliente")
    return visits.select(
        "id_atencion",
        utc_day("fecha_atencion").alias("visit_day"),
        "estado",
        "canal_ingreso",
        "valor_facturado",
        masked_tail(document).alias("document_tail"),
        pseudonymize(visits.sparkSession, document, secret).alias("document_hash"),
    )
