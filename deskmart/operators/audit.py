"""Audit log metrics for the manuals: citation statistics and unanswered questions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    window,
)

from deskmart.functions.columns import prevent_inlining
from deskmart.functions.text import fold_case_and_spacing
from deskmart.functions.times import parse_time, utc_day


def _logged_at() -> Column:
    return parse_time(col("ts"))


def _n_citations() -> Column:
    return coalesce(array_size("citas"), lit(0))


def _unanswered_rate_aggregates() -> list[Column]:
    n_questions = count("*")
    n_unanswered = count_if(_n_citations() == 0)
    return [
        n_questions.alias("n_questions"),
        n_unanswered.alias("n_unanswered"),
        (n_unanswered / n_questions).alias("unanswered_share"),
    ]


def explode_citations(audit_log: DataFrame) -> DataFrame:
    """Return one row per citation that names a file, with its 1-based position (``place``) and ``logged_at``."""
    return (
        audit_log.withColumn("logged_at", _logged_at())
        .select("logged_at", posexplode("citas"))
        .select(
            "col.archivo", "col.fragmento", (col("pos") + 1).alias("place"), "logged_at"
        )
        .filter(col("archivo") != "")
    )


def citation_stats(audit_log: DataFrame) -> DataFrame:
    """Compute citation counts, mean citation position and last cited day for each chunk."""
    return (
        explode_citations(audit_log)
        .groupBy("archivo", "fragmento")
        .agg(
            count("*").alias("n_citations"),
            count_if(col("place") == 1).alias("n_first"),
            avg("place").alias("mean_place"),
            utc_day(F.max("logged_at")).alias("last_cited_day"),
        )
    )


def daily_unanswered_rate(audit_log: DataFrame) -> DataFrame:
    """Compute the share of records without citations per UTC day. Invalid timestamps are grouped under null."""
    return audit_log.groupBy(utc_day(_logged_at()).alias("audit_day")).agg(
        *_unanswered_rate_aggregates(), avg(_n_citations()).alias("mean_citations")
    )


def sliding_unanswered_rate(
    audit_log: DataFrame, duration: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Compute the share of records without citations over sliding windows, for batch or streaming input."""
    windows = audit_log.withColumn("logged_at", prevent_inlining(_logged_at())).groupBy(
        window("logged_at", duration, slide)
    )
    return (
        windows.agg(*_unanswered_rate_aggregates())
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def top_unanswered_questions(audit_log: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` most frequently unanswered questions, ignoring case and spacing."""
    order_by = [desc("n_unanswered"), "question_text"]
    return (
        audit_log.groupBy(fold_case_and_spacing("pregunta").alias("question_text"))
        .agg(
            count_if(_n_citations() == 0).alias("n_unanswered"),
            count("*").alias("n_asked"),
        )
        .filter("n_unanswered > 0")
        .orderBy(*order_by)
        .limit(top_n)
        .withColumn("sort_order", row_number().over(Window.orderBy(*order_by)))
    )


def index_coverage(index: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Count, per file, the indexed chunks that were never cited and the citations with no matching chunk."""
    indexed = index.select(
        "archivo", "fragmento", lit(1).alias("chunks"), lit(0).alias("cited")
    )
    cited = explode_citations(audit_log).select(
        "archivo", "fragmento", lit(0).alias("chunks"), lit(1).alias("cited")
    )
    return (
        indexed.unionByName(cited)
        .groupBy("archivo", "fragmento")
        .agg(F.sum("chunks").alias("chunks"), F.sum("cited").alias("cited"))
        .withColumn(
            "matched", expr("fragmento IS NOT NULL AND chunks > 0 AND cited > 0")
        )
        .groupBy("archivo")
        .agg(
            F.sum("chunks").alias("n_chunks"),
            expr("sum(if(matched, 0, chunks))").alias("n_uncited_chunks"),
            F.sum("cited").alias("n_citations"),
            expr("sum(if(matched, 0, cited))").alias("n_dangling"),
        )
    )
