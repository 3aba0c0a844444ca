"""Co-citation graph of the manuals, in which files are linked when the same answer cites them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
)

from deskmart.functions.citations import extract_cited_files
from deskmart.operators.components import label_components
from deskmart.operators.skew import compute_salt_buckets, skew_join
from deskmart.sources import scratch

# Scores are broadcast when the total size of file names and scores is within this limit.
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_SCORE = 32
_ITERATIONS_PER_CHECKPOINT = 4


def _count_cited_file_sets(audit_log: DataFrame) -> DataFrame:
    """Count the ``records`` for each distinct, sorted set of cited files.

    Frequent questions cite the same files repeatedly, so the result is much smaller than the log.
    """
    files = sort_array(array_distinct(extract_cited_files(col("citas"))))
    return audit_log.groupBy(files.alias("files")).agg(count("*").alias("records"))


def cocitations(audit_log: DataFrame) -> DataFrame:
    """Return each pair of co-cited files with the Jaccard similarity of the records that cite them.

    Pairs are generated only within one answer's citation list, never across the records of a frequently cited file.
    """
    file_sets = scratch.stage(_count_cited_file_sets(audit_log))
    exploded = file_sets.select(
        "files", "records", posexplode("files").alias("place", "archivo_a")
    )
    later_files = F.slice("files", col("place") + 2, size("files"))
    pairs = (
        exploded.withColumn("archivo_b", explode(later_files))
        .groupBy("archivo_a", "archivo_b")
        .agg(F.sum("records").alias("n_together"))
    )
    file_totals = exploded.groupBy("archivo_a").agg(F.sum("records"))
    for side in "ab":
        pairs = skew_join(
            pairs, file_totals.toDF(f"archivo_{side}", f"n_{side}"), f"archivo_{side}"
        )
    return pairs.selectExpr(
        "archivo_a",
        "archivo_b",
        "n_together",
        "n_together / (n_a + n_b - n_together) AS overlap",
    )


def group_cocited_files(audit_log: DataFrame) -> DataFrame:
    """Group files into the connected components of the co-citation graph."""
    star_edges = _count_cited_file_sets(audit_log).select(
        explode("files").alias("archivo"), get("files", 0).alias("first_file")
    )
    edges = scratch.stage(star_edges.distinct())
    return label_components(edges.select("archivo").distinct(), edges)


def rank_files(
    audit_log: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of the cited files.

    Each random walk step goes from a file to one of its citations, then to any citation in the same record.
    Scores are propagated through the records, so the file pairs within a record are never materialized.
    """
    cited_files = sort_array(extract_cited_files(col("citas")))
    list_counts = audit_log.groupBy(cited_files.alias("files")).agg(
        count("*").alias("records")
    )
    file_lists = scratch.stage(
        list_counts.withColumn("list", monotonically_increasing_id())
    )
    citation_counts = (
        file_lists.withColumn("archivo", explode("files"))
        .groupBy("archivo")
        .agg(F.sum("records").alias("n_citations"))
    )
    n_files, n_bytes = citation_counts.agg(
        count("*"), F.sum(octet_length("archivo") + _BYTES_PER_SCORE)
    ).first()
    if n_files == 0:
        return citation_counts.withColumn("score", lit(0.0))

    scores = citation_counts.withColumn("score", lit(1 / n_files))
    # Partition and sort by list up front so that averaging shares per list needs no further shuffle or sort.
    partitioned_citations = (
        file_lists.repartition("list")
        .sortWithinPartitions("list")
        .select("list", "records", explode("files").alias("archivo"))
    )
    with scratch.cached(partitioned_citations) as citations:
        salt_buckets = (
            compute_salt_buckets(citations, "archivo")
            if n_bytes > MAX_BROADCAST_BYTES
            else None
        )
        for remaining in reversed(range(iterations)):
            scores = _propagate_scores(citations, scores, salt_buckets).withColumn(
                "score", (1 - damping) / n_files + damping * col("score")
            )
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = scratch.checkpoint(scores)
    return scores


def _propagate_scores(
    citations: DataFrame, scores: DataFrame, salt_buckets: Column | None
) -> DataFrame:
    """Propagate file scores along citations, using a broadcast join or, given ``salt_buckets``, a salted join."""
    shares = scores.selectExpr("archivo", "score / n_citations AS share")
    if salt_buckets is None:
        contributions = citations.join(broadcast(shares), "archivo")
    else:
        contributions = skew_join(citations, shares, "archivo", pieces=salt_buckets)
    return (
        contributions.selectExpr(
            "archivo", "records", "avg(share) OVER (PARTITION BY list) AS share"
        )
        .groupBy("archivo")
        .agg(expr("sum(records) AS n_citations"), expr("sum(records * share) AS score"))
    )
