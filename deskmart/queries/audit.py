"""Audit log reports, used to tune chunking and identify manuals that need improvement."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.operators import audit, citation_graph
from deskmart.sources.feeds import read_feed


def audit_citation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citation count, position statistics and last cited date for each chunk."""
    return audit.citation_stats(read_feed(spark, data_dir, "ask_audit"))


def audit_unanswered_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of questions that had no answer in the manuals."""
    return audit.daily_unanswered_rate(read_feed(spark, data_dir, "ask_audit"))


def frequent_unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequently unanswered questions."""
    return audit.top_unanswered_questions(read_feed(spark, data_dir, "ask_audit"))


def index_citation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uncited chunks and dangling citations for each manual."""
    return audit.index_coverage(
        read_feed(spark, data_dir, "kb_index"), read_feed(spark, data_dir, "ask_audit")
    )


def file_cocitations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of manuals cited in the same answer."""
    return citation_graph.cocitations(read_feed(spark, data_dir, "ask_audit"))


def cited_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group manuals into connected components of the co-citation graph."""
    return citation_graph.group_cocited_files(read_feed(spark, data_dir, "ask_audit"))


def rank_cited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manual's PageRank in the merged citation graph, to prioritize central manuals for maintenance."""
    return citation_graph.rank_files(read_feed(spark, data_dir, "ask_audit"))
