"""Publish the dashboard's two single-record JSON files: the latest citation graph and the latency gauge."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from deskmart.operators.answers import GRAPH_CATEGORIES
from deskmart.operators.gauge import latest_latency
from deskmart.sources import files

GRAPH_FILE = "graph.json"
GAUGE_FILE = "gauge.json"


def publish_latest_graph(graphs: DataFrame, dashboard_dir: str) -> None:
    """Overwrite the graph file with the latest question's graph, or write an empty graph if neither exists yet."""
    spark = graphs.sparkSession
    path = f"{dashboard_dir}/{GRAPH_FILE}"
    latest = (
        graphs.orderBy(desc("asked_at"), desc("question_id"))
        .select("nodes", "links", "categories")
        .first()
    )
    if latest:
        _write_json(spark, path, latest.asDict(recursive=True))
    elif not files.exists(spark, path):
        _write_json(
            spark,
            path,
            {
                "nodes": [],
                "links": [],
                "categories": [{"name": name} for name in GRAPH_CATEGORIES],
            },
        )


def publish_latest_latency(requests: DataFrame, dashboard_dir: str) -> DataFrame:
    """Overwrite the gauge file with the latest request's latency and timestamp, and read it back."""
    spark = requests.sparkSession
    path = f"{dashboard_dir}/{GAUGE_FILE}"
    latest = latest_latency(requests).select("last_latency_ms", "updated_at")
    _write_json(spark, path, latest.first().asDict())
    return spark.read.schema(latest.schema).json(path)


def _write_json(spark: SparkSession, path: str, record: dict) -> None:
    files.write_text(spark, path, json.dumps(record, ensure_ascii=False) + "\n")
