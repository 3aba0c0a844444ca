"""Tests that the operators have scalable query plans and produce results independent of the data layout."""

import re

import pytest
from pyspark.sql.functions import col, when

from deskmart.llm import queries, simhash
from tests.comparison import assert_rows, rows_of
from tests.llm.test_queries import REPORTS

ROW_WISE_QUERIES = [
    queries.personal_data,
    queries.quality_verdicts,
    queries.languages,
    queries.byte_bpe_round_trip,
]


@pytest.fixture(scope="module")
def two_layouts(spark, small_data, tmp_path_factory) -> list[str]:
    """Write a corpus subset in single-file and multi-file layouts, with a third of its rows sharing the same text."""
    docs = queries.read_table(spark, small_data, "documents").filter("doc_id < 450")
    docs = docs.withColumn(
        "text", when(col("doc_id") % 3 == 0, docs.first().text).otherwise(col("text"))
    )
    tables = {
        name: queries.read_table(spark, small_data, name)
        for name in ("labels", "benchmark")
    }
    data_dirs = [str(tmp_path_factory.mktemp("layout")) for _ in range(2)]
    for data_dir, n_files in zip(
        data_dirs, (1, 2 * spark.sparkContext.defaultParallelism)
    ):
        for name, df in (tables | {"documents": docs}).items():
            df.repartition(n_files).write.parquet(f"{data_dir}/{name}.parquet")
    return data_dirs


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS)
def test_results_are_independent_of_file_layout_batch_size_and_join_strategy(
    spark, two_layouts, configure, report
):
    expected = rows_of(report(spark, two_layouts[0]))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    configure("spark.sql.shuffle.partitions", 5)

    result = report(spark, two_layouts[1])

    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython",
        get_executed_plan(result),
    )
    assert report not in ROW_WISE_QUERIES or "Exchange" not in get_executed_plan(result)
    assert_rows(result, expected)
