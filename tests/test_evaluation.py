"""Tests for answer quality evaluation and the run summary. Questions and manuals are synthetic."""

import pytest
from deskmart.queries import learning
from tests.comparison import assert_rows
from tests.samples import customer, append_to_feed, make_manual_row, visit


def test_run_summary_counts_outputs_of_both_jobs(spark, tmp_path):
    append_to_feed(
        tmp_path,
        "raw_visits",
        [visit(i, str(i), json_detalle=f"común propio{i}") for i in range(40)],
    )
    append_to_feed(tmp_path, "raw_customers", [customer("1")])
    append_to_feed(
        tmp_path,
        "kb_files",
        [
            make_manual_row("_a.md", "x" * 901),
            make_manual_row(".b/c.md", "…"),
            make_manual_row("d.txt", "no"),
        ],
    )
    assert_rows(learning.run_summary(spark, str(tmp_path)), [(38, 2, 38 + 2, 2, 4, 4)])
