"""Tests for the question-answering job and its outputs. The questions are synthetic."""

import json

import pytest
from deskmart.plans import dashboard
from deskmart.sources.feeds import feed_path
from tests.comparison import assert_rows
from tests.samples import (
    change,
    chunk,
    create_feed_df,
    append_to_feed,
    make_manual_row,
    question,
    request,
    make_embedding,
)

CHUNKS = [
    chunk(1, "a.md", 1, make_embedding(1.0), "ñ" * 400),
    chunk(2, "a.md", 2, make_embedding(0.6, 0.8), "dos"),
    chunk(3, "b.md", 1, make_embedding(0.0, 1.0)),
    chunk(4, "b.md", 2, make_embedding(-1.0)),
]
QUESTIONS = [
    question(2, make_embedding(1.0), "é" * 600),
    question(1, make_embedding(0.0, -1.0)),
    question(3, None),
    question(4, make_embedding(1.0), ""),
]


@pytest.fixture
def index_path(tmp_path):
    append_to_feed(tmp_path, "kb_index", CHUNKS)
    return feed_path(str(tmp_path), "kb_index")


def test_publishing_overwrites_latency_gauge(spark, tmp_path):
    dashboard.publish_latest_latency(
        create_feed_df(spark, "api_requests", [request(1, 0, 22.519)]), str(tmp_path)
    )
    assert_rows(
        dashboard.publish_latest_latency(
            create_feed_df(spark, "api_requests", []), str(tmp_path)
        ),
        [(0.0, None)],
    )
    assert json.loads((tmp_path / dashboard.GAUGE_FILE).read_text()) == {
        "last_latency_ms": 0,
        "updated_at": None,
    }
