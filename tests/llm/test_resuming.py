"""Tests that an interrupted pipeline resumes from its checkpoints unless its input has changed."""

import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents


def test_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    calls = []
    for name in ("documents", "labels", "benchmark"):
        make_documents(spark, ["a", "b", "c"]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )

    def make_stage(name, condition):
        return name, lambda spark, docs, input_dir: calls.append(name) or docs.filter(
            condition
        )

    def run_pipeline(second_condition):
        calls.clear()
        stages = [
            make_stage("first", "doc_id > 0"),
            make_stage("second", second_condition),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return [
            df.count()
            for df in corpus_pipeline.run_with_checkpoints(
                spark, data_dir, output_dir
            ).values()
        ]

    with pytest.raises(Exception, match="stopped midway"):
        run_pipeline("if(doc_id = 2, raise_error('stopped midway'), true)")
    assert (run_pipeline("doc_id > 1"), calls) == ([2, 1], ["second"])
    assert (run_pipeline("doc_id > 1"), calls) == ([2, 1], [])

    for name in ("documents", "benchmark"):
        make_documents(spark, ["d"], ids=[3]).write.parquet(
            f"{data_dir}/{name}.parquet", "append"
        )
        assert (run_pipeline("doc_id > 1"), calls) == ([3, 2], ["first", "second"])
