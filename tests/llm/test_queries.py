"""Tests for the reports and the pipeline on the sample corpus, edge-case tables and empty tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from deskmart.llm import queries
from deskmart.llm.byte_bpe import SPLIT_PATTERN
from deskmart.llm.vocabularies import read_ranks, resolve_tokenizer_path
from deskmart.sources import scratch
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)

REPORTS = [
    queries.toxicity_scores,
    queries.personal_data,
    queries.quality_verdicts,
    queries.deduplicated_passages,
    queries.near_duplicate_groups,
    queries.languages,
    queries.byte_bpe_round_trip,
    queries.document_token_counts,
    queries.document_likelihoods,
    queries.benchmark_overlap,
]
CONFLICTING_COLUMNS = (
    "id row label quality toxic score held_out spans kept N_WORDS fingerprint component_id chunks ids decoded token "
    "rare language draw item_id anchors n_tokens removed_bytes"
).split()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def table(data_dir: str, name: str, key_col: str, value_col: str) -> dict:
    columns = pq.read_table(f"{data_dir}/{name}.parquet").sort_by(key_col).to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


@pytest.fixture(scope="module")
def texts(small_data) -> dict:
    return table(small_data, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def byte_encoder() -> tiktoken.Encoding:
    ranks = read_ranks(resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=["odd", "empty"])
def awkward_data(request, spark, tmp_path_factory) -> str:
    """Write an empty corpus, or one with null and duplicate ids, duplicate rows, invalid UTF-8 and conflicting columns."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    valid_texts = [generate_text(seed, 60) for seed in range(4)]
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, *valid_texts, *valid_texts],
        [*range(len(EDGE_CASE_TEXTS)), *[None, None, 50, 50] * 2],
    )
    malformed_text = lit(b"\xff a@b.c \xc3 " + generate_text(9, 30).encode()).cast(
        "string"
    )
    malformed_df = make_documents(spark, [""], [60]).withColumn("text", malformed_text)
    labels = [(50, 1, 1), (50, 1, 1), (None, 0, 0), (1, None, None)]
    tables = {
        "documents": docs.union(malformed_df).withColumns(
            {name: lit("extra") for name in CONFLICTING_COLUMNS}
        ),
        "labels": spark.createDataFrame(labels, ["doc_id", "quality", "toxic"]),
        "benchmark": spark.createDataFrame(
            [(1, valid_texts[0]), (None, None)], ["item_id", "text"]
        ),
    }
    for name, df in tables.items():
        df.filter(lit(request.param == "odd")).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return data_dir


@pytest.mark.parametrize("report", REPORTS)
def test_report_returns_one_row_per_input_row_on_edge_case_data(
    spark, awkward_data, report
):
    ids = [
        row.doc_id
        for row in collect_sorted_by_id(
            queries.read_table(spark, awkward_data, "documents")
        )
    ]
    assert [
        row.doc_id for row in collect_sorted_by_id(report(spark, awkward_data))
    ] == ids


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns_on_edge_case_data(spark, awkward_data, stage):
    docs = queries.read_table(spark, awkward_data, "documents")
    result = stage(spark, docs, awkward_data)
    assert result.dtypes == docs.dtypes
    assert {row[name] for row in result.collect() for name in CONFLICTING_COLUMNS} == (
        set() if docs.isEmpty() else {"extra"}
    )


def test_pipeline_runs_on_edge_case_data(spark, awkward_data):
    is_empty = queries.read_table(spark, awkward_data, "documents").isEmpty()
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, awkward_data))
    assert [row.doc_id for row in rows] == ([] if is_empty else [None, 50, 50, 60])


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_data):
    labels = table(large_data, "labels", "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, large_data).collect()
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in held_out_rows]
    ).T
    assert all(row.held_out == (fold(row.doc_id, 5) == 0) for row in rows)
    assert y_true[y_pred == 1].mean() > 0.95 and y_pred[y_true == 1].mean() > 0.85


def test_language_accuracy_on_held_out_documents(spark, small_data):
    labels = table(small_data, "documents", "doc_id", "lang")
    rows = queries.languages(spark, small_data).collect()
    assert all(row.held_out == (fold(row.doc_id, 4) == 2) for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_personal_data_digests(spark, small_data, texts):
    for row in queries.personal_data(spark, small_data).collect():
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.base_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(spans)) and set(spans) <= set(
            row.spans.split(",")
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans)
            for kind in brute_force.PATTERNS
        ]


def test_quality_verdicts_match_reference_counts_and_labels(spark, small_data, texts):
    labels = table(small_data, "labels", "doc_id", "quality")
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, small_data))
    assert [row[1:7] for row in rows] == [
        brute_force.quality_counts(text) for text in texts.values()
    ]
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.97


def test_near_duplicate_groups(spark, small_data, texts):
    fingerprints = [brute_force.simhash(text) for text in texts.values()]
    ids = list(texts)
    groups = brute_force.components(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[group])
        for doc_id, fingerprint, group in zip(ids, fingerprints, groups)
    ]
    assert (
        collect_sorted_by_id(queries.near_duplicate_groups(spark, small_data))
        == expected
    )


def test_token_digests_and_counts(spark, small_data, texts, byte_encoder):
    piece_encoder = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_VOCABULARY))
    )
    for doc_id, *digests in queries.byte_bpe_round_trip(spark, small_data).collect():
        ids = byte_encoder.encode_ordinary(texts[doc_id])
        assert digests == [
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(texts[doc_id]),
        ]
    for doc_id, *sizes in queries.document_token_counts(spark, small_data).collect():
        n_tokens = len(piece_encoder.encode(texts[doc_id]))
        assert sizes == [len(texts[doc_id].encode()), n_tokens, n_tokens > 4096]


def test_likelihood_baseline(spark, small_data, texts):
    is_training = [fold(doc_id, 7) != 2 for doc_id in texts]
    rows = collect_sorted_by_id(queries.document_likelihoods(spark, small_data))
    assert [not row.held_out for row in rows] == is_training
    np.testing.assert_allclose(
        [row[2:6] for row in rows],
        brute_force.word_baseline(texts.values(), is_training),
        1e-9,
    )


def test_benchmark_overlap(spark, small_data, texts):
    items = table(small_data, "benchmark", "item_id", "text").items()
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            bool(hits),
        )
        for doc_id, (n_words, hits, ids) in zip(
            texts, brute_force.contamination(texts.values(), items)
        )
    ]
    assert (
        collect_sorted_by_id(queries.benchmark_overlap(spark, small_data)) == expected
    )


def test_each_pipeline_stage_produces_expected_output(
    spark, small_data, texts, byte_encoder
):
    docs = queries.read_table(spark, small_data, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = scratch.stage(stage(spark, docs, small_data))
        results.append(collect_sorted_by_id(docs))
    filtered, deduplicated, decontaminated, redacted, encoded = results

    assert 0.75 * len(texts) < len(filtered) < len(texts)
    groups = brute_force.components(
        [brute_force.simhash(row.text) for row in filtered], 2
    )
    assert (
        deduplicated
        == [filtered[first_index] for first_index in sorted(set(groups))]
        != filtered
    )
    items = table(small_data, "benchmark", "item_id", "text").items()
    hits = brute_force.contamination([row.text for row in deduplicated], items)
    assert (
        decontaminated
        == [row for row, (_, hit_words, _) in zip(deduplicated, hits) if not hit_words]
        != deduplicated
    )
    has_changed = [after != before for before, after in zip(decontaminated, redacted)]
    assert has_changed == [
        bool(brute_force.base_spans(row.text)) for row in decontaminated
    ]
    assert not any(
        brute_force.base_spans(row.text) or row.n_chars != len(row.text)
        for row in redacted
    )
    assert [row.ids for row in encoded] == [
        byte_encoder.encode_ordinary(row.text) for row in redacted
    ]
    assert all(row.round_trip_ok for row in encoded)
