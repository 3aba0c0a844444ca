"""Tests that byte-level BPE encoding matches tiktoken and that decoding restores the input exactly."""

import random

import numpy as np
import pytest
import tiktoken

from deskmart.llm.byte_bpe import SPLIT_PATTERN, decode, encode
from deskmart.llm.pair_table import MISSING, PairHashTable
from deskmart.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)

BYTES = {bytes([byte]): byte for byte in range(256)}


def assert_matches_tiktoken(spark, ranks, texts):
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = collect_sorted_by_id(
        decode(encode(make_documents(spark, texts), ranks), ranks)
    )
    assert (
        collect_sorted_by_id(
            encode(make_documents(spark, texts), ranks, round_trip=True)
        )
        == rows
    )
    assert [row.ids for row in rows] == [
        reference_encoder.encode_ordinary(text or "") for text in texts
    ]
    assert [bytes(row.decoded).decode() for row in rows] == [
        text or "" for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_across_piece_lengths(spark, name):
    long_word = generate_text(1, 8000).replace(" ", "")
    unicode_text = " ".join(
        f"a{chr(codepoint)}'s {chr(codepoint)}\n\n{chr(codepoint)}"
        for codepoint in range(0x3100)
    )
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 400_000), long_word, unicode_text]
    texts += [long_word[:size] for size in range(1, 300)] + [
        char * size for char in "a= é" for size in range(70)
    ]
    assert_matches_tiktoken(spark, read_ranks(resolve_tokenizer_path(name)), texts)


def test_ties_merge_leftmost_with_arbitrary_ranks(spark):
    rng = random.Random(4)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(50)
    )
    ranks = BYTES | {token: 256 + i for i, token in enumerate(tokens)}
    assert_matches_tiktoken(
        spark,
        ranks,
        ["".join(rng.choices("aab", k=size % 400)) for size in range(0, 2000, 3)],
    )


def test_unknown_and_null_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [256], [-1]]
    df = spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<int>")
    assert [
        row.decoded for row in collect_sorted_by_id(decode(df.coalesce(1), BYTES))
    ] == [b"hi", b"", None, None, None, None]


def test_pair_hash_table_matches_dict_lookups():
    pairs = np.random.default_rng(1).integers(0, 200, (20_000, 2))
    entries = {
        (left, right): i for i, (left, right) in enumerate(pairs[:8000].tolist())
    }
    table = PairHashTable(entries)
    expected = [entries.get(tuple(pair), MISSING) for pair in pairs.tolist()]
    assert (
        table.get(*pairs.T).tolist()
        == [table.get_one(*pair) for pair in pairs.tolist()]
        == expected
    )
