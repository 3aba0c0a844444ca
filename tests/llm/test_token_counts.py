"""Compare token counts with encoding each full text using the tokenizer's own library."""

import random

import pytest
from tokenizers import AddedToken, Tokenizer

from deskmart.llm.token_counts import count_pieces
from deskmart.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_counts_match_library_and_ignore_truncation(spark, name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    rng = random.Random(2)
    parts = [
        *"  \n;tHe1É😀",
        "e\u0301",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        *("".join(rng.choices(parts, k=size)) for size in range(200)),
    ]
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    tokenizer.enable_truncation(8)

    rows = collect_sorted_by_id(
        count_pieces(
            make_documents(spark, texts), tokenizer.to_str().encode(), common_tokens=300
        )
    )

    assert [row.n_tokens for row in rows] == expected


def test_rejects_json_tokenizer_whose_counts_would_differ(spark):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    docs = make_documents(spark, ["a <mask>"])
    tokenizer.add_special_tokens([AddedToken("<mask>", lstrip=True)])
    with pytest.raises(ValueError, match="added tokens"):
        count_pieces(docs, tokenizer.to_str().encode())
    tokenizer.pre_tokenizer = None
    with pytest.raises(ValueError, match="no pre-tokenizer"):
        count_pieces(docs, tokenizer.to_str().encode())
