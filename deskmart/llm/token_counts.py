"""Per-document token counts for a pretrained tokenizer, computed without encoding the full texts.

Subword pieces never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens. Every
distinct pre-token in the corpus is encoded once, and its count is joined to the documents' pre-token frequencies.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deskmart.functions.columns import column
from deskmart.llm import blocks, token_tables
from deskmart.llm.blocks import Texts, Tokens
from deskmart.llm.vocabularies import SPACE_MARK
from deskmart.sources import scratch

# Sentinel for any added token, such as an end-of-text marker. This byte never occurs in valid UTF-8.
_ADDED_TOKEN = b"\xff"


def count_pieces(
    docs: DataFrame,
    model: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_tokens: int = token_tables.MAX_COMMON_TOKENS,
) -> DataFrame:
    """Return the id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``model`` is the content of a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file.
    Counts match the library's without BOS/EOS tokens, truncation or padding. Null and empty texts have 0 bytes and
    0 tokens. Raises ``ValueError`` if the model cannot tokenize words independently. At most ``common_tokens`` counts
    are broadcast; this limit does not affect the result.
    """
    tokenizer = (
        _JsonTokenizer(model)
        if model.startswith(b"{")
        else _SentencePieceTokenizer(model)
    )
    pre_tokens_df = token_tables.count_tokens(
        docs, text_col, tokenizer.pre_tokens
    ).select("token", "frequency")
    lookup_df = blocks.with_text_metrics(
        pre_tokens_df,
        "token",
        lambda tokens: [tokenizer.count(tokens)],
        "n_tokens long",
    )
    text_bytes = blocks.to_utf8_bytes(text_col)
    texts_df = docs.select(
        column(id_col).alias("id"),
        length(text_bytes).cast("long").alias("n_bytes"),
        text_bytes.alias("text"),
    )
    totals_df = token_tables.sum_over_tokens(
        texts_df, tokenizer.pre_tokens, scratch.stage(lookup_df), common_tokens
    )
    return totals_df.withColumnRenamed("id", id_col)


class _SentencePieceTokenizer:
    """SentencePiece adapter. Each pre-token is a word with its leading spaces."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        spans_words = regex.compile(f"[^{SPACE_MARK}]{SPACE_MARK}").search
        if any(
            spans_words(self._processor.id_to_piece(piece_id))
            for piece_id in range(len(self._processor))
        ):
            raise ValueError(
                "The model has pieces that span words, so words cannot be counted apart"
            )

    def pre_tokens(self, texts: Texts) -> Tokens:
        texts = texts.map(self._normalize)
        is_space = texts.data == ord(" ")
        starts = texts.starts(is_space & ~np.roll(is_space, 1))
        return Tokens(texts.cut(starts), np.searchsorted(starts, texts.bounds))

    def count(self, tokens: Texts) -> list[int]:
        encode = self._processor.encode
        # Prepend a dummy word so the encoder neither trims nor adds leading spaces, matching the original context.
        prefix_length = len(encode(b"a"))
        return [
            (
                len(encode(b"a" + token)) - prefix_length
                if token.startswith(b" ")
                else len(encode(token))
            )
            for token in tokens
        ]

    def _normalize(self, text: bytes) -> bytes:
        return (
            self._processor.normalize(text.decode(errors="replace"))
            .replace(SPACE_MARK, " ")
            .encode()
        )


class _JsonTokenizer:
    """Hugging Face tokenizers adapter. Splits out added tokens, then normalizes and pre-tokenizes the other text."""

    def __init__(self, model: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(model)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if self._tokenizer.pre_tokenizer is None:
            raise ValueError(
                "The tokenizer has no pre-tokenizer, so words cannot be counted apart"
            )
        has_normalizer = self._tokenizer.normalizer is not None
        if any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or token.normalized
            and has_normalizer
            for token in added_tokens
        ):
            raise ValueError(
                "The tokenizer has added tokens that are not matched just as they are written"
            )
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._added = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )

    def pre_tokens(self, texts: Texts) -> Tokens:
        tokens_by_text = [
            pa.array(self._split(text.decode(errors="replace")), pa.large_binary())
            for text in texts
        ]
        return Tokens(
            pa.concat_arrays(tokens_by_text),
            blocks.lengths_to_offsets([len(tokens) for tokens in tokens_by_text]),
        )

    def count(self, tokens: Texts) -> list[int]:
        tokenize = self._tokenizer.model.tokenize
        return [
            1 if token == _ADDED_TOKEN else len(tokenize(token.decode()))
            for token in tokens
        ]

    def _split(self, text: str) -> Iterator[bytes]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for index, part in enumerate(self._added.split(text)):
            if index:
                yield _ADDED_TOKEN
            if normalized := part and (
                part if normalizer is None else normalizer.normalize_str(part)
            ):
                yield from (
                    token.encode()
                    for token, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )
