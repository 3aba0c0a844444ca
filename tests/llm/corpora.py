"""Small test corpora. All text is synthetic, including anything that resembles personal data or insults."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "  three  WORDS here ",
    "\x00 nul \x1c separators\x85 and\xa0other spaces\u3000",
    "ÉCOLE école İstanbul ǅ ß ẞ ﬁ é \ufeff \ufffd",
    "日本語のテキストには空白がありません。" * 20,
    "emoji 👩‍👩‍👧 😀😀😀 𝒳 ½ ² ٣",
    "it's I'LL we've <|endoftext|> <s> </s> <unk> <0x41> ▁marked ▁▁ 12345",
    "line\nline\n\n \n \nline\r\nline\r\nline",
    "a b c d e f g h " * 5,
    "trailing spaces   \n\n   ",
    "x" * 3000,
    " " * 700,
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "ba ke di lo mu na re si to vu wa ye zo chi fra glu",
) -> str:
    """Generate random words of one to four syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame, with sequential ids from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in zip(ids, texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by ``doc_id``, treating null ids as -1."""
    return sorted(
        df.collect(), key=lambda row: -1 if row.doc_id is None else row.doc_id
    )
