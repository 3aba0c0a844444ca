"""Brute-force reference implementations that compute the operators' exact results."""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import combinations

import xxhash

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn_checksum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 13 <= len(digits) <= 19 and luhn_checksum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def simhash(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def components(fingerprints: Sequence[int], max_distance: int) -> list[int]:
    """Label each fingerprint with the smallest index in its connected component."""
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance and labels[
            i
        ] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def word_baseline(
    texts: Sequence[str | None], is_training: Sequence[bool]
) -> list[tuple]:
    tokenized_docs = [[*words(lower(text)), None] for text in texts]
    counts = Counter(
        token
        for tokens, in_train in zip(tokenized_docs, is_training)
        if in_train
        for token in tokens
    )
    total = counts.total()
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for tokens in tokenized_docs
    ]


def segmentations(word: bytes, pieces: Mapping[bytes, float]) -> list[list[bytes]]:
    if not word:
        return [[]]
    prefixes = (
        word[:size] for size in range(1, len(word) + 1) if word[:size] in pieces
    )
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in segmentations(word[len(prefix) :], pieces)
    ]


def contamination(
    texts: Sequence[str | None], items: Sequence[tuple], window: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index: dict[tuple, set] = {}
    for item_id, item_tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(item_tokens) - window + 1, bool(item_tokens))):
            ngram_index.setdefault(item_tokens[i : i + window], set()).add(item_id)
    results = []
    for tokens in map(tokenize, texts):
        spans = (
            (i, i + size)
            for size in set(map(len, ngram_index))
            for i in range(len(tokens) - size + 1)
        )
        matches = [
            (start, end) for start, end in spans if tokens[start:end] in ngram_index
        ]
        item_ids = {
            item_id
            for start, end in matches
            for item_id in ngram_index[tokens[start:end]]
        } - {None}
        results.append(
            (
                len(tokens),
                sorted({i for span in matches for i in range(*span)}),
                sorted(item_ids),
            )
        )
    return results
