"""Brute-force TF-IDF search in pure Python that scores every question-chunk pair."""

import math
import re
from collections import Counter
from collections.abc import Sequence


def tokens(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def brute_force_tf_idf_search(
    questions: Sequence[str],
    chunks: Sequence[str],
    k: int = 5,
    max_distance: float = 1.8,
) -> list[tuple]:
    """Return ``(question_idx, rank, chunk_idx, distance)`` for each question's top ``k`` within ``max_distance``."""
    doc_freq = Counter(token for chunk in chunks for token in set(tokens(chunk)))

    def to_unit_vector(text: str) -> dict[str, float]:
        term_freq = Counter(token for token in tokens(text) if token in doc_freq)
        weights = {
            token: count * math.log(len(chunks) / doc_freq[token])
            for token, count in term_freq.items()
        }
        norm = math.hypot(*weights.values())
        return {token: weight / norm for token, weight in weights.items() if weight}

    chunk_vectors = [*map(to_unit_vector, chunks)]
    hits = []
    for question_idx, question_vector in enumerate(map(to_unit_vector, questions)):
        cosines = (
            math.fsum(
                weight * chunk_vector.get(token, 0)
                for token, weight in question_vector.items()
            )
            for chunk_vector in chunk_vectors
        )
        ranked = sorted(
            (round(max(2 - 2 * cosine, 0.0), 9), chunk_idx)
            for chunk_idx, cosine in enumerate(cosines)
        )
        hits += [
            (question_idx, rank, chunk_idx, distance)
            for rank, (distance, chunk_idx) in enumerate(ranked[:k], 1)
            if distance <= max_distance
        ]
    return hits
