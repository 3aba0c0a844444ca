"""Tests for SimHash fingerprints, vantage-point trees and near-duplicate groups against all-pairs comparison."""

import random

import numpy as np
import pytest

from deskmart.llm import vantage_tree
from deskmart.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from deskmart.operators.components import connected_components
from tests.llm import brute_force
from tests.llm.corpora import make_documents, generate_text


def clustered_points(count: int) -> np.ndarray:
    """Generate random fingerprints, chains of near-duplicates derived from them, and one dense cluster."""
    rng = random.Random(count)
    points = [rng.getrandbits(64) for _ in range(count // 3)]
    for _ in range(count // 3):
        points.append(
            rng.choice(points)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
        points.append(points[0] ^ sum(1 << bit for bit in rng.sample(range(24), 4)))
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize("reach", [0, 2, 3])
def test_sharded_tree_search_matches_brute_force_pairs(reach):
    points = clustered_points(4500)
    rows, columns = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= reach, 1)
    )
    shards = dict(
        vantage_tree.route_to_leaves(
            vantage_tree.build_tree(points[::16], reach, 64), points, reach
        )
    )

    batches = [
        batch
        for shard in shards.values()
        for batch in vantage_tree.find_close_pairs(shard, reach)
    ]

    assert {pair for batch in batches for pair in zip(*batch)} == set(
        zip(points[rows], points[columns])
    )
    assert max(map(len, shards.values())) < len(points) / 2


def test_connected_components_across_shards_match_brute_force(spark):
    points = np.sort(clustered_points(2400).view(np.int64))
    expected = brute_force.components(points.view(np.uint64).tolist(), 2)
    fingerprints = spark.createDataFrame(
        [(point,) for point in points.tolist()], "fingerprint long"
    )

    component_ids = dict(
        connected_components(link_fingerprints(fingerprints)).collect()
    )

    assert [component_ids.get(point, point) for point in points.tolist()] == points[
        expected
    ].tolist()


def test_deduplication_preserves_distinct_texts_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    docs = make_documents(
        spark, [text_a, text_a, text_b, text_c, text_c], ids=[1, 1, 1, None, None]
    )
    assert sorted(row.text for row in drop_near_duplicates(docs).collect()) == sorted(
        [text_a, text_b, text_c]
    )
