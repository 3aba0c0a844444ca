"""Test exact, lexical and approximate search and clustering against brute-force NumPy implementations."""

import numpy as np
import pyarrow as pa
import pytest

from deskmart.arrow import from_matrix
from deskmart.queries import manuals
from deskmart.sources.feeds import read_feed
from deskmart.sources.published import PublishedTable


def table(spark, id_column, matrix, column="embedding"):
    arrow_table = pa.table(
        {
            id_column: np.arange(len(matrix)),
            column: from_matrix(np.asarray(matrix, np.float32)),
        }
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def compute_squared_distances(points, reference_points):
    return np.square(points[:, None].astype(np.float64) - reference_points).sum(axis=2)


def brute_force_knn(question_vectors, chunk_vectors, k):
    return [
        (question_id, rank, int(chunk_id), float(distances[chunk_id]))
        for question_id, distances in enumerate(
            compute_squared_distances(question_vectors, chunk_vectors)
        )
        for rank, chunk_id in enumerate(np.argsort(distances, kind="stable")[:k], 1)
    ]


def make_bags_of_words(term_id_lists, idfs):
    struct_type = pa.struct(
        [("ids", pa.list_(pa.int64())), ("idfs", pa.list_(pa.float64()))]
    )
    return pa.chunked_array(
        [
            [
                {"ids": ids, "idfs": np.asarray(idfs)[ids]}
                for ids in map(np.sort, term_id_lists)
            ]
        ],
        struct_type,
    )


def test_clustering_converges_reduces_variance_and_persists_centroids(
    spark, large_data, tmp_path
):
    _, labels, reported_distances = map(
        np.array,
        zip(
            *sorted(
                manuals.cluster_index_chunks(
                    spark, large_data, output_dir=str(tmp_path)
                ).collect()
            )
        ),
    )
    points = np.array(
        [
            row.embedding
            for row in read_feed(spark, large_data, "kb_index")
            .orderBy("chunk_id")
            .collect()
        ]
    )
    assert set(labels) == set(range(16))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(16)])
    centroid_distances = compute_squared_distances(points, centroids)
    assert reported_distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels]
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        reported_distances.sum() <= 0.8 * np.square(points - points.mean(axis=0)).sum()
    )
    stored_centroids = sorted(
        PublishedTable(spark, str(tmp_path / "centres")).read().collect()
    )
    assert np.allclose([row.centre for row in stored_centroids], centroids)
