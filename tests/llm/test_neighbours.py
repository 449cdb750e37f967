import math

import numpy as np
import pytest

from reelworks.llm import queries
from reelworks.llm.neighbours import PartitionIndex, find_nearest_neighbours
from reelworks.llm.routing import partition_graph, build_knn_graph
from reelworks.sources.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns


def build_vectors_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).coalesce(3)


def generate_clustered_vectors(count, num_clusters=8):
    rng = np.random.default_rng(1)
    centroids = 6 * rng.normal(size=(num_clusters, 12))
    return (
        centroids[np.arange(count) % num_clusters] + rng.normal(size=(count, 12))
    ).astype(np.float32)


def brute_force_neighbours(rows, query_ids, k=10):
    vectors = dict(rows)
    for query_id in query_ids:
        distances = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(distances[:k], start=1)
        )


def assert_same_neighbours(actual, expected):
    actual, expected = sorted(actual), sorted(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def test_graph_partitions_are_balanced_with_small_edge_cut():
    sample = generate_clustered_vectors(800).astype(float)
    neighbours = build_knn_graph(sample, 10)
    partition_ids = partition_graph(sample, neighbours, 8)
    assert (
        np.bincount(partition_ids).tolist() == [100] * 8
        and np.mean(partition_ids[neighbours] != partition_ids[:, None]) < 0.1
    )
    assert np.ptp(np.bincount(partition_graph(sample, neighbours, 7))) <= 1


def test_probing_all_partitions_in_small_tiles_is_exact_with_duplicate_vectors(spark):
    points = generate_clustered_vectors(600) + np.float32(1000)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors = build_vectors_df(spark, rows)
    index = PartitionIndex.build(vectors, max_training_rows=300)
    result = index.search(
        vectors.filter("vec_id % 10 = 0"), probes=len(index.sizes), tile_rows=40
    )
    assert index.sizes.sum() == 600 and len(index.sizes) > 1
    assert_same_neighbours(
        result.collect(), brute_force_neighbours(rows, range(0, 600, 10))
    )


def test_clustered_vectors_need_few_probes_and_measured_recall_is_accurate(spark):
    rows = list(enumerate(generate_clustered_vectors(1500).tolist()))
    vectors = build_vectors_df(spark, rows)
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 25 = 0")
    ).collect()
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(rows, range(0, 1500, 25))
    }
    recall = np.mean([(row.query_id, row.vec_id) in ground_truth for row in result])
    assert (
        result[0].probes <= 5
        and result[0].measured_recall == pytest.approx(recall)
        and recall >= 0.96
    )


def test_search_embeddings_meets_recall_target_with_exact_distances(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(
        queries.read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    ground_truth = {
        (row[0], row[2])
        for row in brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
    }
    result = queries.search_embeddings(spark, data_dir).collect()
    assert (
        len(result) == len(ground_truth)
        and np.mean([(row.query_id, row.vec_id) in ground_truth for row in result])
        >= 0.9
    )
    assert all(
        row.score
        == pytest.approx(math.dist(vectors[row.query_id], vectors[row.vec_id]))
        for row in result
    )


def test_search_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (3, [2.0**127, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 0.0]),
    ]
    vectors = with_conflicting_columns(build_vectors_df(spark, rows))
    assert_same_neighbours(
        find_nearest_neighbours(vectors, vectors).collect(),
        brute_force_neighbours(valid_rows, range(4)),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_search_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    assert (
        find_nearest_neighbours(
            build_vectors_df(spark, rows), build_vectors_df(spark, rows)
        ).collect()
        == []
    )
