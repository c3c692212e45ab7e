"""Tests for nearest-neighbour search and near-duplicate embedding detection against brute-force references."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from graftline.llm import queries, queries_sql
from graftline.llm.permutation_index import (
    PermutationIndex,
    build_index,
    footrule_distance,
    open_index,
)
from graftline.llm.projection_forest import (
    ProjectionForest,
    ForestSettings,
    find_near_duplicate_vectors,
)
from graftline.llm.vectors import l2_normalize
from tests.compare import assert_same_table, run_sql, collect_sorted_tuples

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label STRING"


def make_invalid_vectors(dimension):
    padding = [1.0] * (dimension - 1)
    vectors = [
        None,
        [],
        [0.0] * dimension,
        padding,
        [None, *padding],
        [np.nan, *padding],
        [np.inf, *padding],
        [-np.inf, *padding],
    ]
    return [(-i, vector, None) for i, vector in enumerate(vectors, 1)]


def brute_force_knn(points, query_id, k=10):
    distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
    return [
        (int(vec_id), distances[vec_id])
        for vec_id in np.argsort(distances, kind="stable")
        if vec_id != query_id
    ][:k]


def test_footrule_distance_sums_rank_differences():
    rng = np.random.default_rng(0)
    postings, query_permutations = (
        np.array([rng.permutation(20)[:6] for _ in range(count)]) for count in (7, 3)
    )

    def rank(permutation, pivot):
        return permutation.tolist().index(pivot) if pivot in permutation else 6

    expected = [
        [
            sum(abs(rank(a, pivot) - rank(b, pivot)) for pivot in range(20))
            for b in postings
        ]
        for a in query_permutations
    ]
    assert footrule_distance(postings, query_permutations, 20).tolist() == expected


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_query_recall_is_at_least_90_percent(spark, data_root, size):
    points = np.array(
        pq.read_table(data_root / size / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    actual = collect_sorted_tuples(
        queries.nearest_neighbours(spark, str(data_root / size))
    )
    query_ids = range(0, len(points), 100)
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        score == pytest.approx(np.linalg.norm(points[a] - points[b]), rel=1e-12)
        for a, _, b, score in actual
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id, _ in brute_force_knn(points, query_id)
    }
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(ground_truth)


def test_clustered_vectors_need_few_probes_and_ties_break_by_lowest_id(
    spark, frame, tmp_path
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=3000)] + 0.2 * rng.normal(
        size=(3000, 16)
    )
    points[::3] = points[0]
    rows = [(vec_id, point, "x") for vec_id, point in enumerate(points.tolist())]
    vectors_df = frame(
        SCHEMA, *rows, *rows[:50], *make_invalid_vectors(16), (None, rows[0][1], None)
    )
    build_index(vectors_df, str(tmp_path / "index"))
    stored_index = open_index(spark, str(tmp_path / "index"))
    index = PermutationIndex(stored_index.pivots, stored_index.rows, block_rows=128)
    result = index.search(
        vectors_df.filter("vec_id % 5 = 0 OR vec_id < 0"), n_trials=100
    )
    actual = collect_sorted_tuples(result.neighbours, "query_id", "vec_id")
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 5)
        for vec_id, _ in brute_force_knn(points, query_id)
    }
    assert len(actual) == len(set(actual)) == len(ground_truth)
    assert (
        len(ground_truth & set(actual)) >= 0.9 * len(ground_truth)
        and result.probes < len(index.pivots) / 10
    )
    assert [vec_id for query_id, vec_id in actual if query_id == 15] == [
        0,
        3,
        6,
        9,
        12,
        18,
        21,
        24,
        27,
        30,
    ]


def test_prunes_duplicate_vectors_that_cannot_rank_in_top_k(frame):
    points = np.random.default_rng(4).normal(size=(600, 8))
    points[1::2] = points[1]
    rows = [(vec_id, point, "x") for vec_id, point in enumerate(points.tolist())]
    vectors_df = frame(SCHEMA, *rows, *[rows[3]] * 20)
    index = build_index(vectors_df)
    assert collect_sorted_tuples(
        index._contenders(3).filter("vec_id % 2 = 1"), "vec_id"
    ) == [(1,), (3,), (5,), (7,)]
    result = index.search(vectors_df.filter("vec_id < 60"), k=3, recall=1)
    expected = sorted(
        (query_id, vec_id)
        for query_id in range(60)
        for vec_id, _ in brute_force_knn(points, query_id, 3)
    )
    assert collect_sorted_tuples(result.neighbours, "query_id", "vec_id") == expected
    rerun_df = index.search_like(result, vectors_df.filter("vec_id < 9"), k=3)
    assert collect_sorted_tuples(rerun_df) == collect_sorted_tuples(
        result.neighbours.filter("query_id < 9")
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_returns_all_candidates_when_fewer_than_k(frame, count):
    vectors_df = frame(
        SCHEMA, *((vec_id, [1.0, float(vec_id)], None) for vec_id in range(count))
    )
    actual = collect_sorted_tuples(
        build_index(vectors_df).search(vectors_df).neighbours,
        "query_id",
        "vec_id",
        "score",
    )
    assert actual == [
        (a, b, abs(a - b)) for a in range(count) for b in range(count) if a != b
    ]


def test_edges_and_connected_components_match_brute_force(frame):
    rng = np.random.default_rng(2)
    base_points = l2_normalize(rng.normal(size=(900, 32)))
    perturbed = base_points[rng.integers(200, size=500)] + 0.05 * rng.normal(
        size=(500, 32)
    )
    dense_cluster = base_points[300] + rng.uniform(
        0.005, 0.05, size=(600, 1)
    ) * rng.normal(size=(600, 32))
    points = rng.permutation(
        np.vstack(
            [
                base_points,
                perturbed,
                dense_cluster,
                perturbed[:40],
                3 * perturbed[:40],
                base_points[[400] * 50],
            ]
        )
    )
    adjacency = l2_normalize(points) @ l2_normalize(points).T >= 0.95
    roots = np.arange(len(points))
    while not np.array_equal(
        roots, next_roots := np.where(adjacency, roots, len(points)).min(axis=1)
    ):
        roots = next_roots
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]
    rows = [(vec_id, point, "x") for vec_id, point in enumerate(points.tolist())]
    vectors_df = frame(
        SCHEMA, *rows, *make_invalid_vectors(32), (None, rows[0][1], None)
    )
    actual = collect_sorted_tuples(
        find_near_duplicate_vectors(
            vectors_df, ForestSettings(leaf_size=32, sample_size=500)
        )
    )
    assert actual == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(-8, 0)),
        *expected,
    ]


def test_leaves_stay_small_when_dataset_is_much_larger_than_sample():
    points = l2_normalize(np.random.default_rng(3).normal(size=(8000, 64)))
    forest = ProjectionForest(
        points[:300], len(points), ForestSettings(leaf_size=32, miss_rate=0.01)
    )
    routed_batches = forest.route([pa.record_batch({"embedding": points.tolist()})])
    leaf_sizes = np.unique(
        np.concatenate([batch["leaves"].values for batch in routed_batches]),
        return_counts=True,
    )[1]
    assert leaf_sizes.mean() < 48 and leaf_sizes.max() < 200


def test_duplicate_rows_are_linked_and_empty_input_returns_no_rows(frame):
    assert collect_sorted_tuples(find_near_duplicate_vectors(frame(SCHEMA))) == []
    rows = [(1, [1e200, 0.0], None), (1, [1e200, 0.0], None), (2, [1e-200, 0.0], None)]
    assert collect_sorted_tuples(find_near_duplicate_vectors(frame(SCHEMA, *rows))) == [
        (1, 2, 1, True)
    ] * 2 + [(2, 2, 1, False)]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = run_sql(queries_sql.NEAR_DUPLICATE_EMBEDDINGS, data_dir)
    assert_same_table(
        queries.near_duplicate_embeddings(spark, data_dir).toArrow(), expected
    )
