"""Test embedding near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from cartwheel.llm import embedding_dedup
from cartwheel.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    estimate_required_passes,
)
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, df_from_tuples


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        df_from_tuples(spark, rows, "vec_id long, embedding array<float>")
    )


def compute_adjacency_matrix(embeddings: np.ndarray) -> np.ndarray:
    unit_vectors = embeddings / np.linalg.norm(
        embeddings.astype(np.float64), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T >= 0.95


def rotate_vectors(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_clustered_embeddings(
    num_rows: int, num_pairs: int, mutual_cosine: float
) -> np.ndarray:
    """Generate embeddings whose first third is one cluster with pairs just above the threshold."""
    rng = np.random.default_rng(4)
    cluster = rotate_vectors(
        rng, np.full((num_rows // 3 - num_pairs, 64), 1 / 8), math.sqrt(mutual_cosine)
    )
    background = rng.standard_normal((num_rows - num_rows // 3, 64))
    return np.concatenate(
        [cluster, rotate_vectors(rng, cluster[:num_pairs], 0.951), background]
    ).astype("f4")


def test_links_are_exact_for_groups_larger_than_window_and_edge_case_vectors(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((3, 16))
    vector_groups = [
        rng.standard_normal((200, 16)),
        centroids[0] + rng.standard_normal((300, 16)) * rng.uniform(0, 0.25, (300, 1)),
        np.repeat([centroids[1], centroids[1] * 3], 40, axis=0),
        [
            math.cos(n / 10) * centroids[2] + math.sin(n / 10) * centroids[1]
            for n in range(10)
        ],
    ]
    embeddings = rng.permutation(np.concatenate(vector_groups)).astype(np.float32)
    adjacency = compute_adjacency_matrix(embeddings)
    components = reference_connected_components(
        range(len(embeddings)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, min_id, n == min_id)
        for n, min_id in components.items()
    ]

    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    expected += [(-n, 0, -n, True) for n in range(1, 13)]
    low_dim_rows = [
        (5_000, [1.0, 0.0]),
        *[(5_001, [1e30, 0.0])] * 2,
        (5_001, [-1.0, 0.0]),
    ]
    expected += [(5_000, 1, 5_000, True), (5_001, 1, 5_000, False)]
    rows = [
        *enumerate(embeddings.tolist()),
        *zip(range(-12, 0), invalid_vectors),
        *low_dim_rows,
        (None, [1.0, 0.0]),
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), window=16, block_vectors=25
    )
    assert_same_rows(
        result_df, [(n, int(count), *rest) for n, count, *rest in expected]
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    bases = np.linalg.qr(rng.standard_normal((3_000, 64, 2))).Q
    cosines = np.where(np.arange(3_000) < 2_000, 0.951, 0.949)[:, None]
    neighbors = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    rows = enumerate(np.concatenate([bases[..., 0], neighbors]).tolist())
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), window=32, recall=0.99
    )
    avg_links = dict(
        collect_sorted_rows(
            result_df.groupBy(col("vec_id") % 3_000 < 2_000).agg(avg("n_links"))
        )
    )
    assert avg_links[True] > 0.98
    assert avg_links[False] == 0


@pytest.mark.parametrize("mutual_cosine, block_vectors", [(0.92, 1_024), (0.8, 16)])
def test_finds_isolated_pairs_in_cluster_below_threshold(
    spark, mutual_cosine, block_vectors
):
    """With small blocks, additional passes are cheaper than tiled comparison."""
    embeddings = make_clustered_embeddings(6_000, 500, mutual_cosine)
    expected = compute_adjacency_matrix(embeddings).sum(axis=1) - 1
    embeddings_df = make_embeddings_df(spark, enumerate(embeddings.tolist()))
    result_df = find_near_duplicate_vectors(
        embeddings_df, window=8, block_vectors=block_vectors
    )
    actual = result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() > 0.995


def test_tiled_comparison_is_limited_to_dense_regions_of_component(spark, monkeypatch):
    rng = np.random.default_rng(3)
    chain = [np.eye(64)[0]]
    for step in rng.standard_normal((1_499, 64)):
        orthogonal = step - step @ chain[-1] * chain[-1]
        chain.append(
            math.cos(0.13) * chain[-1]
            + math.sin(0.13) * orthogonal / np.linalg.norm(orthogonal)
        )
    dense_clusters = [
        chain[index] + rng.standard_normal((40, 64)) * 0.022 for index in (100, 1_400)
    ]
    embeddings = np.concatenate([chain, *dense_clusters, [chain[700]] * 3]).astype(
        np.float32
    )
    adjacency = compute_adjacency_matrix(embeddings)
    original_compare_tile = embedding_dedup._compare_tile

    def checked_compare_tile(tile, min_cosine):
        assert not any(200 < point < 1_300 for point in tile["point"].to_pylist())
        return original_compare_tile(tile, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_compare_tile", checked_compare_tile)
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(embeddings.tolist())), recall=1 - 1e-7
    )
    assert_same_rows(
        result_df,
        [(n, int(row.sum()) - 1, 0, n == 0) for n, row in enumerate(adjacency)],
    )


def test_required_passes_grow_slowly_with_vector_count():
    pass_counts = [
        estimate_required_passes(num_vectors, 0.95, 256, 0.999)
        for num_vectors in (0, 256, 10**5, 10**9)
    ]
    assert (
        pass_counts == sorted(pass_counts)
        and pass_counts[1] == 1
        and pass_counts[-1] < 100
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(make_embeddings_df(spark, [])))
        == []
    )
