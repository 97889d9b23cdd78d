from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from carestrata.llm import pivot_index
from carestrata.llm.pivot_index import IndexConfig, find_near_duplicate_vectors
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.samples import find_component_roots

SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
        "node": pa.int8(),
    }
)
CORPUS_SIZES = (1000, 10**5, 10**6, 10**8, 35 * 10**7, 10**9)


def create_vectors_df(spark, rows) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def make_vector_with_similarity(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_corpus_sizes_cover_all_index_configs():
    assert set(map(IndexConfig.for_size, CORPUS_SIZES)) == {
        IndexConfig.for_size(int(1.01**power)) for power in range(3000)
    }


@pytest.mark.parametrize("size", CORPUS_SIZES)
def test_finds_pairs_just_above_threshold_and_none_below(spark, size, record_property):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(1500, 64))
    neighbors = [
        make_vector_with_similarity(rng, base, 0.9801 if n < 1000 else 0.9799)
        for n, base in enumerate(base_vectors)
    ]
    rows = [
        (n, vector.tolist(), 0) for n, vector in enumerate([*base_vectors, *neighbors])
    ]
    duplicates = (
        find_near_duplicate_vectors(
            create_vectors_df(spark, rows), shape=IndexConfig.for_size(size)
        )
        .where("NOT kept")
        .collect()
    )
    assert all(
        row.component_id == row.vec_id - 1500 < 1000 and row.n_links == 1
        for row in duplicates
    )
    unit_vectors = np.array([*base_vectors, *neighbors]) / np.linalg.norm(
        [*base_vectors, *neighbors], axis=1, keepdims=True
    )
    assert np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1).sum() == 1000
    record_property("pairs_found", len(duplicates))
    assert len(duplicates) >= 970


@pytest.mark.parametrize("dimensions", [2, 32])
def test_dense_cluster_spanning_many_tiles_matches_brute_force(spark, dimensions):
    rng = np.random.default_rng(2)
    points = list(rng.normal(size=(20, dimensions)))
    points += [
        make_vector_with_similarity(rng, points[0], rng.uniform(0.985, 0.999))
        for _ in range(150)
    ] + points[:2] * 5
    unit_vectors = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.98

    rows = [(n, point.tolist(), 7) for n, point in enumerate(points)]
    actual = (
        find_near_duplicate_vectors(create_vectors_df(spark, rows), tile_vectors=16)
        .toPandas()
        .sort_values("vec_id")
    )
    assert actual.component_id.tolist() == find_component_roots(
        range(len(points)), lambda a, b: is_similar[a, b]
    )
    assert (actual.n_links <= is_similar.sum(axis=1) - 1).all()
    assert actual.n_links.sum() >= 0.99 * (is_similar.sum() - len(points))


def test_counts_near_identical_vectors_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    points = list(rng.normal(size=(200, 32)))
    points += [
        make_vector_with_similarity(rng, points[0], 0.9999) * rng.uniform(0.5, 2)
        for _ in range(3000)
    ] + points[:2] * 3
    points += [make_vector_with_similarity(rng, points[0], 0.9801) for _ in range(5)]
    unit_vectors = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    original_blocks = pivot_index._blocks
    block_row_counts = []

    def spy_blocks(*args) -> DataFrame:
        blocks_df = original_blocks(*args)
        block_row_counts.append(blocks_df.count())
        return blocks_df

    monkeypatch.setattr(pivot_index, "_blocks", spy_blocks)
    rows = [(n, point.tolist(), 7) for n, point in enumerate(points)]
    actual = (
        find_near_duplicate_vectors(create_vectors_df(spark, rows), tile_vectors=64)
        .toPandas()
        .sort_values("vec_id")
    )
    assert (
        actual.n_links.tolist()
        == ((unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1).tolist()
    )
    assert (actual.component_id == 0).sum() == 1 + 3000 + 3 + 5
    # Each vector is in ten inverted lists. Comparing all tile pairs would shuffle it about fifty times per list.
    assert block_row_counts[0] <= 12 * len(points)


def test_invalid_and_edge_case_rows(spark):
    valid_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, 2.0, -math.inf],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        (valid_vector, None),
        (valid_vector, None),
        (valid_vector, 2),
        ([*valid_vector, 0.0], 1),
    ]
    duplicates = [
        (50, valid_vector),
        (50, valid_vector),
        (51, [1e300, 2e300, 3e300]),
        (None, [1e-300, 2e-300, 3.1e-300]),
    ]
    rows = (
        [(n, *row) for n, row in enumerate(singletons)]
        + [(*row, 1) for row in duplicates]
        + [(None, None, None)]
    )
    expected = [(n, 0, n, True) for n in (*range(len(singletons)), None)] + [
        (n, 3, 50, n == 50) for n, _ in duplicates
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(create_vectors_df(spark, rows))
    ) == sort_rows(expected)


def test_empty_input(spark):
    assert find_near_duplicate_vectors(create_vectors_df(spark, [])).count() == 0
