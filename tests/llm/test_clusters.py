from __future__ import annotations

from fractions import Fraction
from random import Random

import numpy as np
import pytest

from carestrata.llm import clusters
from carestrata.operators.relational import project
from carestrata.session import scratch_table
from tests.llm.samples import find_component_roots
from tests.test_plans_at_scale import get_query_plan


def run_clustering(
    spark, sets: list[set[int]], threshold: Fraction = Fraction(4, 5)
) -> tuple[list[int], int]:
    """Cluster `sets` in a single cell and return each set's component root and the total row count across tiles."""
    tile_row_count = spark.sparkContext.accumulator(0)

    def build_index(tile):
        tile_row_count.add(len(tile))
        return lambda row: np.arange(len(tile))

    sets_df = spark.createDataFrame(
        list(enumerate(map(sorted, sets))), "node long, shingles array<long>"
    )
    sets_df = scratch_table(sets_df, "sets")
    cells_df = project(sets_df, "node", cell="0L", size="size(shingles)")
    roots = dict(
        clusters.find_similarity_components(
            cells_df, sets_df, build_index, threshold, tile_sets=8
        ).collect()
    )
    return [roots.get(node, node) for node in range(len(sets))], tile_row_count.value


def test_sets_sharing_only_boilerplate_are_not_paired_or_broadcast(spark, monkeypatch):
    plans, original_stored = {}, clusters.stored

    def capture_plan(df, label):
        plans[label] = get_query_plan(df)
        return original_stored(df, label)

    monkeypatch.setattr(clusters, "stored", capture_plan)
    sets = [{*range(14), 1000 + node, 2000 + node} for node in range(400)]
    roots, tile_row_count = run_clustering(
        spark, sets + [sets[node] | {3000 + node} for node in range(20)]
    )
    assert roots == [*range(400), *range(20)]
    assert tile_row_count < 2 * len(roots)
    assert "Broadcast" not in plans["further-links"] + plans["rare-cells"]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_split_cell_without_rare_shingles_matches_brute_force(spark, threshold):
    rng = Random(1)
    sets = [set(rng.sample(range(40), rng.randint(1, 20))) for _ in range(90)]
    sets += [
        set(rng.sample(sorted(superset), max(1, round(len(superset) * threshold))))
        for superset in sets
    ]
    expected = find_component_roots(
        sets, lambda a, b: len(a & b) >= threshold * len(a | b)
    )
    assert 90 < len(set(expected)) < 150
    assert run_clustering(spark, sets, threshold)[0] == expected
