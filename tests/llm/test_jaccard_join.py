from __future__ import annotations

from fractions import Fraction
from random import Random

import numpy as np
import pytest

from carestrata.llm.count_tree import CountTree, build_count_vectors
from carestrata.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    are_similar,
    documents,
    replace_random_words,
    find_component_roots,
    generate_prose,
    get_shingles,
    tokenize,
)


def test_count_tree_candidates_match_brute_force_bound():
    rng = np.random.default_rng(1)
    points = rng.poisson(2, (30, 32))[rng.integers(30, size=700)] + rng.poisson(
        0.3, (700, 32)
    )
    tree = CountTree(points, Fraction(4, 5))
    sizes = points.sum(axis=1)
    for row, point in enumerate(points):
        bounds = np.minimum(points, point).sum(axis=1)
        assert (
            sorted(tree.candidates(row))
            == np.flatnonzero(5 * bounds >= 4 * (sizes + sizes[row] - bounds)).tolist()
        )


@pytest.mark.parametrize("size", [20, 20_000])
def test_count_tree_prunes_unrelated_sets_of_any_size(size):
    sets = np.random.default_rng(2).integers(1 << 62, size=(40, size))
    sets[1, size // 10 :] = sets[0, size // 10 :]
    tree = CountTree(
        build_count_vectors(np.arange(41) * size, sets.ravel()), Fraction(4, 5)
    )
    assert sorted(tree.candidates(0)) == [0, 1]


@pytest.mark.parametrize("tile_sets", [256, 4], ids=["whole cells", "tiny tiles"])
def test_near_duplicate_groups_match_brute_force(spark, tile_sets):
    rng = Random(2)
    hot_text = generate_prose(rng, 90)
    passage = generate_prose(rng, 70)
    long_text = generate_prose(rng, 30_000)
    edit_chain = [generate_prose(rng, 60)]
    numbered_words = [f"w{i}" for i in range(200)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        long_text,
        replace_random_words(rng, long_text, 300),
        hot_text.upper(),
    ]
    texts += ["É b", "é b", "É\tB", "É b c"]
    texts += [replace_random_words(rng, hot_text, rng.randint(0, 3)) for _ in range(80)]
    texts += [f"{passage} {generate_prose(rng, rng.randint(3, 30))}" for _ in range(40)]
    # Sharing 40 of 50 shingles meets the Jaccard threshold exactly; 39 of 49 falls just below it.
    texts += [
        " ".join(numbered_words[start:end])
        for start, end in ((0, 54), (0, 44), (100, 153), (100, 143))
    ]
    rng.shuffle(texts)

    sets = [get_shingles(tokenize(text)) for text in texts]
    expected = [
        (n, len(sets[n]), root, root == n)
        for n, root in enumerate(find_component_roots(sets, are_similar))
    ]
    assert collect_sorted_rows(
        find_near_duplicate_groups(
            documents(spark, enumerate(texts)), tile_sets=tile_sets
        )
    ) == sort_rows(expected)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = Random(3)
    a, b, c = (generate_prose(rng, 80) for _ in range(3))
    expected_rows = [(1, a), (1, b), (None, c), (2, None), (3, None), (4, "")]
    docs = documents(
        spark,
        [
            *expected_rows,
            (1, a),
            (None, a),
            (5, replace_random_words(rng, b, 1)),
            (None, c),
        ],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        documents(spark, expected_rows)
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
