from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from carestrata.llm.mixing import mix, plan_mix
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    uses_python_udf,
    tokenize,
)


def compute_target_sizes(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source: 3 * size
            for source, size in sizes.items()
            if size_per_weight * weights[source] > 3 * size
        }
        if over_cap.keys() <= capped.keys():
            return {
                source: size_per_weight * weights[source] for source in sizes
            } | capped
        capped |= over_cap


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)
    sources = ["hot"] * 600 + ["B", "a", "é", "￿", "😀", None] * 60 + ["Tiny"] * 3
    rows = [
        (n, generate_prose(rng, int(rng.lognormvariate(3.5, 1)) + 1))
        for n in range(len(sources))
    ]
    rows += (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(7000, generate_prose(rng, 30))] * 300
        + [(7001, None), (7002, "")]
    )
    return documents(
        spark,
        rows,
        source=sources
        + ["a"] * len(EDGE_CASE_TEXTS)
        + ["same"] * 300
        + ["wordless"] * 2,
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, (5, 2, 1))


def test_sampled_source_sizes_approximate_capped_targets(docs, plan):
    source_sizes = Counter()
    sampled_sizes = Counter()
    rows = plan.collect()
    for source, text in collect_sorted_rows(docs.select("source", "text")):
        source_sizes[source] += len(tokenize(text))
    targets = compute_target_sizes(source_sizes)
    assert len(rows) == docs.count() and not uses_python_udf(plan)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.taken == row.copies * row.size
            and abs(row.copies - row.target / max(row.source_size, 1)) < 1
        )
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes["Tiny"] == 3 * source_sizes["Tiny"]
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_mix_matches_planned_copies_regardless_of_partitioning(docs, plan):
    planned_copies = Counter()
    for row in plan.collect():
        planned_copies[row.doc_id, row.size] += row.copies
    mixed_df = mix(docs.repartition(5, "text"), (5, 2, 1))
    assert mixed_df.columns == docs.columns
    assert (
        Counter((row.doc_id, len(tokenize(row.text))) for row in mixed_df.collect())
        == planned_copies
    )


def test_sample_has_fixed_size_and_matches_inclusion_odds(spark):
    diverse_text = " ".join("abcdefghij")
    repetitive_text = " ".join("ababababab")
    docs = documents(
        spark,
        enumerate([diverse_text, repetitive_text] * 1000 + ["x"]),
        source=["named"] * 2000 + ["other"],
    )
    sampled_ids = [
        row.doc_id
        for row in plan_mix(docs, {"named": 1}, share=0.3)
        .filter("copies > 0")
        .collect()
    ]
    assert len(sampled_ids) == 600 and 2000 not in sampled_ids
    repetitive_rate = sum(doc_id % 2 for doc_id in sampled_ids) / 1000
    diverse_rate = 0.6 - repetitive_rate
    assert diverse_rate / (1 - diverse_rate) / (
        repetitive_rate / (1 - repetitive_rate)
    ) == pytest.approx(5, rel=0.25)


def test_empty_input(spark):
    assert mix(documents(spark, [], source=[]), (1,)).count() == 0
