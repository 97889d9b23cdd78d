"""Tests that compare the distributed operators with brute-force implementations."""

from __future__ import annotations

import json
from collections import Counter
from itertools import combinations, pairwise
from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from carestrata import tasks
from carestrata.operators import graph
from carestrata.operators.graph import connected_components, reachability
from carestrata.operators.nested_links import link_lists, link_paths, nested_links
from carestrata.operators.overlap import count_cooccurrences
from carestrata.operators.ranking import (
    GlobalOrdering,
    systematic_sample_positions,
    top_with_ties,
)
from carestrata.operators.records import records
from carestrata.operators.relational import lookup, create_local_df
from carestrata.session import settings
from tests.comparison import sort_rows, collect_sorted_rows

GRAPH_SCHEMA = (
    "graph string, node string, links array<string>, is_start boolean, marked boolean"
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def table(spark, schema: str, rows):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def test_lookup_keeps_unmatched_rows_fans_out_on_duplicate_keys_and_never_matches_null(
    spark,
):
    input_df = table(spark, "link string", [("a",), ("b",), (None,)])
    lookup_df = table(spark, "key string, value int", [("A", 1), ("A", 2), (None, 3)])
    assert collect_sorted_rows(
        lookup(input_df, lookup_df, key="upper(link)")
    ) == sort_rows([("a", 1), ("a", 2), ("b", None), (None, None)])
    assert collect_sorted_rows(
        lookup(input_df, lookup_df, "left_anti", key="upper(link)")
    ) == sort_rows([("b",), (None,)])


def test_top_with_ties_includes_all_ties_at_cutoff(spark):
    totals_df = table(
        spark, "board string, n int", [("x", 5), ("x", 3), ("x", 3), ("x", 1), ("y", 1)]
    )
    assert collect_sorted_rows(top_with_ties(totals_df, 2, "n", "board")) == [
        ("x", 3, 2),
        ("x", 3, 2),
        ("x", 5, 1),
        ("y", 1, 1),
    ]


def test_systematic_sample_positions():
    assert systematic_sample_positions(7, 3) == [0, 2, 4]
    assert systematic_sample_positions(2, 50) == [0, 1]
    assert systematic_sample_positions(0, 50) == []
    with pytest.raises(ValueError):
        systematic_sample_positions(5, 0)


def test_global_ordering_is_exact_across_partitions_with_skewed_values(spark):
    rng = Random(1)
    rows = [(0 if i % 3 == 0 else rng.randrange(-50, 50), i) for i in range(600)]
    with settings(spark, NO_COALESCE_CONF):
        ordering = GlobalOrdering(
            table(spark, "size int, name int", rows).repartition(3), "size", "name"
        )
    rows.sort()

    def collect_matching_rows(condition: str) -> list[tuple]:
        return sorted(collect_sorted_rows(ordering.rows.filter(condition).drop("slot")))

    assert ordering.count == 600 and ordering.rows.rdd.getNumPartitions() > 4
    assert collect_matching_rows(ordering.is_at(range(0, 700, 7))) == rows[::7]
    assert collect_matching_rows(ordering.is_at_or_after(451)) == rows[451:]
    assert collect_matching_rows(ordering.is_at_or_after(600)) == []
    assert sorted(collect_sorted_rows(ordering.middle().drop("slot"))) == rows[299:301]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(2)
    chain = rng.sample([f"c{i}" for i in range(200)], 200)
    edges = [
        *pairwise(chain),
        *(("hub", f"h{i}") for i in range(150)),
        ("loop", "loop"),
        ("𠮷", "ﬁ"),
    ]
    edges += [
        (f"r{rng.randrange(120)}", f"r{rng.randrange(120)}") for _ in range(80)
    ] * 2

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted_rows(
        connected_components(table(spark, "a string, b string", edges))
    ) == sort_rows(expected)


def test_reachability_with_cycles_duplicates_and_dangling_links(spark):
    rng = Random(3)
    rows = [
        ("ring", f"n{n}", [f"n{(n + 1) % 11}", "nowhere"], n == 0, n % 2 == 0)
        for n in range(11)
    ]
    for graph_id, size in (("large", 30), ("small", 4)):
        for _ in range(size):
            links = [f"n{rng.randrange(size)}" for _ in range(rng.randrange(4))]
            rows.append(
                (
                    graph_id,
                    f"n{rng.randrange(size)}",
                    links,
                    rng.random() < 0.5,
                    rng.random() < 0.5,
                )
            )

    expected = []
    for graph_id, start in {
        (graph_id, node) for graph_id, node, _, is_start, _ in rows if is_start
    }:
        graph_rows = [row[1:] for row in rows if row[0] == graph_id]
        distance = {start: 0}
        for hops in range(len(graph_rows)):
            for node, links, *_ in graph_rows:
                if distance.get(node) == hops:
                    distance = {
                        link: hops + 1
                        for link in links
                        if any(link == row[0] for row in graph_rows)
                    } | distance
        marked_nodes = {
            node
            for node, *_, is_marked in graph_rows
            if is_marked and distance.get(node)
        }
        expected.append(
            (
                graph_id,
                start,
                len(distance) - 1,
                max(distance.values()),
                len(marked_nodes),
            )
        )

    assert collect_sorted_rows(
        reachability(table(spark, GRAPH_SCHEMA, rows), ["marked"])
    ) == sort_rows(expected)


def test_reachability_pass_count_is_bounded_on_chain_cycle_and_star_graphs(
    spark, monkeypatch
):
    rows = [
        ("chain", str(n), [str(n + 1), "side"], n in (0, 1500), False)
        for n in range(2000)
    ]
    rows += [
        ("chain", "side", [], False, True),
        ("chain", "100", ["700"], False, False),
    ]
    rows += [("cycle", str(n), [str((n + 1) % 300)], True, False) for n in range(300)]
    rows += [("hub", str(n), ["hub"], n == 0, False) for n in range(3000)]
    rows += [("hub", "hub", [str(n) for n in range(3000)], False, True)]
    expected = [
        ("chain", "0", 2000, 1400, 1),
        ("chain", "1500", 500, 499, 1),
        ("hub", "0", 3000, 2, 1),
    ]
    expected += [("cycle", str(n), 299, 299, 0) for n in range(300)]

    monkeypatch.setattr(
        graph,
        "counted_scratch_table",
        scratch_table_spy := Mock(wraps=graph.counted_scratch_table),
    )
    assert collect_sorted_rows(
        reachability(table(spark, GRAPH_SCHEMA, rows), ["marked"])
    ) == sort_rows(expected)
    assert scratch_table_spy.call_count <= 16


@pytest.mark.parametrize(("depth", "most_passes"), [(4, 1), (5, 2), (6, 3)])
def test_reachability_pass_count_is_bounded_on_shallow_graphs(
    spark, monkeypatch, depth, most_passes
):
    rows = [
        ("file", str(n), [str(n + 1), "0"], n == 0, n == depth)
        for n in range(depth + 1)
    ]
    monkeypatch.setattr(
        graph,
        "counted_scratch_table",
        scratch_table_spy := Mock(wraps=graph.counted_scratch_table),
    )
    assert collect_sorted_rows(
        reachability(table(spark, GRAPH_SCHEMA, rows), ["marked"])
    ) == [("file", "0", depth, depth, 1)]
    assert scratch_table_spy.call_count <= most_passes


@pytest.mark.parametrize("tile_size", [256, 3])
def test_cooccurrence_counts_when_one_owner_has_all_items(spark, tile_size):
    rng = Random(4)
    items = [f"i{i}" for i in range(25)]
    items_by_owner = {
        f"o{i}": rng.sample(items[:6], rng.randrange(5)) for i in range(60)
    } | {"all": items}
    expected = Counter(
        pair
        for owner_items in items_by_owner.values()
        for pair in combinations(sorted(owner_items), 2)
    )
    input_df = table(
        spark,
        "owner string, item string",
        [
            (owner, item)
            for owner, owner_items in items_by_owner.items()
            for item in owner_items
        ],
    )
    assert collect_sorted_rows(count_cooccurrences(input_df, tile_size)) == sort_rows(
        (*pair, count) for pair, count in expected.items()
    )


def _generate_random_document(rng: Random, depth: int) -> object:
    edge_case_values = [
        "urn:uuid:a",
        "",
        '"reference":"x"',
        '{"reference": "y"}',
        "back\\",
        "é\n",
        7,
        None,
        True,
    ]
    if depth == 0 or rng.random() < 0.2:
        return rng.choice(edge_case_values)
    if rng.random() < 0.3:
        return [
            _generate_random_document(rng, depth - 1) for _ in range(rng.randrange(3))
        ]
    keys = rng.sample(
        ["reference", "Reference", 'a"reference', "item", "references"], 3
    )
    return {key: _generate_random_document(rng, depth - 1) for key in keys}


def _extract_links_recursively(node: object, path: str = "") -> list[tuple[str, str]]:
    if isinstance(node, list):
        return [
            path_and_link
            for index, element in enumerate(node)
            for path_and_link in _extract_links_recursively(element, f"{path}[{index}]")
        ]
    if isinstance(node, dict):
        return [
            path_and_link
            for key, value in node.items()
            for path_and_link in _extract_links_recursively(value, f"{path}.{key}")
        ]
    return (
        [(path.lstrip("."), node)]
        if isinstance(node, str) and path.endswith(".reference")
        else []
    )


def test_nested_links_match_reference_fields_at_any_depth_but_not_inside_strings(spark):
    rng = Random(5)
    valid = [
        json.dumps(_generate_random_document(rng, 5), indent=rng.choice([None, 1]))
        for _ in range(80)
    ]
    valid += [
        '{"r\\u0065ference": "escaped name"}',
        '{"a":' * 400 + '{"reference":"deep"}' + "}" * 400,
    ]
    valid += [json.dumps({"reference": "long\\" * 20_000})]
    invalid = [
        None,
        '{"reference":"cut off"',
        '{"reference":"twice","reference":"twice"}',
        '[{"reference":"x"},NaN]',
    ]
    entries_df = table(spark, "id int, resource string", enumerate(valid + invalid))

    expected_paths = sort_rows(
        (index, *path_and_link)
        for index, text in enumerate(valid)
        for path_and_link in _extract_links_recursively(json.loads(text))
    )
    assert (
        collect_sorted_rows(
            link_paths(entries_df, "id").selectExpr("id", "inline(links)")
        )
        == expected_paths
    )
    expected_links = sort_rows((index, link) for index, _, link in expected_paths)
    assert collect_sorted_rows(nested_links(entries_df, "id")) == expected_links
    assert (
        collect_sorted_rows(nested_links(records(entries_df), "id")) == expected_links
    )
    assert (
        collect_sorted_rows(
            link_lists(entries_df, "id").selectExpr("id", "explode(links)")
        )
        == expected_links
    )


def test_link_paths_handles_deeply_nested_json():
    nested_json = '{"a":[' * 30_000 + '{"reference":"]}", "b":[[], 1]}' + "]}" * 30_000
    actual = tasks.link_paths(
        pa.array(
            [
                nested_json,
                nested_json[:-1],
                nested_json + "]",
                nested_json.replace('"b"', '"reference"'),
            ]
        )
    ).to_pylist()
    assert actual == [
        [{"path": "a[0]." * 30_000 + "reference", "link": "]}"}],
        [],
        [],
        [],
    ]
