"""Connected components and reachability that scale to long chains and high-degree nodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carestrata.functions.sql import explode_rows, named_struct
from carestrata.operators.relational import aggregate, lookup, project, union_all
from carestrata.session import counted_scratch_table, scratch_table

# Nodes above this out-degree get no jumps (shortcut edges). This bounds the jump tables without changing the result.
_MAX_JUMPS = 16
_PASSES_PER_MERGE = 16
# The first iteration traverses this many hops in one query plan, which is enough for a shallow graph.
_INITIAL_HOPS = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected `edges` (columns a, b) to `root`, the minimum node in its component.

    Roots themselves are omitted. This is the alternating large-star, small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). It takes a logarithmic number of iterations on a
    chain, and the neighbours of a high-degree node are only aggregated to their minimum, never collected.
    """
    pairs = project(
        edges.filter("a <> b"), node="greatest(a, b)", root="least(a, b)"
    ).distinct()
    pairs = scratch_table(pairs, "components")
    while not _is_star_forest(pairs):
        pairs = scratch_table(_small_star(_large_star(pairs)), "components")
    return pairs


def _symmetrize_edges(pairs: DataFrame) -> DataFrame:
    return project(
        pairs,
        explode_rows(
            named_struct(centre="node", other="root"),
            named_struct(centre="root", other="node"),
        ),
    )


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = aggregate(pairs, "node", least="min(root)")
    return project(
        lookup(pairs, min_neighbours, node="root"), "node", root="coalesce(least, root)"
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = lookup(pairs, aggregate(pairs, "node", least="min(root)"), node="node")
    return project(joined, node="if(root = least, node, root)", root="least").distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = aggregate(
        _symmetrize_edges(pairs),
        "centre",
        degree="count(*)",
        is_leaf="bool_or(other < centre)",
    )
    return degrees.filter("is_leaf AND degree > 1").isEmpty()


def reachability(nodes: DataFrame, marks: Sequence[str]) -> DataFrame:
    """Compute reachability from every start node across multiple independent directed graphs.

    `nodes` has the columns graph, node, links (an array of node names), is_start and one boolean flag for each
    of `marks`. A node may span several rows. The result has one row per start node: graph, node, the number of
    other `reachable` nodes, the maximum shortest-path distance `max_hops`, and a count for each flag.

    Work is partitioned by start and node rather than by graph, so one very large graph does not cause skew.
    """
    node_rows = scratch_table(
        nodes.select("graph", "node", "links", "is_start", *marks), "graph-rows"
    )
    unique_nodes = aggregate(
        node_rows,
        "graph",
        "node",
        **{flag: f"bool_or({flag})" for flag in ("is_start", *marks)},
    )
    indexed_nodes = scratch_table(
        project(unique_nodes, "*", id="monotonically_increasing_id()"), "graph-nodes"
    )
    ids = indexed_nodes.select("graph", "node", "id")
    links = project(
        node_rows.join(ids, ["graph", "node"]),
        "graph",
        source="id",
        node="explode(links)",
    )
    edges = scratch_table(
        project(links.join(ids, ["graph", "node"]), "source", target="id").distinct(),
        "graph-edges",
    )

    distances = _shortest_distances(
        project(indexed_nodes.filter("is_start"), start="id"), edges
    )
    count_exprs = {flag: f"count_if(hops > 0 AND {flag})" for flag in marks}
    flagged_df = distances.join(project(indexed_nodes, *marks, at="id"), "at")
    totals = aggregate(
        flagged_df,
        "start",
        reachable="count(*) - 1",
        max_hops="int(max(hops))",
        **count_exprs,
    )
    return (
        project(indexed_nodes, "graph", "node", start="id")
        .join(totals, "start")
        .drop("start")
    )


def _shortest_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum `hops` from each `start` to every reachable node (`at`), including itself.

    Each iteration after the first relaxes the outgoing edges of nodes whose distance just changed (Bellman-Ford),
    which is sufficient for correctness. It also tries jumps of 2, 4, 8... edges while they improve distances, so
    chains and cycles take a logarithmic number of iterations. Start nodes are skipped once they converge.
    """
    predicates = {"changed": "way <> 'known'", "jumped": "way = 'jump'"}
    distances, counts = counted_scratch_table(
        _initial_distances(start_nodes, edges), "distances", **predicates
    )
    updates = [distances.drop("way")]
    jumps = []
    level = 0
    while counts["changed"]:
        if level == len(jumps):
            jumps.append(_double_jumps(jumps[-1] if jumps else _initial_jumps(edges)))
        frontier = distances.filter(predicates["changed"])
        active = distances.join(
            frontier.select("start").distinct(), "start", "left_semi"
        )
        candidates = [
            project(active, "start", "at", before="hops"),
            _advance_frontier(frontier, edges, by_link="hops + 1"),
            _advance_frontier(active, jumps[level], by_jump=f"hops + {2 << level}"),
        ]
        distances, counts = counted_scratch_table(
            _min_hop_candidates(union_all(candidates)), "distances", **predicates
        )
        updates.append(distances.filter(predicates["changed"]).drop("way"))
        level = level + 1 if counts["jumped"] else 0
        if len(updates) == _PASSES_PER_MERGE:
            updates = [scratch_table(union_all(updates), "distances")]
    return (
        aggregate(union_all(updates), "start", "at", hops="min(hops)")
        if jumps
        else updates[0]
    )


def _initial_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute distances up to `_INITIAL_HOPS`. Only nodes at that depth remain to be expanded."""
    # Spark would infer this filter only for the frontier joins, so it could not reuse a frontier's plan in the union.
    edges = edges.filter("source IS NOT NULL AND target IS NOT NULL")
    frontiers = [project(start_nodes, "start", at="start")]
    for _ in range(_INITIAL_HOPS):
        frontiers.append(_advance_frontier(frontiers[-1], edges).distinct())
    walks = union_all(
        project(frontier, "*", hops=f"{hops}L")
        for hops, frontier in enumerate(frontiers)
    )
    shortest = aggregate(walks, "start", "at", hops="min(hops)")
    return project(shortest, "*", way=f"if(hops = {_INITIAL_HOPS}, 'link', 'known')")


def _advance_frontier(known: DataFrame, edges: DataFrame, **hops: str) -> DataFrame:
    return project(
        known.join(edges.withColumnRenamed("source", "at"), "at"),
        "start",
        at="target",
        **hops,
    )


def _min_hop_candidates(candidates: DataFrame) -> DataFrame:
    """Select the minimum candidate `hops` for each start and node, recording its origin in `way`."""
    distance_cols = candidates.columns[2:]
    min_distances = aggregate(
        candidates, "start", "at", **{name: f"min({name})" for name in distance_cols}
    )
    hops_expr = f"least({', '.join(distance_cols)})"
    origin_expr = f"CASE {hops_expr} WHEN before THEN 'known' WHEN by_link THEN 'link' ELSE 'jump' END"
    return project(min_distances, "start", "at", hops=hops_expr, way=origin_expr)


def _initial_jumps(edges: DataFrame) -> DataFrame:
    """Return the edges whose endpoints both have an out-degree between 1 and `_MAX_JUMPS`."""
    low_degree_nodes = (
        edges.groupBy("source")
        .count()
        .filter(f"count <= {_MAX_JUMPS}")
        .select("source")
    )
    outgoing_edges = edges.join(low_degree_nodes, "source", "left_semi")
    return scratch_table(
        lookup(outgoing_edges, low_degree_nodes, "left_semi", source="target"), "jumps"
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    jump_pairs = project(jumps, "source", middle="target").join(
        project(jumps, "target", middle="source"), "middle"
    )
    adjacency = aggregate(jump_pairs, "source", targets="collect_set(target)").filter(
        f"size(targets) <= {_MAX_JUMPS}"
    )
    return scratch_table(
        project(adjacency, "source", target="explode(targets)"), "jumps"
    )
