"""Compute exact connected components of similar shingle sets from candidate cells.

Candidate pairs are never materialized as rows. They are compared within a task, in size-bounded tiles, and
skipped if already connected. A cell of a million near duplicates therefore costs about a million comparisons:

1. Cluster each tile of a cell independently. A sample of sets is replicated to a second tile to connect the tiles.
2. If a multi-tile cell still has several components, reassign its sets to new cells by their rarest shingles.
   Similar sets are guaranteed to share a new cell, while sets that only share boilerplate are separated.
3. In each new cell, choose probe sets that cover every remaining candidate pair and compare them with every tile.

Only the last step can be quadratic, in the number of unconnected sets that share even their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
    row_sums,
)
from carestrata.llm.batches import rebatch_by_block
from carestrata.llm.corpus import stored
from carestrata.operators.graph import connected_components
from carestrata.operators.relational import aggregate, lookup, project

# Indexes a tile and returns a function that maps a row index to the indices of its candidate matches.
CandidateIndex = Callable[[pa.Table], Callable[[int], np.ndarray]]

TILE_SETS = 256
_TILE_SHINGLES = 1 << 21
_SECOND_TILE_SAMPLE_MODULUS = 8
_HAS_MULTIPLE_COMPONENTS = "min(known) < max(known)"


def to_fraction(threshold: float) -> Fraction:
    """Convert the threshold to an exact fraction, so that a similarity of exactly 0.8 meets a threshold of 0.8."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def is_similar(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether each pair meets the Jaccard threshold, given its intersection size and summed set sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def find_similarity_components(
    cells: DataFrame,
    sets: DataFrame,
    index: CandidateIndex,
    threshold: Fraction,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component. Root nodes are omitted.

    `cells` holds distinct (cell, node, size) rows. `sets` holds node, shingles and any columns that `index` reads.
    Two sets have an edge if they are similar and `index` returns them as candidates. Such pairs must share a cell.
    """

    def find_edges(assignments: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark estimates exploded rows from their small source file and would broadcast them.
        rows = project(
            assignments, "node", "known", "asks", block="xxhash64(cell, tile)"
        ).join(sets.hint("merge"), "node")
        tiles = rows.repartition("block").sortWithinPartitions(
            "block", "asks", ascending=False
        )
        return tiles.mapInArrow(
            partial(_emit_edges, index, threshold), "a long, b long"
        )

    weighted = project(
        cells, "cell", "node", weight=f"greatest(size, {_TILE_SHINGLES // tile_sets})"
    )
    cell_sizes = aggregate(
        weighted, "cell", sets="count(*)", tiles=f"ceil(sum(weight) / {_TILE_SHINGLES})"
    )
    members = lookup(weighted, cell_sizes.filter("sets > 1"), "inner", cell="cell")
    members = stored(
        project(members, "*", home="pmod(xxhash64(cell, node), tiles)"), "cell-members"
    )

    second_tile_expr = f"if(xxhash64(node, cell) % {_SECOND_TILE_SAMPLE_MODULUS} = 0, pmod(xxhash64(node, cell, 1), tiles), home)"
    tile_expr = f"explode(array_distinct(array(home, {second_tile_expr})))"
    roots = connected_components(
        find_edges(
            project(members, "cell", "node", tile=tile_expr, known="node", asks="true")
        )
    )

    multi_tile_members = members.filter("tiles > 1")
    if (
        multi_tile_members.isEmpty()
        or (
            unresolved := _get_unresolved_sets(multi_tile_members, roots, sets)
        ).isEmpty()
    ):
        return roots
    extra_edges = stored(
        find_edges(
            _pair_probe_tiles(_build_prefix_filter_cells(unresolved, threshold))
        ),
        "further-links",
    )
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(roots.select("node", "root")))
    )


def _get_unresolved_sets(
    members: DataFrame, roots: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return the sets in cells with multiple components, with each set's current component in `known`."""
    labelled = project(
        members.join(roots, "node", "left"),
        "cell",
        "node",
        "weight",
        known="coalesce(root, node)",
    )
    unresolved_cells = aggregate(
        labelled, "cell", is_divided=_HAS_MULTIPLE_COMPONENTS
    ).filter("is_divided")
    nodes = (
        lookup(labelled, unresolved_cells, "left_semi", cell="cell")
        .drop("cell")
        .distinct()
    )
    sets_with_size = project(sets, "node", "shingles", size="bigint(size(shingles))")
    return stored(sets_with_size.join(nodes, "node"), "unsettled-sets")


def _build_prefix_filter_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign cells so that similar `sets` in different components share one where the smaller has `leads` set.

    Uses the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    With a set's shingles ranked by descending frequency, the rank of the rarest one shared with another set is at
    least their overlap. At threshold t, the overlap is at least t of either set and 2t / (1 + t) of the smaller.
    Shingles with the same minimum node and similar document frequency share a cell, so near duplicates need few cells.
    """
    postings = project(
        sets, "node", "known", "weight", "size", shingle="explode(shingles)"
    )
    cell_expr = "xxhash64(min(node), floor(log2(count(*))))"
    shared_shingles = aggregate(
        postings,
        "shingle",
        holders="count(*)",
        cell=cell_expr,
        is_divided=_HAS_MULTIPLE_COMPONENTS,
    ).filter("is_divided")
    rank_expr = (
        "bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle))"
    )
    ranked = project(
        lookup(postings, shared_shingles.hint("merge"), "inner", shingle="shingle"),
        "*",
        rank=rank_expr,
    )
    numerator, denominator = threshold.as_integer_ratio()
    prefixes = ranked.filter(f"rank * {denominator} >= size * {numerator}")
    in_short_prefix_expr = (
        f"bool_or(rank * {denominator + numerator} >= size * {2 * numerator})"
    )
    return stored(
        aggregate(
            prefixes, "cell", "node", "known", "weight", leads=in_short_prefix_expr
        ),
        "rare-cells",
    )


def _pair_probe_tiles(members: DataFrame) -> DataFrame:
    """Pair each tile of a cell's probe sets with every tile of that cell.

    Every candidate pair includes a set flagged `leads` and a set outside the cell's largest component.
    Whichever group has the lower total weight becomes the probe side, flagged `asks`.
    """
    component_weights = aggregate(
        members,
        "cell",
        "known",
        total="sum(weight)",
        leaders="sum(if(leads, weight, 0))",
    )
    cells = aggregate(
        component_weights,
        "cell",
        largest="max_by(known, struct(total, known))",
        leaders_ask="sum(leaders) < sum(total) - max(total)",
        asking_tiles=f"ceil(least(sum(leaders), sum(total) - max(total)) / {_TILE_SHINGLES})",
        tiles=f"ceil(sum(total) / {_TILE_SHINGLES})",
    )
    rows = stored(
        lookup(members, cells.filter("asking_tiles > 0"), "inner", cell="cell"),
        "unsettled-cells",
    )

    first_tile_expr = "pmod(xxhash64(node, cell, 2), asking_tiles) * tiles"
    home_tile_expr = "pmod(xxhash64(cell, node), tiles)"
    probe_side = rows.filter("if(leaders_ask, leads, known <> largest)")
    probe_side = project(
        probe_side,
        "*",
        tile=f"explode(sequence({first_tile_expr}, {first_tile_expr} + tiles - 1))",
    )
    build_side = project(
        rows,
        "*",
        tile=f"explode(sequence({home_tile_expr}, asking_tiles * tiles - 1, tiles))",
    )
    output_columns = ("cell", "node", "tile", "known")
    return project(probe_side, *output_columns, asks="true").union(
        project(build_side, *output_columns, asks="false")
    )


def _emit_edges(
    index: CandidateIndex, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_block(batches):
        block_offsets = [
            *np.flatnonzero(is_run_start(table["block"].to_numpy())).tolist(),
            len(table),
        ]
        new_labels = np.concatenate(
            [
                _merge_tile_components(table[start:end], index, threshold)
                for start, end in pairwise(block_offsets)
            ]
        )
        old_labels = table["known"].to_numpy()
        yield pa.record_batch(
            {
                "a": old_labels[new_labels != old_labels],
                "b": new_labels[new_labels != old_labels],
            }
        )


def _merge_tile_components(
    tile: pa.Table, index: CandidateIndex, threshold: Fraction
) -> np.ndarray:
    """Return component labels after merging each probe set with its matches. Probe rows (`asks`) must come first."""
    offsets, shingles = from_list_array(tile["shingles"])
    sizes = np.diff(offsets)
    components = tile["known"].to_numpy().copy()
    unique_shingles, shingles = np.unique(shingles, return_inverse=True)
    get_candidates = index(tile)
    last_seen_row = np.full(len(unique_shingles), -1)
    for row in range(np.count_nonzero(tile["asks"].to_numpy())):
        if (components[row:] == components[row]).all():
            break
        candidates = get_candidates(row)
        candidates = candidates[
            (candidates > row) & (components[candidates] != components[row])
        ]
        if not len(candidates):
            continue
        last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        overlap = row_sums(sizes_to_offsets(sizes[candidates]), is_shared)
        labels_to_merge = components[
            np.append(
                candidates[
                    is_similar(overlap, sizes[row] + sizes[candidates], threshold)
                ],
                row,
            )
        ]
        components[np.isin(components, labels_to_merge)] = labels_to_merge.min()
    return components


def min_per_component(rows: DataFrame, roots: DataFrame, **exprs: str) -> DataFrame:
    """For each `node` in `rows`, return the minimum of each expression over its connected component."""
    node_minima = aggregate(
        rows, "node", **{name: f"min({expr})" for name, expr in exprs.items()}
    )
    labelled = project(
        node_minima.join(roots, "node", "left"),
        "node",
        *exprs,
        root="coalesce(root, node)",
    )
    component_minima = aggregate(
        labelled, "root", **{name: f"min({name})" for name in exprs}
    )
    return stored(
        lookup(
            labelled.select("node", "root"), component_minima, "inner", root="root"
        ).drop("root"),
        "components",
    )
