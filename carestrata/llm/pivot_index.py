"""Find near-duplicate embeddings with a pivot-permutation index and verify them by exact cosine similarity.

Similar vectors have the same nearest reference points, or pivots (Chávez et
al., 2008; Amato and Savino, 2008). A vector's signature is its nearest pivots in order, and the vector is added to
one posting list for each small subset of the top-ranked ones. Two vectors in the same posting list are a candidate
pair if their full signatures share enough pivots.

Pairs are never materialized as rows. Long lists are split into tiles, and each tile pair is compared within a task
that emits only link counts and a spanning set of edges. A pair is counted only in the first list that it shares.

Near duplicates cause skewed posting lists. Vectors close enough to a common centre are all linked to each other, so
they form a clique whose links are counted without pairwise comparison. Their tiles are compared only with the rest
of the list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm.arrays import (
    from_list_array,
    matrix_to_list_array,
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
)
from carestrata.llm.batches import rebatch_by_block
from carestrata.llm.clusters import min_per_component
from carestrata.llm.corpus import stored, uniform
from carestrata.operators.graph import connected_components
from carestrata.operators.relational import aggregate, lookup, project

MAX_PIVOTS = 4096
TILE_VECTORS = 256
# Pivot spacing as a multiple of the threshold angle. Closer pivots would give near duplicates different signatures.
_PIVOT_SPACING_FACTOR = 3
# Approximate number of array elements that a task processes at a time.
_MAX_BATCH_ELEMENTS = 1 << 21
# Safety margin added to the cosine threshold for clique membership; much larger than any rounding error.
_CLIQUE_MARGIN = 1e-9
_POSTING_LIST_KEY = ["space", "list"]


@dataclass(frozen=True)
class IndexConfig:
    """Index parameters. A signature holds a vector's `described` nearest pivots out of `pivots`. The vector is indexed
    under each `key`-sized subset of the `posted` nearest. Candidate pairs must share `min_shared` signature pivots.
    """

    pivots: int
    key: int
    posted: int
    described: int = 12
    min_shared: int = 4

    @classmethod
    def for_size(cls, num_vectors: int) -> IndexConfig:
        """Return the smallest config with as many lists as postings for a label of this size, or else the largest."""
        configs = [
            cls(num_pivots, key_size, num_posted)
            for key_size, num_posted in ((2, 5), (3, 7), (4, 9))
            for num_pivots in (1024, MAX_PIVOTS)
        ]
        eligible = (
            config
            for config in configs
            if math.comb(config.pivots, config.key)
            >= num_vectors * math.comb(config.posted, config.key)
        )
        return next(eligible, configs[-1])


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    shape: IndexConfig | None = None,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Link rows (vec_id, embedding, label) with the same label and dimension and cosine similarity >= `threshold`.

    Every row is indexed; only pivot selection uses a sample, of at most twice the pivot count. Pairs below the
    threshold are never linked, and at 0.98 recall exceeds 99%. Lower thresholds need a `shape` with a larger
    `posted`. A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains a
    null or non-finite value. Exact duplicates, including repeated rows, are always linked to each other.

    Returns one row per input row: vec_id, n_links (number of directly linked rows), component_id (the minimum id
    in its connected component; null if there is none), and `kept` (whether the row has that id).
    """
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    node_expr = f"if(label IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0), xxhash64(label, embedding), null)"
    keyed_vectors = project(
        vectors, "label", "embedding", vec_id="bigint(vec_id)", node=node_expr
    )
    distinct_vectors = aggregate(
        keyed_vectors.filter("node IS NOT NULL"),
        "node",
        "label",
        "embedding",
        copies="count(*)",
    )
    space_expr = "xxhash64(label, size(embedding))"
    distinct_vectors = stored(
        project(distinct_vectors, "node", "embedding", "copies", space=space_expr),
        "distinct-vectors",
    )

    space_sizes = aggregate(distinct_vectors, "space", size="count(*)")
    num_vectors, max_space_size = aggregate(
        space_sizes, total="coalesce(sum(size), 0)", largest="coalesce(max(size), 0)"
    ).first()
    shape = shape or IndexConfig.for_size(max_space_size)
    sample = (
        distinct_vectors.filter(
            f"{uniform('node')} * {num_vectors} < {3 * shape.pivots}"
        )
        .orderBy("node")
        .limit(2 * shape.pivots)
    )
    pivots = choose_pivots(
        _to_scaled_matrix(sample.toArrow()["embedding"]), shape.pivots, threshold
    )

    schema = (
        f"{distinct_vectors.schema.toDDL()}, nearest array<short>, lists array<long>"
    )
    signatures = stored(
        distinct_vectors.mapInArrow(
            partial(_emit_pivot_signatures, pivots, shape), schema
        ),
        "index",
    )
    lists = stored(
        aggregate(
            _explode_postings(signatures), *_POSTING_LIST_KEY, size="count(*)"
        ).filter("size > 1"),
        "inverted-lists",
    )
    cliques = _find_cliques(
        signatures, lists.filter(f"size > {tile_vectors}"), threshold
    )
    postings = _explode_postings(
        signatures.join(cliques.select("node", "clique"), "node", "left")
    )
    blocks = _blocks(postings, lists, shape, tile_vectors)
    edges = blocks.mapInArrow(
        partial(_emit_link_counts, shape, threshold),
        "node long, links long, linked_to long",
    )
    edges = stored(edges.union(_count_clique_links(cliques)), "vector-links")
    roots = connected_components(project(edges, a="node", b="linked_to"))

    members = stored(keyed_vectors.select("vec_id", "node"), "vector-nodes")
    link_counts = edges.select("node", "links").union(
        project(distinct_vectors, "node", links="copies - 1")
    )
    min_ids = min_per_component(
        members.filter("node IS NOT NULL"), roots, least_id="vec_id"
    )
    nodes = stored(
        aggregate(link_counts, "node", links="sum(links)").join(min_ids, "node"),
        "linked-vectors",
    )
    component_expr = "coalesce(least_id, vec_id)"
    output_columns = {
        "n_links": "coalesce(links, 0)",
        "component_id": component_expr,
        "kept": f"vec_id <=> {component_expr}",
    }
    return project(members.join(nodes, "node", "left"), "vec_id", **output_columns)


def choose_pivots(sample: np.ndarray, count: int, threshold: float) -> np.ndarray:
    """Select `count` well-separated unit vectors from the sample, then from random ones. Zero-pad if too few qualify."""
    candidates = np.vstack(
        (sample, np.random.default_rng(0).normal(size=(count, sample.shape[1])))
    )
    candidates = (
        candidates / np.linalg.norm(candidates, axis=1, keepdims=True)
    ).astype(np.float32)
    max_similarity = math.cos(
        min(_PIVOT_SPACING_FACTOR * math.acos(threshold), math.pi / 3)
    )
    pivots = np.zeros((count, sample.shape[1]), np.float32)
    num_selected = 0
    for candidate in candidates:
        if (
            num_selected < count
            and (pivots[:num_selected] @ candidate < max_similarity).all()
        ):
            pivots[num_selected] = candidate
            num_selected += 1
    return pivots


def _explode_postings(signatures: DataFrame) -> DataFrame:
    return project(signatures, "* EXCEPT (lists)", list="explode(lists)")


def _dot(a: str, b: str) -> str:
    return f"aggregate(zip_with({a}, {b}, (x, y) -> double(x) * y), 0d, (total, term) -> total + term)"


def _find_cliques(
    signatures: DataFrame, long_lists: DataFrame, threshold: float
) -> DataFrame:
    """Return (node, copies, clique) for each vector within half the threshold angle of its longest list's centre.

    The centre is the coordinate-wise median, so outliers in a list do not shift it away from the near duplicates.
    """
    long_list_postings = _explode_postings(signatures).join(
        long_lists, _POSTING_LIST_KEY
    )
    assignments = aggregate(
        long_list_postings,
        "node",
        clique="max_by(xxhash64(space, list), struct(size, list))",
    )
    norm_expr = f"sqrt({_dot('embedding', 'embedding')})"
    candidates = project(
        signatures.join(assignments, "node"),
        "node",
        "copies",
        "clique",
        "embedding",
        norm=norm_expr,
    )
    # Vectors whose squared values could overflow or underflow skip cliques and fall back to pairwise comparison.
    candidates = stored(candidates, "crowded-vectors").filter(
        "norm BETWEEN 1e-100 AND 1e100"
    )
    coordinates = project(
        candidates, "clique", "norm", "posexplode(embedding) AS (axis, x)"
    )
    medians = aggregate(
        coordinates, "clique", "axis", x="percentile_approx(x / norm, 0.5, 100)"
    )
    centres = aggregate(
        medians, "clique", centre="sort_array(collect_list(struct(axis, x))).x"
    )
    min_similarity = math.cos(math.acos(threshold) / 2) + _CLIQUE_MARGIN
    is_near_centre = f"{_dot('embedding', 'centre')} > {min_similarity!r}d * norm * sqrt({_dot('centre', 'centre')})"
    members = lookup(candidates, centres, "inner", clique="clique").filter(
        is_near_centre
    )
    return stored(members.select("node", "copies", "clique"), "cliques")


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    totals = aggregate(cliques, "clique", rows="sum(copies)", least="min(node)")
    return project(
        lookup(cliques, totals, "inner", clique="clique"),
        "node",
        links="rows - copies",
        linked_to="least",
    )


def _blocks(
    postings: DataFrame, lists: DataFrame, shape: IndexConfig, tile_vectors: int
) -> DataFrame:
    """Replicate the postings of `lists` into one block per tile pair to compare, partitioned and sorted by block.

    A pair can be skipped if it shares a `bond`: a clique, or a pivot that puts both vectors in an earlier list.
    Vectors with a long list's most frequent bond go in its last tiles, which are compared only with the `free_tiles`.
    """
    key_pivots = [
        f"list div {shape.pivots**position} % {shape.pivots}"
        for position in range(shape.key)
    ]
    earlier_pivots = f"filter(slice(nearest, 1, {shape.posted}), p -> p < {key_pivots[0]} AND p NOT IN ({', '.join(key_pivots)}))"
    bonds_expr = (
        f"array_compact(array_append(CAST({earlier_pivots} AS ARRAY<BIGINT>), clique))"
    )
    long_list_bonds = project(
        postings.join(lists.filter(f"size > {tile_vectors}"), _POSTING_LIST_KEY),
        *_POSTING_LIST_KEY,
        bond=f"explode({bonds_expr})",
    )
    bond_counts = aggregate(long_list_bonds, *_POSTING_LIST_KEY, "bond", n="count(*)")
    top_bonds = aggregate(
        bond_counts,
        *_POSTING_LIST_KEY,
        bond="max_by(bond, struct(n, bond))",
        bonded="max(n)",
    )
    list_stats = lists.join(top_bonds, _POSTING_LIST_KEY, "left").fillna(0, ["bonded"])
    tile_counts = {
        "free_tiles": f"ceil((size - bonded) / {tile_vectors})",
        "bonded_tiles": f"ceil(bonded / {tile_vectors})",
    }
    layouts = stored(
        project(
            list_stats.filter("bonded < size"),
            *_POSTING_LIST_KEY,
            "bond",
            **tile_counts,
        ),
        "list-tiles",
    )

    hash_expr = "xxhash64(node, list)"
    has_top_bond = f"bond IS NOT NULL AND array_contains({bonds_expr}, bond)"
    tile_expr = f"if({has_top_bond}, free_tiles + pmod({hash_expr}, bonded_tiles), pmod({hash_expr}, free_tiles))"
    tiled_postings = project(
        postings.join(layouts, _POSTING_LIST_KEY), "*", tile=tile_expr
    )
    replicated_postings = project(
        tiled_postings,
        "*",
        other="explode(sequence(0, free_tiles + if(tile < free_tiles, bonded_tiles, 0) - 1))",
    )
    block_expr = "xxhash64(space, list, least(tile, other), greatest(tile, other))"
    columns = ("node", "embedding", "copies", "nearest", "list", "tile", "other")
    blocks = project(
        replicated_postings, *columns, clique="coalesce(clique, node)", block=block_expr
    )
    return blocks.repartition("block").sortWithinPartitions("block", "tile")


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert embeddings to a zero-padded matrix, scaling each row by a power of two so squaring cannot overflow."""
    offsets, values = from_list_array(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _emit_pivot_signatures(
    pivots: np.ndarray, shape: IndexConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    subsets = list(combinations(range(shape.posted), shape.key))
    # A posting list id encodes its pivots as digits in base `shape.pivots`, with the largest pivot last.
    place_values = shape.pivots ** np.arange(shape.key)[::-1]
    batch_size = max(1, _MAX_BATCH_ELEMENTS // shape.pivots)
    for batch in (
        batch[start : start + batch_size]
        for batch in batches
        for start in range(0, len(batch), batch_size)
    ):
        matrix = _to_scaled_matrix(batch["embedding"])
        # Repeat or truncate pivot coordinates to match the embedding dimension.
        distances = -matrix @ pivots[:, np.arange(matrix.shape[1]) % pivots.shape[1]].T
        distances[:, ~pivots.any(axis=1)] = 2 * matrix.shape[1] + np.flatnonzero(
            ~pivots.any(axis=1)
        )
        nearest = np.argpartition(distances, shape.described - 1)[:, : shape.described]
        nearest = np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
        )
        list_ids = np.sort(nearest[:, : shape.posted])[:, subsets] @ place_values
        batch = batch.append_column(
            "nearest", matrix_to_list_array(nearest.astype(np.int16))
        )
        yield batch.append_column("lists", matrix_to_list_array(list_ids))


def _emit_link_counts(
    shape: IndexConfig, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked vector's number of linked rows and the minimum node of its batch-local component."""
    for table in rebatch_by_block(batches):
        matrix = _to_scaled_matrix(table["embedding"])
        copies = table["copies"].to_numpy()
        norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
        nodes, node_indices = np.unique(table["node"].to_numpy(), return_inverse=True)
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for a, b in _iter_candidate_pairs(
            table, shape, max(matrix.shape[1], shape.described**2 // 8)
        ):
            is_similar = (
                np.einsum("ij,ij->i", matrix[a], matrix[b]) / (norms[a] * norms[b])
                >= threshold
            )
            a, b = a[is_similar], b[is_similar]
            np.add.at(link_counts, node_indices[a], copies[b])
            np.add.at(link_counts, node_indices[b], copies[a])
            roots = _union_components(roots, node_indices[a], node_indices[b])
        linked = np.flatnonzero(link_counts)
        yield pa.record_batch(
            {
                "node": nodes[linked],
                "links": link_counts[linked],
                "linked_to": nodes[roots[linked]],
            }
        )


def _iter_candidate_pairs(
    table: pa.Table, shape: IndexConfig, elements_per_pair: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs within a block that share enough pivots but no clique or earlier posting list."""
    tiles, other_tiles, cliques = (
        table[name].to_numpy() for name in ("tile", "other", "clique")
    )
    is_block_start = is_run_start(table["block"].to_numpy())
    block_ends = _run_ends(is_block_start)
    tile_ends = _run_ends(is_block_start | is_run_start(tiles))
    candidate_starts = np.where(
        tiles == other_tiles, np.arange(len(table)) + 1, tile_ends
    )
    candidate_counts = block_ends - candidate_starts

    nearest = from_list_array(table["nearest"])[1].reshape(len(table), -1).T.copy()
    # Two vectors share an earlier list if and only if they share a non-key pivot below the key's largest pivot.
    posted_pivots = nearest[: shape.posted]
    pivots_up_to_key = np.where(
        posted_pivots <= table["list"].to_numpy() % shape.pivots, posted_pivots, -1
    )
    split_points = np.flatnonzero(
        is_run_start(
            np.cumsum(candidate_counts) * elements_per_pair // _MAX_BATCH_ELEMENTS
        )
    )
    for rows in np.split(np.arange(len(table)), split_points[1:]):
        a = np.repeat(rows, candidate_counts[rows])
        b = concat_ranges(candidate_starts[rows], candidate_counts[rows])
        is_new_pair = (_count_shared_pivots(pivots_up_to_key, a, b) == shape.key) & (
            cliques[a] != cliques[b]
        )
        a, b = a[is_new_pair], b[is_new_pair]
        is_candidate = _count_shared_pivots(nearest, a, b) >= shape.min_shared
        yield a[is_candidate], b[is_candidate]


def _run_ends(is_start: np.ndarray) -> np.ndarray:
    offsets = np.append(np.flatnonzero(is_start), len(is_start))
    return offsets[1:][offsets_to_row_indices(offsets)]


def _count_shared_pivots(
    pivots: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the pivots shared by columns `a` and `b`, ignoring negative entries."""
    b_pivots = pivots.take(b, axis=1)
    shared_counts = np.zeros(len(a), np.int8)
    for a_pivots in pivots.take(a, axis=1):
        shared_counts += (b_pivots == a_pivots).any(axis=0) & (a_pivots >= 0)
    return shared_counts


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge each (`a`, `b`) pair with union-find and return the minimum member of each element's component."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
