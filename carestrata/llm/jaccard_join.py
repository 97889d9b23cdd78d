"""Group near-duplicate documents using an exact Jaccard self-join on word shingles.

A single corpus-wide tree would have to be queried by every document. Instead, the corpus is split into cells
such that similar documents always share a cell, and a separate tree is built for each tile of a cell:

1. Prune documents with too many shingles that occur nowhere else, as they cannot match. This removes most documents.
2. Assign each set to the cells of its rarest shingles, since similar sets must share one (the prefix filter of
   Chaudhuri et al., 2006). Cells are keyed by the minimum node containing the shingle, so near duplicates that
   share hundreds of shingles land in only two or three cells.
3. Within each cell, generate candidates with an R-tree of count vectors (`count_tree`) and verify them (`clusters`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    row_sums,
    to_list_array,
)
from carestrata.llm.batches import split_batches
from carestrata.llm.clusters import (
    TILE_SETS,
    to_fraction,
    min_per_component,
    find_similarity_components,
)
from carestrata.llm.corpus import KEY, KEY_EXPRESSIONS, TEXT_BYTES, pack_columns, stored
from carestrata.llm.count_tree import CountTree, build_count_vectors
from carestrata.llm.text import Words, shingle_sets
from carestrata.operators.relational import aggregate, project

# Hash the text so that exact duplicates map to the same node.
_NODE_ID_SQL = "xxhash64(coalesce(text, ''))"
# Ratio of the shingles sampled to the number that must be exclusive to a document in order to prune it.
_PRUNING_MARGIN = Fraction(8, 5)


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Group documents that are connected by a Jaccard similarity of at least `threshold`.

    Documents are compared by their distinct shingles after ASCII lowercasing. A document shorter than
    `shingle_words` forms one shingle, and one with no words matches nothing. `tile_sets` does not affect the result.

    Returns one row per input row: doc_id, n_shingles, component_id (the group's minimum id, or null if it has
    no ids), and `kept`, which is true for the first document in each group.
    """
    return _assign_duplicate_groups(
        docs, to_fraction(threshold), shingle_words, tile_sets
    ).drop(*KEY)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the first document in each group, with all its columns. Repeated rows are also deduplicated."""
    representatives = _assign_duplicate_groups(
        docs, to_fraction(threshold), shingle_words, TILE_SETS
    ).filter("kept")
    keyed_docs = project(
        docs, **KEY_EXPRESSIONS, row=pack_columns(docs.columns)
    ).dropDuplicates(KEY)
    return keyed_docs.join(representatives, KEY, "left_semi").select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, threshold: Fraction, width: int, tile_sets: int
) -> DataFrame:
    sets = _build_candidate_sets(
        project(docs, node=_NODE_ID_SQL, text=TEXT_BYTES), threshold, width
    )
    candidate_sets = sets.filter("is_linkable")
    index = partial(_build_tree_index, threshold)
    cells = _assign_cells(candidate_sets, threshold)
    roots = find_similarity_components(
        cells, candidate_sets.select("node", "shingles"), index, threshold, tile_sets
    )

    doc_nodes = project(
        docs, **KEY_EXPRESSIONS, doc_id="bigint(doc_id)", node=_NODE_ID_SQL
    )
    doc_nodes = stored(
        doc_nodes.join(sets.select("node", "size"), "node"), "document-sets"
    )
    component_minima = min_per_component(
        doc_nodes.filter("size > 0"),
        roots,
        least_id="doc_id",
        first="struct(doc, version)",
    )
    return project(
        doc_nodes.join(component_minima, "node", "left"),
        *KEY,
        "doc_id",
        n_shingles="size",
        component_id="coalesce(least_id, doc_id)",
        kept="coalesce(first = struct(doc, version), true)",
    )


def _build_candidate_sets(
    texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return each distinct text's `size` and `shingles`, omitting the shingles if too many occur in no other text.

    Only shingles at the low end of the hash range are sampled. This may retain a text that has no match,
    but never prunes one that does.
    """
    max_hash = min(int((1 - threshold) * _PRUNING_MARGIN * 2**64), 2**64 - 1)
    sampled = texts.mapInArrow(
        partial(_emit_low_hash_shingles, width, max_hash),
        "node long, shingles array<long>",
    )
    node_ranges = aggregate(
        project(sampled, "node", shingle="explode(shingles)"),
        "shingle",
        a="min(node)",
        b="max(node)",
    )
    exclusive_counts = stored(
        aggregate(
            project(node_ranges.filter("a = b"), node="a"), "node", own="count(*)"
        ),
        "own-shingles",
    )

    distinct_texts = texts.dropDuplicates(["node"]).join(
        exclusive_counts, "node", "left"
    )
    schema = "node long, size long, is_linkable boolean, shingles array<long>"
    return stored(
        distinct_texts.mapInArrow(
            partial(_emit_shingle_sets, width, threshold), schema
        ),
        "shingle-sets",
    )


def _assign_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    postings = project(sets, "node", "size", shingle="explode(shingles)")
    shared_shingles = aggregate(
        postings, "shingle", holders="count(*)", cell="min(node)"
    ).filter("holders > 1")
    # Rank by descending frequency, so shingles found in only one set can be dropped without changing other ranks.
    rank_expr = "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle)"
    ranked = project(
        postings.join(stored(shared_shingles, "shared-shingles"), "shingle"),
        "*",
        rank=rank_expr,
    )
    prefixes = ranked.filter(
        f"bigint(rank) * {threshold.denominator} >= size * {threshold.numerator}"
    )
    return stored(prefixes.select("cell", "node", "size").distinct(), "cells")


def _build_tree_index(
    threshold: Fraction, tile: pa.Table
) -> Callable[[int], np.ndarray]:
    return CountTree(
        build_count_vectors(*from_list_array(tile["shingles"])), threshold
    ).candidates


def _shingle_texts(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    return shingle_sets(words.hashes(), words.bounds[:-1], words.bounds[1:], width)


def _emit_low_hash_shingles(
    width: int, highest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        offsets, shingles = _shingle_texts(batch["text"], width)
        is_sampled = shingles <= highest
        sampled = to_list_array(
            sizes_to_offsets(row_sums(offsets, is_sampled)),
            shingles[is_sampled].view(np.int64),
        )
        yield pa.record_batch({"node": batch["node"], "shingles": sampled})


def _emit_shingle_sets(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        offsets, shingles = _shingle_texts(batch["text"], width)
        sizes = np.diff(offsets)
        max_overlap = sizes - batch["own"].fill_null(0).to_numpy()
        is_linkable = (sizes > 0) & (
            max_overlap * threshold.denominator >= sizes * threshold.numerator
        )
        sets = to_list_array(
            sizes_to_offsets(sizes * is_linkable),
            shingles[np.repeat(is_linkable, sizes)].view(np.int64),
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "size": sizes,
                "is_linkable": is_linkable,
                "shingles": sets,
            }
        )
