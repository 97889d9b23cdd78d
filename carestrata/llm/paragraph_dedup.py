"""Deduplicate exact and near-duplicate paragraphs with MinHash locality-sensitive hashing (LSH).

Every word belongs to a paragraph. A line of at least `paragraph_words` words is its own paragraph. Consecutive
shorter lines are merged into one paragraph, and are also split into chunks of at least that many words, each of
which counts as a paragraph too. Shorter paragraphs, such as headings, can recur by chance, so they count as
duplicates only if their surrounding context also matches.

Each paragraph's MinHash signature is split into bands. Paragraphs that collide in a band are verified by exact
Jaccard similarity, and the first occurrence in each connected component is kept.

Line-level matching misses passages that are pasted mid-line or span several short lines, so every sliding window
of `min_words` words is also treated as a "floating paragraph". These use a single band of one MinHash (see
`windows`), so verbatim copies always collide, and collisions are verified for equality.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm.arrays import (
    from_list_array,
    hash_ngrams,
    hash_spans,
    matrix_to_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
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
from carestrata.llm.corpus import KEY, KEY_SCHEMA, with_document_key, stored
from carestrata.llm.text import NEWLINE, Words, shingle_sets
from carestrata.llm.windows import (
    MAX_WINDOW,
    SPANS_TYPE,
    Runs,
    colliding_runs,
    flatten_spans,
    merge_periodic_runs,
    merge_spans,
    pack_runs,
    repeated_spans,
    span_lists,
    candidate_runs,
    unpack_runs,
    winnow,
)
from carestrata.operators.relational import aggregate, project

_POSITION_STRUCT = "struct(doc, version, start, end)"


class Banding(NamedTuple):
    """LSH banding parameters: `bands` bands of `rows` MinHashes each."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(threshold: float, recall: float, permutations: int) -> Banding:
    """Return the most selective banding of at most `permutations` MinHashes that achieves `recall` at `threshold`."""
    for rows in range(permutations, 0, -1):
        for bands in range(1, permutations // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{permutations} permutations cannot reach a recall of {recall} at {threshold}"
    )


def remove_repeated_paragraphs(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.998,
    permutations: int = 64,
    tile_sets: int = TILE_SETS,
    paragraph_words: int = 20,
) -> DataFrame:
    """Remove near-duplicate paragraphs and verbatim repeated passages, keeping the first occurrence.

    A passage has at least `min_words` words. Lines shorter than `paragraph_words` are compared together with their
    neighbours, and texts shorter than that are compared whole. Matching ignores ASCII case and treats whitespace only
    as a delimiter. Pairs exactly at `threshold` are detected with probability `recall`, which rises with similarity.

    Returns one row per input row: doc_id, n_words, n_removed_words, the removed `spans` (word offsets, end exclusive)
    and the remaining `text`. Texts without duplicates are unchanged, and null texts stay null.
    """
    if not 1 <= min_words <= MAX_WINDOW:
        raise ValueError(
            f"A passage must have 1 to {MAX_WINDOW} words, not {min_words}"
        )
    texts = with_document_key(docs)
    banding = tune_bands(threshold, recall, permutations)
    schema = (
        f"{KEY_SCHEMA}, start long, end long, node long, size long, bands array<long>"
    )
    paragraphs = stored(
        texts.mapInArrow(
            partial(_emit_line_signatures, paragraph_words, shingle_words, banding),
            schema,
        ),
        "paragraphs",
    )
    nodes = _find_colliding_nodes(paragraphs)
    runs = colliding_runs(texts, partial(_build_word_runs, min_words))

    # Join the texts once for both verification steps. Run lists are much larger in memory than on disk.
    candidates = aggregate(nodes, *KEY, spans="collect_list(struct(start, end))").join(
        runs, KEY, "full"
    )
    candidate_texts = stored(
        texts.dropDuplicates(KEY).join(candidates.hint("merge"), KEY), "suspect-texts"
    )
    schema = "node long, shingles array<long>, bands array<long>"
    emit_sets = partial(_emit_shingle_sets, paragraph_words, shingle_words, banding)
    candidate_sets = candidate_texts.filter("spans IS NOT NULL").mapInArrow(
        emit_sets, schema
    )
    cells = project(nodes, "node", "size", cell="explode(cells)")
    roots = find_similarity_components(
        cells,
        stored(candidate_sets, "paragraph-sets"),
        _build_band_index,
        to_fraction(threshold),
        tile_sets,
    )
    passage_spans = repeated_spans(
        runs, _deduplicate_floating_paragraphs(candidate_texts, min_words), min_words
    )
    spans = aggregate(
        _find_duplicate_spans(paragraphs, roots).union(passage_spans),
        *KEY,
        spans="flatten(collect_list(spans))",
    )

    docs_with_spans = (
        with_document_key(docs, "bigint(doc_id) AS doc_id", "text IS NULL AS is_null")
        .join(spans, KEY, "left")
        .drop(*KEY)
    )
    deduplicated = docs_with_spans.mapInArrow(
        _emit_deduplicated_texts,
        f"doc_id long, n_words long, n_removed_words long, spans {SPANS_TYPE}, text binary",
    )
    return deduplicated.withColumn("text", deduplicated.text.cast("string"))


def _find_colliding_nodes(paragraphs: DataFrame) -> DataFrame:
    """Return the first position and the `cells` of each node that shares an LSH bucket with another node.

    Paragraphs with identical shingle sets map to one node. Each bucket is identified by its minimum node, so the
    many buckets of a near-duplicate cluster usually collapse into a single cell.
    """
    node_bands = project(paragraphs, "node", band="explode(bands)")
    buckets = (
        aggregate(node_bands, "band", cell="min(node)", last="max(node)")
        .filter("cell < last")
        .drop("last")
    )
    node_cells = aggregate(
        node_bands.join(stored(buckets, "buckets"), "band"),
        "node",
        cells="collect_set(cell)",
    )
    nodes = aggregate(
        paragraphs, "node", size="min(size)", place=f"min({_POSITION_STRUCT})"
    ).join(node_cells, "node")
    return stored(nodes.select("node", "size", "cells", "place.*"), "paragraph-nodes")


def _find_duplicate_spans(paragraphs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the `spans` of paragraphs that start after the first in their component ends, excluding self-overlaps."""
    is_after_first = "struct(first.doc, first.version, first.end AS start) <= struct(doc, version, start)"
    duplicates = paragraphs.join(
        min_per_component(paragraphs, roots, first=_POSITION_STRUCT), "node"
    ).filter(is_after_first)
    return stored(
        project(duplicates, *KEY, spans="array(struct(start, end))").distinct(),
        "later-paragraphs",
    )


def _deduplicate_floating_paragraphs(
    candidate_texts: DataFrame, min_words: int
) -> DataFrame:
    """Return each floating paragraph's first occurrence as a `run` of length 1. Identical runs are deduplicated first."""
    schema = f"{KEY_SCHEMA}, run long, paragraphs array<long>"
    runs = candidate_texts.filter("runs IS NOT NULL").mapInArrow(
        partial(_emit_floating_paragraphs, min_words), schema
    )
    runs = project(runs, "*", fingerprint="xxhash64(paragraphs)")
    distinct_runs = aggregate(
        runs, "fingerprint", first="min(struct(doc, version, run, paragraphs))"
    ).select("first.*")
    exploded = project(
        distinct_runs, *KEY, "run", "posexplode(paragraphs) AS (step, paragraph)"
    )
    position_expr = f"struct(doc, version, run + step * {pack_runs(1, 0)}L AS run)"
    return aggregate(exploded, "paragraph", first=f"min({position_expr})").select(
        "first.*"
    )


def compute_band_keys(
    offsets: np.ndarray, shingles: np.ndarray, banding: Banding
) -> np.ndarray:
    """Hash each band of the MinHash signature of each non-empty shingle set."""
    multipliers = (
        mix64(np.arange(1, math.prod(banding) + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(banding)
        | 1
    )
    values = shingles.astype(np.uint32)
    keys = np.empty((len(offsets) - 1, banding.bands), np.uint64)
    for band in range(banding.bands):
        key = np.full(len(keys), band << 32, np.uint64)
        for multiplier in multipliers[band]:
            key = mix64(key + np.minimum.reduceat(values * multiplier, offsets[:-1]))
        keys[:, band] = key
    return keys.view(np.int64)


def _build_band_index(tile: pa.Table) -> Callable[[int], np.ndarray]:
    bands = from_list_array(tile["bands"])[1].reshape(len(tile), -1)
    return lambda row: np.flatnonzero((bands == bands[row]).any(axis=1))


def _iter_paragraphs(words: Words, least: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each line of `least` or more words, and for each paragraph merged from shorter lines."""
    line_bounds = np.union1d(
        0, np.searchsorted(words.starts, np.flatnonzero(words.data == NEWLINE))
    )
    for first, last in pairwise(np.searchsorted(line_bounds, words.bounds).tolist()):
        lines = pairwise(line_bounds[first : last + 1].tolist())
        for is_long, line_group in groupby(
            lines, lambda line: line[1] - line[0] >= least
        ):
            yield from (
                line_group if is_long else _merge_short_lines(list(line_group), least)
            )


def _merge_short_lines(
    lines: list[tuple[int, int]], least: int
) -> Iterator[tuple[int, int]]:
    """Yield the span covering all `lines`, then its chunks of `least` or more words if there is more than one."""
    split_points, stop = [lines[0][0]], lines[-1][1]
    for _, end in lines:
        if split_points[-1] + least <= end <= stop - least:
            split_points.append(end)
    yield split_points[0], stop
    if len(split_points) > 1:
        yield from pairwise([*split_points, stop])


def _shingle_paragraphs(
    words: Words,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    least: int,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `shingle_sets` of paragraphs padded to `least` words with preceding, then following, context.

    Padded sets are salted with a hash of the paragraph's own words, so shared context alone never causes a match.
    """
    hashes = words.hashes()
    padded_starts = np.maximum(
        np.minimum(starts, ends - least), words.bounds[doc_indices]
    )
    padded_ends = np.minimum(
        np.maximum(ends, padded_starts + least), words.bounds[doc_indices + 1]
    )
    offsets, shingles = shingle_sets(hashes, padded_starts, padded_ends, width)
    salts = np.zeros(len(starts), np.uint64)
    is_padded = padded_ends - padded_starts > ends - starts
    salts[is_padded] = hash_spans(hashes, starts[is_padded], ends[is_padded])
    return offsets, shingles ^ np.repeat(salts, np.diff(offsets))


def _emit_line_signatures(
    least: int, width: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        starts, ends = np.fromiter(_iter_paragraphs(words, least), (np.int64, 2)).T
        doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
        offsets, shingles = _shingle_paragraphs(
            words, doc_indices, starts, ends, least, width
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(doc_indices) for name in KEY},
                "start": starts - words.bounds[doc_indices],
                "end": ends - words.bounds[doc_indices],
                "node": row_sums(offsets, shingles).view(np.int64),
                "size": np.diff(offsets),
                "bands": matrix_to_list_array(
                    compute_band_keys(offsets, shingles, banding)
                ),
            }
        )


def _emit_shingle_sets(
    least: int, width: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        doc_indices, starts, ends = flatten_spans(batch["spans"])
        doc_offsets = words.bounds[doc_indices]
        offsets, shingles = _shingle_paragraphs(
            words, doc_indices, doc_offsets + starts, doc_offsets + ends, least, width
        )
        yield pa.record_batch(
            {
                "node": row_sums(offsets, shingles).view(np.int64),
                "shingles": to_list_array(offsets, shingles.view(np.int64)),
                "bands": matrix_to_list_array(
                    compute_band_keys(offsets, shingles, banding)
                ),
            }
        )


def _build_word_runs(min_words: int, texts: pa.Array) -> Runs:
    words = Words(texts)
    ngram_size = (min_words + 2) // 3
    hashes = words.hashes()
    runs = winnow(
        lambda start, stop: hash_ngrams(
            hashes[start : stop + ngram_size - 1], ngram_size
        ),
        words.bounds,
        ngram_size,
        min_words,
    )
    return merge_periodic_runs(runs, hashes, words.bounds, min_words)


def _emit_floating_paragraphs(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        doc_indices, runs = candidate_runs(batch["runs"])
        starts, counts, _ = unpack_runs(runs)
        hashes = hash_ngrams(words.hashes(), min_words)[
            concat_ranges(words.bounds[doc_indices] + starts, counts)
        ]
        columns = [
            pack_runs(starts, 1),
            to_list_array(sizes_to_offsets(counts), hashes.view(np.int64)),
        ]
        yield pa.record_batch(
            [*batch.select(KEY).take(doc_indices).columns, *columns],
            [*KEY, "run", "paragraphs"],
        )


def _emit_deduplicated_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        doc_indices, starts, ends = flatten_spans(batch["spans"])
        starts, ends = merge_spans(doc_indices << 32 | starts, doc_indices << 32 | ends)
        doc_indices = starts >> 32
        starts = starts & 0xFFFFFFFF
        ends = ends & 0xFFFFFFFF
        texts = batch["text"].to_pylist()
        for row, spans in groupby(
            zip(doc_indices.tolist(), starts.tolist(), ends.tolist()),
            lambda span: span[0],
        ):
            doc_slice = slice(words.bounds[row], words.bounds[row + 1])
            byte_offsets = (
                words.starts[doc_slice] - words.offsets[row],
                words.ends[doc_slice] - words.offsets[row],
            )
            texts[row] = _remove_spans(
                texts[row], *byte_offsets, [span[1:] for span in spans]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed_words": np.bincount(
                    doc_indices, ends - starts, len(batch)
                ).astype(np.int64),
                "spans": span_lists(len(batch), doc_indices, starts, ends),
                "text": pa.array(
                    texts,
                    pa.binary(),
                    mask=batch["is_null"].to_numpy(zero_copy_only=False),
                ),
            }
        )


def _remove_spans(
    text: bytes,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
    spans: list[tuple[int, int]],
) -> bytes:
    """Remove each word span and the whitespace on one side of it, preserving line structure."""
    segments, position = [], 0
    for span_start, span_end in spans:
        prev_end = word_ends[span_start - 1] if span_start else 0
        next_start = word_starts[span_end] if span_end < len(word_starts) else len(text)
        is_line_end = (
            span_end == len(word_starts)
            or b"\n" in text[word_ends[span_end - 1] : next_start]
        )
        start, end = (
            (prev_end, word_ends[span_end - 1])
            if span_start and is_line_end
            else (word_starts[span_start], next_start)
        )
        segments.append(text[position:start])
        position = end
    return b"".join([*segments, text[position:]])
