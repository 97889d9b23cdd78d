"""Train a language model on a full corpus and score documents with it.

A text is tokenized into words, with A-Z lowercased, followed by one EOS token. Tokens are binned into cells by topic
and then by frequency. A token's probability is the probability of its cell given the context (see `maxent`), times
its share of the cell's smoothed count. These probabilities sum to 1 over all known tokens plus one unknown token.

A text's topic is its most frequent token, such as "the" or "und", and each token is assigned the topic in which it
was counted most often. Words from the same language or domain therefore share cells, so even a rare word helps
predict the next token.

All tokens are counted, and the counts stay in a DataFrame. Tasks hold only the most frequent tokens in memory and
the rest are looked up with a join. Weights are trained by iterative parameter mixing (McDonald et al., 2010): in each
pass, all tasks start from the same weights and run gradient descent on their partition of a new fold, and Spark
averages their updates.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm.arrays import (
    sizes_to_offsets,
    is_run_start,
    offsets_to_row_indices,
    row_sums,
    to_list_array,
)
from carestrata.llm.batches import split_batches
from carestrata.llm.corpus import TEXT_BYTES, pack_columns, quoted, stored
from carestrata.llm.maxent import NUM_CELLS, WIDTH, Maxent
from carestrata.llm.text import Words
from carestrata.operators.relational import aggregate, project

SMOOTHING = 0.1
_EOS_TOKEN = 0
# A topic ID is the low bits of its token. The _MAIN_TOPICS largest topics get dedicated cells; the rest share cells.
_TOPIC_BITS, _MAIN_TOPICS = 16, WIDTH - 1
_TOPIC_MASK = (1 << _TOPIC_BITS) - 1
# Number of tokens a task buffers and pre-aggregates before emitting their counts.
_COUNT_BUFFER_TOKENS = 1 << 22
# Weight rows per shuffled block of updates, and the number of tasks whose updates are averaged at a time.
_BLOCK_ROWS, _TASKS_PER_AVERAGE = 256, 1024
# Approximate corpus tokens per weight table row, and also the tokens a task trains on per row it updates.
_TOKENS_PER_ROW = 64
# Keeps the total size of the weights between 16 and 64 MB.
_MIN_TABLE_BITS, _MAX_TABLE_BITS = 14, 16
_WEIGHT_UPDATE_SCHEMA = "block int, visits binary, moves binary"


class Vocabulary:
    """In-memory lookup of cells and unigram probabilities for the most frequent tokens.

    `frequent` holds (token, count, topic) rows sorted by descending count. `total` and `distinct` are corpus-wide
    token counts. Each per-token array has an extra final entry for all out-of-vocabulary (OOV) tokens.
    """

    def __init__(self, frequent: pa.Table, total: int, distinct: int):
        tokens, counts, topics = (
            frequent[name].to_numpy() for name in ("token", "count", "topic")
        )
        self.total = total
        self.denominator = total + SMOOTHING * (distinct + 1)
        self._index = pd.Index(tokens)
        smoothed_oov_count = (
            total - counts.sum() + SMOOTHING * (distinct + 1 - len(tokens))
        )
        self.cells = np.append(_assign_token_cells(counts, topics), NUM_CELLS - 1)
        self.cell_shares = (
            np.bincount(
                self.cells, np.append(counts + SMOOTHING, smoothed_oov_count), NUM_CELLS
            )
            / self.denominator
        )
        self.log_shares = np.log10(
            (np.append(counts, 0) + SMOOTHING) / self.denominator
        )

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each token, or -1 if it is out of vocabulary."""
        return self._index.get_indexer(tokens)


def _assign_token_cells(counts: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """Assign each token a cell, binning topics from largest to smallest and preserving token order within each."""
    topic_ranks = np.argsort(np.argsort(-np.bincount(topics, counts), kind="stable"))
    order = np.argsort(np.minimum(topic_ranks[topics], _MAIN_TOPICS), kind="stable")
    cells = np.empty(len(order), np.int64)
    cells[order] = _equal_frequency_bins(counts[order], NUM_CELLS - 1)
    return cells


def _equal_frequency_bins(counts: np.ndarray, num_bins: int) -> np.ndarray:
    """Bin counts in order, giving each bin an equal share of the remaining total, or a single larger count."""
    cumulative_counts = sizes_to_offsets(counts)
    boundaries = [0]
    for remaining_bins in range(num_bins, 1, -1):
        start = min(boundaries[-1], len(counts))
        boundaries.append(
            max(
                start + 1,
                np.searchsorted(
                    cumulative_counts,
                    cumulative_counts[start]
                    + (cumulative_counts[-1] - cumulative_counts[start])
                    / remaining_bins,
                ),
            )
        )
    return np.searchsorted(boundaries, np.arange(len(counts)), "right") - 1


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    vocabulary: Vocabulary
    maxent: Maxent


def train(
    docs: DataFrame,
    frequent_tokens: int = 1 << 19,
    table_bits: int | None = None,
    folds: int = 3,
) -> LanguageModel:
    """Count all tokens in `docs`, then train for one epoch, split into `folds` passes.

    Tasks hold at most `frequent_tokens` tokens, plus 1 KB of weights for each of ``2 ** table_bits`` rows.
    If `table_bits` is omitted, the row count scales with the corpus, up to 64 MB of weights.
    Input rows are not deduplicated. Counts are exact; weights vary slightly with the partitioning.
    """
    texts = project(
        docs,
        fold=f"pmod(xxhash64(doc_id, octet_length(text)), {folds})",
        text=TEXT_BYTES,
    )
    partial_counts = texts.select("text").mapInArrow(
        _emit_token_counts, "token long, count long, vote long"
    )
    counts = stored(
        aggregate(
            partial_counts,
            "token",
            count="sum(count)",
            topic=f"max(vote) & {_TOPIC_MASK}",
        ),
        "token-counts",
    )
    vocabulary = _build_vocabulary(counts, frequent_tokens)
    if table_bits is None:
        table_bits = min(
            max((vocabulary.total // _TOKENS_PER_ROW).bit_length(), _MIN_TABLE_BITS),
            _MAX_TABLE_BITS,
        )
    # Even a small task updates nearly every weight row, so base the task count on tokens rather than cores.
    num_tasks = max(
        1, math.ceil(vocabulary.total / (folds * _TOKENS_PER_ROW << table_bits))
    )
    if num_tasks > (num_cores := docs.sparkSession.sparkContext.defaultParallelism):
        num_tasks -= num_tasks % num_cores
    maxent = Maxent(vocabulary.cell_shares, table_bits)
    average_partition = partial(_emit_averaged_updates, maxent.visits.size)
    for fold in range(folds):
        train_partition = partial(_move_rows, vocabulary, maxent)
        updates = (
            texts.where(f"fold = {fold}")
            .select("text")
            .coalesce(num_tasks)
            .mapInArrow(train_partition, _WEIGHT_UPDATE_SCHEMA)
        )
        if num_tasks > _TASKS_PER_AVERAGE:
            updates = project(
                updates, "*", team=f"spark_partition_id() div {_TASKS_PER_AVERAGE}"
            )
            updates = updates.repartition("block", "team").mapInArrow(
                average_partition, _WEIGHT_UPDATE_SCHEMA
            )
        updates = stored(
            updates.repartition("block").mapInArrow(
                average_partition, _WEIGHT_UPDATE_SCHEMA
            ),
            "mean-moves",
        )
        visits, mean_updates = _average_weight_updates(
            maxent.visits.size, updates.toArrow().to_batches()
        )
        maxent.visits += visits.reshape(maxent.visits.shape)
        maxent.weights += mean_updates.reshape(maxent.weights.shape)
    return LanguageModel(counts, vocabulary, maxent)


def _build_vocabulary(counts: DataFrame, size: int) -> Vocabulary:
    """Collect at most `size` of the most frequent tokens, using a log-scale histogram to pick the count threshold."""
    binned = project(counts, "count", bin="floor(16 * log2(count))")
    histogram = aggregate(
        binned, "bin", least="min(count)", distinct="count(*)", total="sum(count)"
    ).collect()
    histogram.sort(reverse=True)
    top_bins = histogram[
        : np.searchsorted(np.cumsum([row.distinct for row in histogram]), size, "right")
    ]
    frequent = counts.where(
        f"count >= {top_bins[-1].least}" if top_bins else "false"
    ).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    total = sum(row.total for row in histogram)
    distinct = sum(row.distinct for row in histogram)
    return Vocabulary(frequent, total, distinct)


def score(
    docs: DataFrame, model: LanguageModel, columns: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return each row's `columns`, n_tokens, n_known (seen in training), and two log10 probabilities of its text.

    `base_score` comes from the smoothed unigram model and `score` from the full model. A null or empty text is
    scored as a single EOS token. A model trained on no text scores every text as 0. Output columns replace input
    columns of the same name.
    """
    texts = project(docs, row=pack_columns(columns), text=TEXT_BYTES)
    schema = texts.select("row").schema.toDDL()
    schema += ", n_tokens long, n_known long, base_score double, gain double, others array<long>"
    scored = texts.mapInArrow(
        partial(_emit_scores, model.vocabulary, model.maxent), schema
    )
    scored = stored(
        project(scored, "*", slot="monotonically_increasing_id()"), "partial-scores"
    )

    # All OOV tokens were scored as unknown above. Join to the full counts to correct those seen in training.
    rare_tokens = project(scored, "slot", token="explode(others)").join(
        model.counts, "token"
    )
    corrections = aggregate(
        rare_tokens,
        "slot",
        n_rare="count(*)",
        rare_gain=f"sum(log10(count / {SMOOTHING}d + 1))",
    )
    output_exprs = {
        "n_tokens": "n_tokens",
        "n_known": "n_known + coalesce(n_rare, 0)",
        "base_score": "base_score + coalesce(rare_gain, 0)",
        "score": "least(base_score + coalesce(rare_gain, 0) + gain, 0)",
    }
    passthrough_columns = (
        f"row.{quoted(name)}" for name in columns if name.lower() not in output_exprs
    )
    return project(
        scored.join(corrections, "slot", "left"), *passthrough_columns, **output_exprs
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _EOS_TOKEN)
    return words.bounds + np.arange(len(words.bounds)), tokens


def _to_context_symbols(tokens: np.ndarray) -> np.ndarray:
    """Map each token, including rare ones, to a nonzero context symbol derived from its own hash."""
    return tokens.view(np.uint64) | 1


def _majority_topics(group_ids: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """Return the most frequent topic per group, with its count packed in the high bits. Group IDs start at 0."""
    pairs, counts = np.unique(group_ids << _TOPIC_BITS | topics, return_counts=True)
    group_starts = np.flatnonzero(is_run_start(pairs >> _TOPIC_BITS))
    return np.maximum.reduceat(
        counts << _TOPIC_BITS | pairs & _TOPIC_MASK, group_starts
    )


def _emit_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_tokens(chunks: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        tokens, topics = zip(*chunks)
        codes, unique_tokens = pd.factorize(np.concatenate(tokens))
        votes = _majority_topics(codes, np.concatenate(topics))
        return pa.record_batch(
            {"token": unique_tokens, "count": np.bincount(codes), "vote": votes}
        )

    buffer = []
    for batch in split_batches(batches):
        offsets, tokens = _tokenize(batch["text"])
        row_indices = offsets_to_row_indices(offsets)
        topics = (
            _majority_topics(row_indices, tokens & _TOPIC_MASK) & _TOPIC_MASK
        ).astype(np.uint16)
        buffer.append((tokens, topics[row_indices]))
        if sum(len(tokens) for tokens, _ in buffer) >= _COUNT_BUFFER_TOKENS:
            yield count_tokens(buffer)
            buffer = []
    if buffer:
        yield count_tokens(buffer)


def _move_rows(
    vocabulary: Vocabulary, start: Maxent, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    local_model = copy.deepcopy(start)
    for batch in split_batches(batches):
        offsets, tokens = _tokenize(batch["text"])
        local_model.learn(
            offsets,
            _to_context_symbols(tokens),
            vocabulary.cells[vocabulary.ranks(tokens)],
        )
    yield _blocks(
        (local_model.visits - start.visits).ravel(), local_model.weights - start.weights
    )


def _blocks(visits: np.ndarray, moves: np.ndarray) -> pa.RecordBatch:
    """Serialize visit counts and weight updates into blocks, skipping blocks with no visits."""
    visits, moves = visits.reshape(-1, _BLOCK_ROWS), moves.reshape(
        -1, _BLOCK_ROWS * WIDTH
    )
    visited_blocks = np.flatnonzero(visits.any(axis=1))
    return pa.record_batch(
        {
            "block": visited_blocks.astype(np.int32),
            "visits": pa.array(
                [
                    block.tobytes()
                    for block in visits[visited_blocks].astype(np.float32)
                ],
                pa.binary(),
            ),
            "moves": pa.array(
                [block.tobytes() for block in moves[visited_blocks].astype(np.float16)],
                pa.binary(),
            ),
        }
    )


def _average_weight_updates(
    rows: int, batches: Iterator[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total visit count and the visit-weighted mean update for each weight row."""
    visits = np.zeros((rows, 1), np.float32)
    updates = np.zeros((rows, WIDTH), np.float32)
    for batch in batches:
        for block, block_visits, block_updates in zip(
            batch["block"].to_pylist(), batch["visits"], batch["moves"]
        ):
            block_slice = slice(block * _BLOCK_ROWS, (block + 1) * _BLOCK_ROWS)
            row_visits = np.frombuffer(block_visits.as_buffer(), np.float32)[:, None]
            visits[block_slice] += row_visits
            updates[block_slice] += row_visits * np.frombuffer(
                block_updates.as_buffer(), np.float16
            ).reshape(-1, WIDTH)
    visited_rows = np.flatnonzero(visits)
    updates[visited_rows] /= visits[visited_rows]
    return visits, updates


def _emit_averaged_updates(
    rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield _blocks(*_average_weight_updates(rows, batches))


def _emit_scores(
    vocabulary: Vocabulary, maxent: Maxent, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        offsets, tokens = _tokenize(batch["text"])
        ranks = vocabulary.ranks(tokens)
        gains = maxent.log_gains(
            offsets, _to_context_symbols(tokens), vocabulary.cells[ranks]
        )
        oov_counts = row_sums(offsets, ranks < 0)
        yield pa.record_batch(
            {
                "row": batch["row"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets) - oov_counts,
                "base_score": row_sums(offsets, vocabulary.log_shares[ranks]),
                "gain": row_sums(offsets, gains) / math.log(10),
                "others": to_list_array(
                    sizes_to_offsets(oov_counts), tokens[ranks < 0]
                ),
            }
        )
