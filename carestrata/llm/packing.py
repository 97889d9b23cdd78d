"""Pack documents into training sequences of several lengths, and group the sequences into balanced steps.

Attention cost is quadratic in sequence length, so short documents are best trained in short sequences
(Yao et al., "Hierarchical Balance Packing", 2025):

1. Each document is routed to the shortest tier that fits it. Documents that exceed the longest tier are first
   split into full windows.
2. Tiers are packed from longest to shortest. A sequence starts with the longest document in its tier and is greedily
   filled with the longest documents that fit, from that tier or a shorter one. Any remaining space is filled by
   splitting the shortest pending document.
3. Each tier's sequences are distributed across steps with equal token counts and roughly equal attention cost.

Each task packs its own partition, one bounded pool at a time, so token IDs are never shuffled.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm.batches import split_batches
from carestrata.llm.corpus import VALID_TEXT
from carestrata.llm.tokenizing import Encoder
from carestrata.operators.relational import project

_NUMERIC_COLUMNS = (
    "doc_id",
    "document",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
    "window",
    "step_id",
)
_SCHEMA = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", ids binary"
# monotonically_increasing_id() starts partition p at p << 33. Sequence and step IDs follow the same scheme.
_PARTITION_SHIFT = 33
_ENCODE_BATCH_BYTES = 4 << 20
_LENGTH_KEY = attrgetter("length")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence lengths (`tiers`), tokens per step (`step_tokens`), and tokens buffered per task (`pool_tokens`).

    In the longest tier, a gap of up to `max_padding` tokens is padded rather than filled by splitting a document.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048)
    step_tokens: int = 1 << 16
    pool_tokens: int = 1 << 22
    max_padding: int = 8

    def __post_init__(self) -> None:
        if not self.tiers or min(self.tiers) < 1 or self.step_tokens < max(self.tiers):
            raise ValueError(
                "Tiers must be positive, and a step must hold a sequence of the longest"
            )


class Piece(NamedTuple):
    doc_id: int | None
    document: int
    doc_tokens: int
    start: int
    length: int
    ids: np.ndarray

    def part(self, offset: int, length: int) -> Piece:
        ids = self.ids[offset : offset + length]
        return self._replace(start=self.start + offset, length=len(ids), ids=ids)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each text, append `end_id`, and assign every token to exactly one piece of one sequence.

    `tokenizer_file` uses the `tokenizers` library format and only needs to be readable from the driver. A null or
    empty text is encoded as just `end_id`. Input rows are not deduplicated. Apart from `max_padding`, only a pool's
    last sequence can be shorter than its window, and only a task's last step in each tier can be incomplete.

    Returns one row per piece: doc_id, `document` (a unique input row ID), doc_tokens, start (in the document), length,
    sequence_id, offset (in the sequence), `window` (the sequence's tier), step_id, and `ids` (the token IDs as
    little-endian uint32).
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    # Sort so that packing is deterministic across task retries.
    texts = project(
        docs, doc_id="bigint(doc_id)", text=VALID_TEXT
    ).sortWithinPartitions("doc_id", "text")
    indexed_texts = project(texts, "*", document="monotonically_increasing_id()")
    return indexed_texts.mapInArrow(
        partial(_emit_pieces, definition, end_id, layout), _SCHEMA
    )


def pack_pool(
    documents: Iterable[Piece], layout: PackingConfig
) -> Iterator[tuple[int, list[Piece]]]:
    """Pack documents into sequences, yielding (window, pieces) for each sequence."""
    max_window = max(layout.tiers)
    pieces = (
        document.part(start, max_window)
        for document in documents
        for start in range(0, document.length, max_window)
    )
    # Sorting by length makes each tier a contiguous range, with shorter tiers first.
    pending = sorted(pieces, key=_LENGTH_KEY)
    while pending:
        window = min(tier for tier in layout.tiers if tier >= pending[-1].length)
        sequence, remaining = [], window
        while num_candidates := bisect_right(pending, remaining, key=_LENGTH_KEY):
            sequence.append(pending.pop(num_candidates - 1))
            remaining -= sequence[-1].length
        if pending and remaining > (layout.max_padding if window == max_window else 0):
            shortest = pending.pop(0)
            sequence.append(shortest.part(0, remaining))
            insort(pending, shortest.part(remaining, max_window), key=_LENGTH_KEY)
        yield window, sequence


def balance_steps(
    sequences: Sequence[list[Piece]], step_size: int
) -> list[list[list[Piece]]]:
    """Assign sequences, by descending cost, to the lowest-cost step that has fewer than `step_size` sequences."""
    steps = [[] for _ in range(0, len(sequences), step_size)]
    cost_heap = [(0, step_index) for step_index in range(len(steps))]
    for sequence in sorted(sequences, key=attention_cost, reverse=True):
        cost, step_index = heapq.heappop(cost_heap)
        steps[step_index].append(sequence)
        if len(steps[step_index]) < step_size:
            heapq.heappush(cost_heap, (cost + attention_cost(sequence), step_index))
    return steps


def attention_cost(sequence: list[Piece]) -> int:
    return sum(piece.length**2 for piece in sequence)


def _tokenize_into_pools(
    definition: str, end_id: int, pool_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[Piece]]:
    encoder, pool, remaining = None, [], pool_tokens
    for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
        encoder = encoder or Encoder(definition)
        offsets, ids = encoder.encode(batch["text"])
        ids_with_eos = np.split(
            np.insert(ids, offsets[1:], end_id),
            offsets[1:-1] + np.arange(1, len(batch)),
        )
        for doc_id, document, token_ids in zip(
            batch["doc_id"].to_pylist(), batch["document"].to_pylist(), ids_with_eos
        ):
            pool.append(
                Piece(doc_id, document, len(token_ids), 0, len(token_ids), token_ids)
            )
            # Count at least 64 tokens per document to account for its fixed memory overhead.
            remaining -= max(len(token_ids), 64)
            if remaining <= 0:
                yield pool
                pool, remaining = [], pool_tokens
    yield pool


def _build_steps(
    pools: Iterable[list[Piece]], layout: PackingConfig
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Yield (window, sequences) for each step. Sequences that do not fill a step carry over to the next pool."""
    pending = {window: [] for window in layout.tiers}
    for pool in pools:
        for window, sequence in pack_pool(pool, layout):
            pending[window].append(sequence)
        for window, sequences in pending.items():
            step_size = layout.step_tokens // window
            num_ready = len(sequences) - len(sequences) % step_size
            yield from (
                (window, step)
                for step in balance_steps(sequences[:num_ready], step_size)
            )
            del sequences[:num_ready]
    yield from (
        (window, sequences) for window, sequences in pending.items() if sequences
    )


def _emit_pieces(
    definition: str,
    end_id: int,
    layout: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sequence_counter = count()
    for step_index, (window, sequences) in enumerate(
        _build_steps(
            _tokenize_into_pools(definition, end_id, layout.pool_tokens, batches),
            layout,
        )
    ):
        base_id = sequences[0][0].document >> _PARTITION_SHIFT << _PARTITION_SHIFT
        rows = []
        for sequence, sequence_index in zip(sequences, sequence_counter):
            offset = 0
            for *piece_fields, length, ids in sequence:
                rows.append(
                    (
                        *piece_fields,
                        length,
                        base_id + sequence_index,
                        offset,
                        window,
                        base_id + step_index,
                        ids.tobytes(),
                    )
                )
                offset += length
        *numeric_columns, ids = zip(*rows)
        columns = [
            *(pa.array(column, pa.int64()) for column in numeric_columns),
            pa.array(ids, pa.binary()),
        ]
        yield pa.record_batch(columns, [*_NUMERIC_COLUMNS, "ids"])
