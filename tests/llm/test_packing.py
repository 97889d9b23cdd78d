from __future__ import annotations

import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carestrata.llm import jobs
from carestrata.llm.packing import (
    PackingConfig,
    Piece,
    attention_cost,
    balance_steps,
    pack,
    pack_pool,
)
from carestrata.llm.tokenizing import Encoder
from tests.comparison import sort_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose


def whole(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, doc_id, length, 0, length, np.arange(length))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    rng = Random(1)
    parts = [
        *"  \n\t\r\x0b\x1c\x00.,!?'sa1éß😀 \u0085    　",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4000)]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    for batch in (texts, texts[:50], [""]):
        offsets, ids = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_pieces_reconstruct_documents_and_fill_sequences(spark):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 20_000),
        *(generate_prose(rng, int(rng.lognormvariate(4, 1))) for _ in range(900)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    config = PackingConfig(step_tokens=4096, pool_tokens=40_000)
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    by_step = defaultdict(set)
    for piece in pack(
        documents(spark, rows), jobs.get_default_tokenizer_path(), 1, config
    ).collect():
        by_document[piece.doc_id, piece.document, piece.doc_tokens].append(
            (piece.start, piece.ids)
        )
        by_sequence[piece.sequence_id, piece.window].append(
            (piece.offset, piece.length)
        )
        by_step[piece.step_id].add((piece.sequence_id, piece.window))

    tokenizer = Tokenizer.from_file(jobs.get_default_tokenizer_path())
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    reconstructed = [
        (key[0], key[2], b"".join(ids for _, ids in sorted(pieces)))
        for key, pieces in by_document.items()
    ]
    assert sort_rows(reconstructed) == sort_rows(
        (doc_id, len(ids), np.array(ids, "<u4").tobytes()) for doc_id, ids in encoded
    )

    for (_, window), spans in by_sequence.items():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= window
    assert {window for _, window in by_sequence} == set(config.tiers)
    assert sum(len(ids) for _, ids in encoded) > 0.98 * sum(
        window for _, window in by_sequence
    )
    steps = [[window for _, window in sequences] for sequences in by_step.values()]
    assert all(len(set(windows)) == 1 for windows in steps)
    assert sum(sum(windows) != config.step_tokens for windows in steps) <= 3 * len(
        config.tiers
    )


def test_long_window_is_filled_from_shorter_tiers():
    pool = [whole(doc_id, length) for doc_id, length in enumerate([27, 5, 6, 3, 3])]
    packed = pack_pool(pool, PackingConfig(tiers=(4, 8, 16), max_padding=0))
    assert [
        (window, [(piece.doc_id, piece.start, piece.length) for piece in pieces])
        for window, pieces in packed
    ] == [
        (16, [(0, 0, 16)]),
        (16, [(0, 16, 11), (1, 0, 5)]),
        (8, [(2, 0, 6), (3, 0, 2)]),
        (4, [(4, 0, 3), (3, 2, 1)]),
    ]


def test_attention_cost_is_balanced_across_steps():
    rng = Random(3)
    sequences = [
        [whole(0, split_point), whole(1, 2048 - split_point)]
        for split_point in sorted(rng.choices(range(1, 1024), k=160))
    ]
    steps = balance_steps(sequences, 16)
    costs = [sum(map(attention_cost, step)) for step in steps]
    assert [len(step) for step in steps] == [16] * 10 and max(costs) < 1.01 * min(costs)


def test_job_checksums_each_piece_and_limits_padding(spark, sample_feed):
    tokenizer = Tokenizer.from_file(jobs.get_default_tokenizer_path())
    lengths = defaultdict(int)
    tokens_by_doc = {
        row.doc_id: [*tokenizer.encode(row.text).ids, 1]
        for row in jobs.documents(spark, sample_feed).collect()
    }
    for piece in jobs.packed_sequences(spark, sample_feed).collect():
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_tokens, "<u4").tobytes())
        lengths[piece.sequence_id] += piece.length
    padded_length = sum(
        length if length.bit_count() == 1 else 2048 for length in lengths.values()
    )
    assert (
        sum(lengths.values())
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * padded_length
    )


def test_empty_input(spark):
    assert pack(documents(spark, []), jobs.get_default_tokenizer_path(), 1).count() == 0
