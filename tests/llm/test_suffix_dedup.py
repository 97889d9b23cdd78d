from __future__ import annotations

import hashlib
import os
import re
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carestrata.llm import jobs
from carestrata.llm.__main__ import main
from carestrata.llm.suffix_array import lcp_array, suffix_array
from carestrata.llm.suffix_dedup import remove_repeated_bytes
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    Row,
    documents,
    replace_random_words,
    generate_prose,
)


def deduplicate_brute_force(rows: list[Row], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return sort_rows(results[row] for row in rows)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=60).map(
        b"".join
    ),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_brute_force(data, limit):
    text = np.frombuffer(data, np.uint8)
    suffix_order = suffix_array(text)
    assert suffix_order.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    adjacent_suffixes = pairwise([b"", *(data[start:] for start in suffix_order)])
    expected = [
        min(len(os.path.commonprefix(pair)), limit) for pair in adjacent_suffixes
    ]
    assert lcp_array(text, suffix_order, limit).tolist() == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 400, "crowd": 6}],
    ids=["default", "tiny shards and crowds"],
)
def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(spark, sizes):
    rng = Random(1)
    original = generate_prose(rng, 200, "fr")
    passage = generate_prose(rng, 60)
    accented_text = "".join(rng.choices("éèêx", k=90))
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        passage[:99],
        passage[:100],
        passage[1:101],
        accented_text + "é",
        accented_text + "è",
    ]
    texts += [replace_random_words(rng, original, 3) for _ in range(12)] + [
        generate_prose(rng, 30_000) + passage
    ]
    texts += [
        f"{generate_prose(rng, 12)} {passage} {generate_prose(rng, 12)}"
        for _ in range(40)
    ]
    texts += [passage[:60], passage[60:130]]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, original),
        (900, duplicate_text := generate_prose(rng, 50)),
        (900, duplicate_text),
    ]
    assert collect_sorted_rows(
        remove_repeated_bytes(documents(spark, rows), **sizes)
    ) == deduplicate_brute_force(rows, 100)


def test_matches_brute_force_with_short_window_and_binary_alphabet(spark):
    rng = Random(2)
    rows = [
        (doc_id, "".join(rng.choices("a\0", k=rng.randrange(150))))
        for doc_id in range(60)
    ]
    deduplicated_df = remove_repeated_bytes(
        documents(spark, rows), window=14, shard_bytes=200, crowd=20
    )
    assert collect_sorted_rows(deduplicated_df) == deduplicate_brute_force(rows, 14)


def test_shared_text_is_kept_once_for_duplicate_doc_id(spark):
    shared_text = generate_prose(Random(3), 40)
    deduplicated_df = remove_repeated_bytes(
        documents(spark, [(1, shared_text + "x"), (1, shared_text + "y")])
    )
    assert sorted(len(row.kept) for row in deduplicated_df.collect()) == [
        1,
        len(shared_text) + 1,
    ]


def test_large_repetitive_text_keeps_only_first_occurrence(spark):
    deduplicated_df = remove_repeated_bytes(
        documents(spark, [(1, "a" * 10**7), (2, "né " * 10**6 + "!"), (3, "é n" * 500)])
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "kept")) == [
        (1, b"a"),
        (2, "né !".encode()),
        (3, b""),
    ]


def test_cli_job_matches_brute_force(spark, sample_feed, tmp_path):
    main(["repeated_bytes", "--data", sample_feed, "--output", f"{tmp_path}/out"])
    rows = collect_sorted_rows(
        jobs.documents(spark, sample_feed).select("doc_id", "text")
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in deduplicate_brute_force(rows, 100)
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
