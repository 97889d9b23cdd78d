from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carestrata.llm import windows
from carestrata.llm.windows import Runs, run_rows


def one_run_each(texts: pa.Array) -> Runs:
    """Return one run per text, using the text's integer value as its anchor."""
    anchors = np.array([int(text) for text in texts.to_pylist()])
    return Runs(
        np.arange(len(texts)),
        np.zeros_like(anchors),
        np.ones_like(anchors),
        np.zeros_like(anchors),
        anchors,
    )


def collect_task_output(anchors: list[int], first_doc_id: int = 0) -> list[dict]:
    doc_ids = np.arange(len(anchors)) + first_doc_id
    table = pa.table(
        {
            "doc": doc_ids,
            "version": doc_ids,
            "text": [str(anchor).encode() for anchor in anchors],
        }
    )
    return pa.Table.from_batches(
        run_rows(one_run_each, iter(table.to_batches(10)))
    ).to_pylist()


def test_anchor_repeated_in_every_batch_is_emitted_only_twice():
    rows = collect_task_output([7 if i % 10 == 0 else 100 + i for i in range(2000)])
    assert sum(row["anchor"] == 7 for row in rows) == 2


@pytest.mark.parametrize(
    "slots", [1 << 20, 8], ids=["all remembered", "most forgotten"]
)
def test_runs_collide_iff_anchor_is_duplicated(monkeypatch, slots):
    monkeypatch.setattr(windows, "_REMEMBERED_ANCHORS", slots)
    anchors = (np.random.default_rng(1).zipf(1.2, 3000) % 10_000 - 5).tolist()
    rows = [
        row
        for start in range(0, 3000, 1000)
        for row in collect_task_output(anchors[start : start + 1000], start)
    ]
    output_counts = Counter(row["anchor"] for row in rows)
    input_counts = Counter(anchors)
    assert [row["collides"] or output_counts[row["anchor"]] > 1 for row in rows] == [
        input_counts[a] > 1 for a in anchors
    ]
