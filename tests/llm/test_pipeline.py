"""End-to-end tests for the corpus pipeline. The email address and corrupted text are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from carestrata.llm.jobs import get_default_tokenizer_path
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = Random(1)
    clean_texts = [generate_prose(rng, 100) for _ in range(68)]
    pii_texts = [
        f"{generate_prose(rng, 49)} a.b@mail.example {generate_prose(rng, 50)}"
        for _ in range(2)
    ]
    rejected_texts = [
        *EDGE_CASE_TEXTS,
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 1),
        "### ".join(generate_prose(rng, 100).split()),
    ]
    texts = [*clean_texts, *pii_texts, *rejected_texts]
    rows = [*enumerate(texts), (0, clean_texts[0]), (None, clean_texts[2])]
    docs = documents(
        spark, rows, source=["a" if 45 <= i < 70 else None for i in range(len(rows))]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    tokens_by_copy = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_copy.setdefault((piece.doc_id, piece.document), []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    for (doc_id, _), ids in tokens_by_copy.items():
        assert tokenizer.decode(ids[:-1]) == texts[doc_id].replace(
            "a.b@mail.example", "[EMAIL]"
        )
    packed_doc_ids = sorted(doc_id for doc_id, _ in tokens_by_copy)
    assert (
        packed_doc_ids[20:] == sorted([*range(45, 70)] * 2)
        and len(set(packed_doc_ids[:20])) == 20
    )


def test_masking_updates_character_count(spark):
    docs = spark.createDataFrame(
        [(1, "é a.b@mail.example", 18)], "doc_id long, text string, n_chars long"
    )
    masked_df = corpus_pipeline.mask_personal_data(spark, docs, "")
    assert masked_df.dtypes == docs.dtypes and collect_sorted_rows(masked_df) == [
        (1, "é [EMAIL]", 9)
    ]


def test_empty_input(spark, tmp_path):
    documents(spark, [], source=[]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
