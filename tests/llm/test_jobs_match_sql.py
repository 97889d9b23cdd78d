"""Compare job outputs with reference SQL on the sample corpus, where they can be expressed in SQL."""

from __future__ import annotations

import zlib

import duckdb
import pyarrow as pa
import pytest

from carestrata.llm import jobs
from carestrata.reference_sql import ReferenceSql
from tests.comparison import assert_tables_equal, collect_sorted_rows


def expected(data_dir: str, query_name: str) -> pa.Table:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    ids = [
        doc_id
        for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
    ]
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids]
    connection.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
    return connection.sql(ReferenceSql().statement(query_name)).to_arrow_table()


def test_basic_text_counts(spark, sample_feed):
    counts_df = jobs.document_quality(spark, sample_feed).drop("kept", "quality")
    assert_tables_equal(counts_df, expected(sample_feed, "basic_text_counts"))


def test_near_duplicate_documents(spark, sample_feed):
    assert_tables_equal(
        jobs.near_duplicate_documents(spark, sample_feed),
        expected(sample_feed, "near_duplicate_documents"),
    )


def test_unigram_scores_match_sql_and_model_beats_baseline_on_held_out_documents(
    spark, sample_feed
):
    scores_df = jobs.language_model_scores(spark, sample_feed)
    expected_scores = expected(sample_feed, "unigram_scores")
    assert collect_sorted_rows(scores_df.select(*expected_scores.column_names)) == [
        pytest.approx(row, rel=1e-9) for row in collect_sorted_rows(expected_scores)
    ]
    score, base_score = (
        scores_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert score > base_score
