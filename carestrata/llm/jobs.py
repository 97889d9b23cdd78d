"""Jobs that run each operator on a data directory's `documents` or `embeddings` table and summarize the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carestrata.functions.sql import is_in
from carestrata.llm import (
    jaccard_join,
    language_id,
    language_model,
    mixing,
    packing,
    paragraph_dedup,
    pii,
    pivot_index,
    quality_rules,
    suffix_dedup,
)
from carestrata.llm.pii_patterns import PATTERN_KINDS
from carestrata.operators.relational import project

SOURCE_WEIGHTS = (5, 2, 1)
EOS_TOKEN_ID = 1


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold_id_expr(n_folds: int) -> str:
    """Return SQL that assigns a fold from the CRC32 of the document id as a string. Null ids go to fold 0."""
    return f"crc32(coalesce(string(doc_id), '')) % {n_folds}"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality filter result, and probability of being high quality."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_rules.assess_quality(documents(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "quality"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 100 bytes or more, returning per-document removal counts and a checksum of the rest."""
    return project(
        suffix_dedup.remove_repeated_bytes(documents(spark, data_dir)),
        "doc_id",
        "n_bytes",
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on a 90% split."""
    docs = project(
        documents(spark, data_dir),
        "doc_id",
        "text",
        held_out=f"{_fold_id_expr(10)} = 0",
    )
    model = language_model.train(docs.filter("NOT held_out"))
    scores = language_model.score(docs, model, ("doc_id", "held_out"))
    train_tokens_expr = f"{model.vocabulary.total}L AS train_tokens"
    return project(
        scores,
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens_expr,
        "base_score",
        "score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches with cosine similarity of at least 0.98, and its duplicate group."""
    return pivot_index.find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs, and passages of 50 words or more, that duplicate earlier ones."""
    cleaned = paragraph_dedup.remove_repeated_paragraphs(documents(spark, data_dir))
    return project(
        cleaned,
        "doc_id",
        "n_words",
        "n_removed_words",
        "bigint(size(spans)) AS n_spans",
        "text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    plan = mixing.plan_mix(documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens, returning each chunk's position and token id checksum."""
    chunks = packing.pack(
        documents(spark, data_dir),
        tokenizer_file or get_default_tokenizer_path(),
        EOS_TOKEN_ID,
    )
    position_columns = ("sequence_id", "offset", "window", "step_id")
    return project(
        chunks,
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        *position_columns,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on a 75% split."""
    docs = project(
        documents(spark, data_dir),
        "doc_id",
        "text",
        lang="string(lang)",
        held_out=f"{_fold_id_expr(4)} = 2",
    )
    profiles = language_id.fit_profiles(docs.filter("NOT held_out"))
    return language_id.detect_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a checksum of the pattern matches, plus all detected spans."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat(span.kind, ':', span.start, ':', span.end)), ',')"

    docs = documents(spark, data_dir)
    pattern_spans_expr = f"filter(spans, span -> {is_in('span.kind', PATTERN_KINDS)})"
    return project(
        pii.detect_pii(docs, pii.fit_tagger(docs)),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
            for kind in PATTERN_KINDS
        },
        base_sha256=f"sha2({format_spans(pattern_spans_expr)}, 256)",
        spans=format_spans("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 over 5-word shingles."""
    return jaccard_join.find_near_duplicate_groups(documents(spark, data_dir))


JOBS = (
    document_quality,
    repeated_bytes,
    language_model_scores,
    embedding_duplicates,
    repeated_paragraphs,
    source_mix,
    packed_sequences,
    document_languages,
    personal_data,
    near_duplicate_documents,
)
