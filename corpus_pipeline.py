"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestrata.llm import jaccard_join, mixing, packing, pii, quality_rules
from carestrata.llm.corpus import stored
from carestrata.llm.jobs import (
    EOS_TOKEN_ID,
    SOURCE_WEIGHTS,
    get_default_tokenizer_path,
    documents,
)
from carestrata.operators.relational import extend


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type, and recompute `n_chars` if present."""
    masked = pii.redact(docs, pii.fit_tagger(docs))
    length_type = dict(docs.dtypes).get("n_chars")
    return (
        extend(masked, n_chars=f"CAST(length(text) AS {length_type})")
        if length_type
        else masked
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, emitting one row per document copy."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its token IDs as segments of packed training sequences."""
    return packing.pack(docs, get_default_tokenizer_path(), EOS_TOKEN_ID)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output to shared storage."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
