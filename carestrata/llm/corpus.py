"""Spark helpers shared by the operators: document keys and materialization of intermediate results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from carestrata.operators.relational import project
from carestrata.session import scratch_folder, settings, write_parquet

# The key is never null and sorts in document order.
KEY_EXPRESSIONS = {
    "doc": f"coalesce(bigint(doc_id), {2**63 - 1})",
    "version": "xxhash64(bigint(doc_id), string(text))",
}
KEY = list(KEY_EXPRESSIONS)
KEY_SCHEMA = "doc long, version long"

TEXT_BYTES = "binary(coalesce(text, ''))"
VALID_TEXT = "make_valid_utf8(coalesce(text, ''))"
WORDS = r"regexp_extract_all(coalesce(text, ''), r'[^\x20\x09-\x0D]+', 0)"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def with_document_key(docs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select `passthrough_columns`, the document key, and `text` as UTF-8 bytes."""
    return project(docs, *passthrough_columns, **KEY_EXPRESSIONS, text=TEXT_BYTES)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pack_columns(columns: Iterable[str]) -> str:
    """Return SQL that packs `columns` into a struct to avoid name collisions with an operator's own columns."""
    return f"struct({', '.join(map(quoted, columns))})"


def uniform(*seed_exprs: str) -> str:
    """Return SQL for a deterministic pseudorandom number strictly between 0 and 1, hashed from `seed_exprs`."""
    return f"((shiftrightunsigned(xxhash64({', '.join(seed_exprs)}), 12) + 0.5d) / {2**52})"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet in the shared scratch directory, so they survive executor loss.

    The upstream shuffle files are no longer needed after the write, so Spark is told to clean them up immediately.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        write_parquet(rows, path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
