"""Helpers for building small test corpora. All text and injected noise is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th the he in er an re on at nd st es or ing ly".split(),
    "de": "ein sch ung ver keit ge be ach ü ö ä ß pf tz lich".split(),
    "fr": "eau que oi ou é è ç ment elle eux ai tre pa vi ier".split(),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï 😀 x y\x00z",
    "a" * 5000,
    "la " * 400,
    "\n\n1\n\n",
)

# Names that collide with the operators' internal columns or need quoting in SQL.
CLASHING_COLUMNS = (
    "doc",
    "version",
    "row",
    "node",
    "size",
    "words",
    "kept",
    "KEY",
    "spans",
    "score",
    "identity",
    "copies",
    "count",
    "draw",
    "line",
    "start",
    "block",
    "a.b",
    "back`tick",
)

Row = tuple[int | None, str | None]


def generate_prose(rng: Random, num_words: int, language: str = "en") -> str:
    """Generate a single line of random sentences with `num_words` words in total."""
    sentences = []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(5, 14))
        words = (
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= sentence_length
    return " ".join(sentences)


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text` with random strings."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices(string.ascii_lowercase, k=9))
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def get_shingles(words: Sequence[str]) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def are_similar(a: set, b: set) -> bool:
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


def find_component_roots(
    items: Sequence, are_linked: Callable[[object, object], bool]
) -> list[int]:
    """Return the lowest index in each item's connected component, using brute-force pairwise comparison."""
    roots = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if roots[a] != roots[b] and are_linked(items[a], items[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return roots


def documents(
    spark: SparkSession, rows: Iterable[Row], **text_columns: Sequence[str | None]
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows, adding all `CLASHING_COLUMNS`."""
    rows = list(rows)
    columns = {"doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64())}
    for name, values in {"text": [text for _, text in rows], **text_columns}.items():
        columns[name] = pa.array(values, pa.string())
    docs = spark.createDataFrame(pa.table(columns)).repartition(3)
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
