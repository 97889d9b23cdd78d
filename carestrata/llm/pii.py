"""Detect and redact personally identifiable information (PII).

Structured PII is detected with regular expressions (`pii_patterns`). Names, credentials and account numbers have no
distinctive format, so they are tagged by a skip-chain conditional random field (`skip_chain`). Neither needs a shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from carestrata.llm.batches import apply_text_udf
from carestrata.llm.corpus import VALID_TEXT, uniform
from carestrata.llm.pii_examples import generate_synthetic_examples
from carestrata.llm.pii_patterns import Span, pattern_spans
from carestrata.llm.skip_chain import FactorGraph, Tagger, fit
from carestrata.operators.relational import project

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
# Split long lines into chunks to bound the sample size.
_SAMPLE_LINE_PATTERN = r"r'[^\n]{1,1000}'"


def fit_tagger(
    docs: DataFrame, sample_lines: int = 4500, examples: int = 1500
) -> Tagger:
    """Train a tagger for names, secrets and ID numbers on an unlabelled corpus; see `pii_examples`.

    Training uses at most `sample_lines` lines of up to 1,000 characters each. If labelled texts are available,
    call `skip_chain.fit` on them instead; it learns whichever span kinds they contain.
    """
    sampled_docs = docs.filter(
        f"{uniform('doc_id', 'octet_length(text)')} * {docs.count()} < {sample_lines}"
    )
    lines = project(
        sampled_docs,
        line=f"explode(regexp_extract_all({VALID_TEXT}, {_SAMPLE_LINE_PATTERN}, 0))",
    ).distinct()
    sample = lines.orderBy(xxhash64("line"), "line").limit(sample_lines)
    return fit(
        *generate_synthetic_examples([row.line for row in sample.collect()], examples)
    )


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace a `spans` column with the PII spans (kind, start, end) of each text. Null texts have no spans.

    Offsets are in code points, end exclusive. Pattern matches come first, ordered by kind and then start, and may
    overlap across kinds. The tagger's spans that overlap no pattern match follow, also ordered by kind and start.
    """
    return docs.withColumn(
        "spans", apply_text_udf(partial(_detect_pii_batch, tagger), _SPANS_SCHEMA)
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with its kind, e.g. ``[EMAIL]``. Nulls and texts without PII are unchanged."""
    return docs.withColumn(
        "text",
        coalesce(apply_text_udf(partial(_redact_batch, tagger), "string"), "text"),
    )


def find_pii_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    graph = FactorGraph(texts, tagger.features)
    spans_per_text = []
    for text, has_digit, tagged_spans in zip(
        texts, graph.has_digit, tagger.spans(graph, len(texts))
    ):
        regex_spans = pattern_spans(text) if has_digit or "@" in text else []
        spans_per_text.append(
            regex_spans + sorted(_drop_overlapping_spans(regex_spans, tagged_spans))
        )
    return spans_per_text


def _drop_overlapping_spans(
    regex_spans: list[Span], tagged_spans: list[Span]
) -> list[Span]:
    regex_spans = sorted(regex_spans, key=lambda span: span.start)
    starts = [span.start for span in regex_spans]
    running_max_ends = [0, *accumulate((span.end for span in regex_spans), max)]
    return [
        span
        for span in tagged_spans
        if running_max_ends[bisect_left(starts, span.end)] <= span.start
    ]


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span in `text` with a placeholder. Overlapping spans are merged and use the first span's kind."""
    segments, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= position:
            segments += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*segments, text[position:]])


def _detect_pii_batch(tagger: Tagger, texts: pa.Array) -> pa.Array:
    return pa.array(find_pii_spans(tagger, texts.to_pylist()), _SPANS_ARROW_TYPE)


def _redact_batch(tagger: Tagger, texts: pa.Array) -> pa.Array:
    """Redact a batch of texts, returning null for unchanged ones to avoid serializing them back to the JVM."""
    strings = texts.to_pylist()
    redacted = [
        mask_spans(text, spans) if spans else None
        for text, spans in zip(strings, find_pii_spans(tagger, strings))
    ]
    return pa.array(redacted, pa.string())
