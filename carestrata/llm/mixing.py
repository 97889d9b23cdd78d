"""Mix sources to target weights by Pareto order sampling, using only built-in Spark functions.

If a source's target is 2.4 times its size, every document gets two guaranteed copies. The remaining 0.4 is a
fixed-size sample of the documents with the lowest ratio of random odds to inclusion odds (Rosén, "On
sampling with probability proportional to size", 1997).

Targets are in words and document lengths vary a thousandfold, so sampling is stratified by length. Within a
stratum, a document's inclusion odds are proportional to its fraction of distinct words, because repetitive
documents are the least useful to upsample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from carestrata.llm.corpus import WORDS, pack_columns, quoted, stored, uniform
from carestrata.operators.relational import aggregate, project, create_local_df

Weights = Sequence[float] | Mapping[str | None, float]

_CLASSES_PER_DOUBLING = 4
_ROWS_PER_ARRAY = 1 << 16


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of `docs` (doc_id, text, source) to include in the mix.

    `weights` is either a mapping from source to weight, where missing sources get 0, or a list that is cycled over
    the sources in code point order, nulls last. `share` of the total word count is allocated to sources by weight.
    Each target is capped at `max_copies` times its source's size, and the excess is redistributed.

    Documents are never split. A document with no words has size 0 and gets only its source's guaranteed copies.
    Duplicate rows count as separate documents. The result depends on `seed`, but not on partitioning.

    Returns for each row: doc_id, source, size, source_size, target (of its source), copies, and `taken` (in words).
    """
    allocations = _allocate_copies(docs, weights, share, max_copies, seed)
    plan = project(
        _replicate_rows(allocations, "rows"),
        "*",
        copies="certain + int(repeat < sampled)",
    )
    return project(
        plan,
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        taken="copies * size",
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by the number of copies `plan_mix` assigns it, preserving all columns."""
    allocations = _allocate_copies(docs, weights, share, max_copies, seed)
    copy_counts = project(
        allocations, "identity", copies="certain * rows + sampled"
    ).filter("copies > 0")
    distinct_docs = project(
        docs, identity=_row_hash_expr(docs), row=pack_columns(docs.columns)
    ).dropDuplicates(["identity"])
    return _replicate_rows(
        distinct_docs.join(stored(copy_counts, "copies"), "identity"), "copies"
    ).select("row.*")


def compute_source_targets(
    source_sizes: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Add a `target` column, given one (source, source_size) row per source. Sources are not collected."""
    sources = stored(_with_source_weights(source_sizes, weights), "sources")
    cap_expr = f"{max_copies} * source_size"
    words_per_weight = 0.0
    while True:
        is_capped = f"weight > 0 AND {cap_expr} <= weight * {words_per_weight!r}d"
        total_words, capped_words, uncapped_weight = aggregate(
            sources,
            words="sum(source_size)",
            in_full=f"sum(if({is_capped}, {cap_expr}, 0))",
            free_weight=f"sum(CAST(if({is_capped}, 0, weight) AS DECIMAL(38, 15)))",
        ).first()
        # Water-filling: each capped source raises the words per unit of weight. Repeat until no more hit their cap.
        next_words_per_weight = (
            (share * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return project(
                sources,
                "source",
                "source_size",
                target=f"least(double({cap_expr}), weight * {words_per_weight!r}d)",
            )
        words_per_weight = next_words_per_weight


def _with_source_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError("Give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        source_weights = [
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        source_weights = create_local_df(
            source_sizes.sparkSession, source_weights, "source: string, weight: double"
        )
        return _null_safe_join(
            source_sizes, source_weights, "source", how="left"
        ).fillna({"weight": 0.0})

    # A source's global index is its index within its range partition plus the row count of all earlier partitions.
    position_exprs = {
        "slot": "monotonically_increasing_id()",
        "part": "spark_partition_id()",
    }
    sorted_sources = stored(
        project(source_sizes.orderBy(asc_nulls_last("source")), "*", **position_exprs),
        "ordered-sources",
    )
    partition_stats = aggregate(
        sorted_sources, "part", first_slot="min(slot)", sources="count(*)"
    )
    partition_offsets = project(
        partition_stats,
        "part",
        shift="sum(sources) OVER (ORDER BY part) - sources - first_slot",
    )
    weight_expr = f"array({', '.join(f'{float(weight)!r}d' for weight in weight_values)})[(slot + shift) % {len(weight_values)}]"
    return project(
        sorted_sources.join(partition_offsets, "part"),
        "source",
        "source_size",
        weight=weight_expr,
    )


def _allocate_copies(
    docs: DataFrame, weights: Weights, share: float, max_copies: int, seed: int
) -> DataFrame:
    """Group identical rows into sampling units and allocate copies to each unit.

    `rows` is the unit's row count, `certain` the guaranteed copies per row, and `sampled` the number of its rows
    that get an extra copy.
    """
    tokenized = project(
        docs,
        "doc_id",
        source="string(source)",
        identity=_row_hash_expr(docs),
        draw=uniform(str(seed), "doc_id", "string(text)"),
        words=WORDS,
    )
    doc_stats = project(
        tokenized,
        "* EXCEPT (words)",
        size="bigint(size(words))",
        # Scaled to integer thousandths so that sums do not depend on row order.
        variety="1 + 1000L * size(array_distinct(words)) div greatest(size(words), 1)",
    )
    units = aggregate(doc_stats, *doc_stats.columns, rows="count(*)")
    units = stored(
        project(units, "*", stratum=f"floor({_CLASSES_PER_DOUBLING} * log2(size + 1))"),
        "mix-units",
    )

    agg_exprs = {
        "documents": "sum(rows)",
        "words": "sum(rows * size)",
        "all_variety": "sum(rows * variety)",
    }
    strata = stored(
        aggregate(units, "source", "stratum", **agg_exprs), "length-classes"
    )
    targets = compute_source_targets(
        aggregate(strata, "source", source_size="sum(words)"),
        weights,
        share,
        max_copies,
    )
    return _pareto_sample(
        _null_safe_join(
            units,
            stored(_with_sample_sizes(strata, targets), "sample-sizes"),
            "source",
            "stratum",
        )
    )


def _with_sample_sizes(strata: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `certain` and `sample_size` to each stratum, carrying rounding error over to the next shorter stratum."""
    sorted_strata_expr = "sort_array(collect_list(struct(stratum, documents, words, all_variety)), false)"
    sources = _null_safe_join(
        aggregate(strata, "source", classes=sorted_strata_expr), targets, "source"
    )
    sources = project(sources, "*", rate="round(target / greatest(source_size, 1), 12)")
    target_words_expr = "(so_far.owed + rate % 1 * next.words)"
    size_expr = f"least(greatest(bigint(round({target_words_expr} * try_divide(next.documents, next.words))), 0), next.documents)"
    sample_sizes_expr = f"""aggregate(
        classes,
        named_struct('owed', 0d, 'sizes', CAST(array() AS ARRAY<BIGINT>)),
        (so_far, next) -> named_struct(
            'owed', {target_words_expr} - {size_expr} / next.documents * next.words, 'sizes', array_append(so_far.sizes, {size_expr})),
        so_far -> so_far.sizes)"""
    exploded = project(
        project(sources, "*", sample_size=sample_sizes_expr),
        "*",
        pair="explode(arrays_zip(classes, sample_size))",
    )
    output_columns = (
        "source",
        "source_size",
        "target",
        "pair.classes.*",
        "pair.sample_size",
    )
    return project(exploded, *output_columns, certain="floor(rate)")


def _pareto_sample(units: DataFrame) -> DataFrame:
    """Add `sampled`: how many of each unit's rows are in the first `sample_size` of their stratum by Pareto rank.

    A stratum can hold a third of the corpus. To avoid skew, its ranking is split into about sqrt(documents) bins,
    so no window partition spans more than one bin's documents or one stratum's bins.
    """
    # The odds factor common to all documents in a stratum does not affect their ranking.
    ranked = project(
        units, "*", rank="(draw / (1 - draw)) / (variety / (all_variety / documents))"
    )
    ranked = project(ranked, "*", bin="floor((1 - 1 / (1 + rank)) * sqrt(documents))")
    bin_keys = ("source", "stratum", "bin")
    bin_counts = aggregate(ranked, *bin_keys, rows="sum(rows)")
    bin_offset_expr = (
        "sum(rows) OVER (PARTITION BY source, stratum ORDER BY bin) - rows"
    )
    with_offsets = _null_safe_join(
        ranked, project(bin_counts, *bin_keys, before=bin_offset_expr), *bin_keys
    )
    preceding_rows_expr = "before + sum(rows) OVER (PARTITION BY source, stratum, bin ORDER BY rank, identity) - rows"
    return project(
        with_offsets,
        "*",
        sampled=f"least(greatest(sample_size - ({preceding_rows_expr}), 0), rows)",
    )


def _row_hash_expr(docs: DataFrame) -> str:
    """Return a SQL expression that hashes all columns of a row."""
    return f"xxhash64({', '.join(f'{name} IS NULL, string({name})' for name in map(quoted, docs.columns))})"


def _null_safe_join(
    left: DataFrame, right: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join on `join_keys` using null-safe equality."""
    aliases = {key: f"other_{key}" for key in join_keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(join_condition), how).drop(
        *aliases.values()
    )


def _replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row `count_column` times (must be at least 1), adding a zero-based `repeat` index.

    Explodes in two stages to bound array size.
    """
    blocks = project(
        df, "*", block=f"explode(sequence(0L, {count_column} - 1, {_ROWS_PER_ARRAY}))"
    )
    return project(
        blocks,
        "*",
        repeat=f"explode(sequence(block, least(block + {_ROWS_PER_ARRAY}, {count_column}) - 1))",
    )
