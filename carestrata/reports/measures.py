"""Dashboard measures and chart queries that group them by fact, patient or organization columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from carestrata.datasets import Datasets
from carestrata.functions.numbers import stable_mean, stable_sum
from carestrata.functions.sql import is_in, translate
from carestrata.gold.vocabulary import ALIVE, CLINICAL, DECEASED, MEASURE_NAMES
from carestrata.operators.ranking import top_with_ties
from carestrata.operators.relational import aggregate, lookup, project

Filters = Mapping[str, Collection[str | int]]


@dataclass(frozen=True)
class Measure:
    """An aggregate over the `fact` dataset, computed in one phase (`whole`) or two.

    In two-phase aggregation, the partial aggregates (`parts`) are computed first, with `grain` as additional
    grouping columns. The `combined` expression then merges them, using {0}, {1} as placeholders for the parts.
    """

    fact: str
    whole: str
    parts: tuple[str, ...]
    combined: str
    grain: tuple[str, ...] = ()


def _count(fact: str, condition: str = "true") -> Measure:
    return Measure(
        fact,
        f"count_if({condition})",
        (f"count_if({condition})",),
        "coalesce(sum({0}), 0)",
    )


def _sum_counts(fact: str, column: str) -> Measure:
    return Measure(fact, f"sum({column})", (f"sum({column})",), "sum({0})")


def _sum(fact: str, column: str) -> Measure:
    return Measure(fact, stable_sum(column), (stable_sum(column),), stable_sum("{0}"))


def _mean(fact: str, column: str) -> Measure:
    merge_expr = "try_divide(" + stable_sum("{0}") + ", sum({1}))"
    return Measure(
        fact, stable_mean(column), (stable_sum(column), f"count({column})"), merge_expr
    )


def _count_distinct_patients(fact: str, condition: str = "true") -> Measure:
    direct_expr, merge_expr = (
        f"count(DISTINCT if({predicate}, patient_id, NULL))"
        for predicate in (condition, "{0}")
    )
    return Measure(
        fact, direct_expr, (f"bool_or({condition})",), merge_expr, grain=("patient_id",)
    )


def _require_single_vital(measure: Measure) -> Measure:
    """Wrap `measure` so that it evaluates to null unless the group contains a single vital sign."""
    vital_id = translate(
        "measure", {name: index for index, name in enumerate(MEASURE_NAMES.values())}
    )
    direct_expr, merge_expr = (
        f"if(min({vital_id}) = max({vital_id}), {sql}, NULL)"
        for sql in (measure.whole, measure.combined)
    )
    return replace(measure, whole=direct_expr, combined=merge_expr, grain=("measure",))


MEASURES = {
    "patients": _count("patients"),
    "alive": _count("patients", f"vital_status = '{ALIVE}'"),
    "deceased": _count("patients", f"vital_status = '{DECEASED}'"),
    "average_age": _mean("patients", "age_years"),
    "visits": _count("visits"),
    "patients_with_visits": _count_distinct_patients("visits"),
    "average_visit_minutes": _mean("visits", "duration_minutes"),
    "costed_visits": _count("costed_visits", "claim_cost_usd IS NOT NULL"),
    "visit_cost_usd": _sum("costed_visits", "claim_cost_usd"),
    "average_cost_per_visit": _mean("costed_visits", "claim_cost_usd"),
    "diagnoses": _count("gold_fact_condition"),
    "patients_affected": _count_distinct_patients("gold_fact_condition"),
    "clinical_diagnoses": _count(
        "gold_fact_condition", f"condition_kind = '{CLINICAL}'"
    ),
    "prescriptions": _count("treatments", "kind = 'medicine'"),
    "patients_prescribed": _count_distinct_patients("treatments", "kind = 'medicine'"),
    "procedures_done": _count("treatments", "kind = 'procedure'"),
    "vaccines_given": _count("treatments", "kind = 'vaccine'"),
    "uses": _count("treatments"),
    "readings": _count("gold_fact_vitals"),
    # Averaging or summing across different vital signs, such as weight and blood pressure, is meaningless.
    "average_value": _require_single_vital(_mean("gold_fact_vitals", "value")),
    "total_value": _require_single_vital(_sum("gold_fact_vitals", "value")),
    "claims": _count("gold_fact_claim"),
    "patients_billed": _count_distinct_patients("gold_fact_claim"),
    "claim_amount_usd": _sum("gold_fact_claim", "amount_usd"),
    "files_loaded": _sum_counts("gold_load_statistics", "files"),
    "records_loaded": _sum_counts("gold_record_counts", "records"),
    "records_lost_in_flattening": _sum_counts("reconciliation", "typed_rows_missing"),
    "duplicate_ids": _sum_counts("reconciliation", "duplicate_resource_ids"),
    "quarantined_issues": _sum_counts("reconciliation", "quarantined_issues"),
}

# Join key and attribute columns for each dimension.
DIMENSIONS = {
    "patients": (
        "patient_id",
        ("gender", "age_band", "vital_status", "marital_status", "city"),
    ),
    "organization_names": ("organization_key", ("organization",)),
}


def chart(
    tables: Datasets,
    measures: Sequence[str],
    by: Sequence[str] = (),
    only: Filters | None = None,
    without: Filters | None = None,
    top: int | None = None,
) -> DataFrame:
    """Aggregate one fact's `measures` grouped by `by`, with include (`only`) and exclude (`without`) filters.

    If `top` is set, keep the top N values of the first `by` column, ranked by the first measure and including
    ties. Fact rows with no matching patient or organization are retained with null dimension columns.
    """
    conditions = {
        column: is_in(column, values) for column, values in (only or {}).items()
    }
    for column, values in (without or {}).items():
        conditions[column] = (
            f"{conditions.get(column, 'true')} AND ({is_in(column, values)}) IS NOT TRUE"
        )
    result_df = _evaluate(
        tables, {name: MEASURES[name] for name in measures}, by, conditions
    )
    if top is None:
        return result_df
    totals_df = project(
        chart(tables, measures[:1], by[:1], only, without),
        *measures[:1],
        leader=by[0],
        board="0",
    )
    top_values_df = top_with_ties(totals_df, top, measures[0], "board").select("leader")
    return result_df.join(
        top_values_df, result_df[by[0]].eqNullSafe(top_values_df.leader), "left_semi"
    )


def get_common_fact(measures: Collection[Measure]) -> str:
    """Return the name of the single fact dataset from which all `measures` can be computed."""
    facts = {measure.fact for measure in measures}
    if "costed_visits" in facts:
        facts.discard("visits")
    if len(facts) != 1:
        raise ValueError(
            f"A chart takes the measures of exactly one fact, not of {sorted(facts)}"
        )
    return facts.pop()


def _evaluate(
    tables: Datasets,
    measures: Mapping[str, Measure],
    by: Sequence[str],
    conditions: Mapping[str, str],
) -> DataFrame:
    df = tables[get_common_fact(measures.values())]
    fact_columns = set(df.columns)
    for column in fact_columns.intersection(conditions):
        df = df.filter(conditions[column])
    dim_columns = {*by, *conditions} - fact_columns
    if not dim_columns:
        return aggregate(
            df, *by, **{name: measure.whole for name, measure in measures.items()}
        )

    # Pre-aggregate the fact to a few rows per join key so that hot keys do not skew the dimension joins.
    joins = {
        name: (key, dim_columns.intersection(attributes))
        for name, (key, attributes) in DIMENSIONS.items()
    }
    joins = {name: (key, columns) for name, (key, columns) in joins.items() if columns}
    grain = fact_columns.intersection(by).union(
        [key for key, _ in joins.values()], *(m.grain for m in measures.values())
    )
    partial_aliases = {
        sql: f"_part_{i}"
        for i, sql in enumerate(sql for m in measures.values() for sql in m.parts)
    }
    df = aggregate(
        df, *sorted(grain), **{alias: sql for sql, alias in partial_aliases.items()}
    )
    for name, (key, columns) in joins.items():
        df = lookup(df, tables[name].select(key, *sorted(columns)), **{key: key})
    for column in dim_columns.intersection(conditions):
        df = df.filter(conditions[column])
    merge_exprs = {
        name: m.combined.format(*(partial_aliases[sql] for sql in m.parts))
        for name, m in measures.items()
    }
    return aggregate(df, *by, **merge_exprs)
