"""Dashboard page queries. Each runs against either a published warehouse or raw entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carestrata.datasets import Datasets
from carestrata.functions.links import search_key
from carestrata.functions.numbers import stable_sum
from carestrata.functions.sql import (
    NULL_INT,
    NULL_TEXT,
    explode_rows,
    is_in,
    literal,
    named_struct,
)
from carestrata.gold.dimensions import AGE_BAND_ORDER
from carestrata.gold.facts import INPUT_TYPES
from carestrata.gold.views import datasets_for_measures
from carestrata.gold.vocabulary import AGE_BANDS, BLOOD_PRESSURES, CHART_YEARS, CLINICAL
from carestrata.operators.ranking import top_with_ties
from carestrata.operators.relational import (
    aggregate,
    extend,
    project,
    cross_join_all,
    union_all,
)
from carestrata.quality.quarantine import reference_keys
from carestrata.reports.measures import chart

# Default values of the dashboard's year and measure filters.
DEFAULT_YEAR = 2021
DEFAULT_MEASURE = "BMI"

_HEADLINES = (
    ("patients", "alive", "deceased", "average_age"),
    (
        "visits",
        "patients_with_visits",
        "average_visit_minutes",
        "visit_cost_usd",
        "average_cost_per_visit",
    ),
    ("diagnoses", "patients_affected", "clinical_diagnoses"),
    ("prescriptions", "patients_prescribed", "procedures_done", "vaccines_given"),
    ("readings",),
    ("claims", "claim_amount_usd"),
)
_HEADLINE_COLUMNS = (
    "patient_id",
    "encounter_id",
    "start_at",
    "end_at",
    "code_text",
    "claim_type",
    "total_amount",
)
_QUALITY_CARDS = (
    ("files_loaded",),
    ("records_loaded",),
    ("records_lost_in_flattening", "duplicate_ids", "quarantined_issues"),
)


def headline_measures(tables: Datasets) -> DataFrame:
    """Return all headline metrics as a single row."""
    return _cards(tables.flattened_once(INPUT_TYPES, *_HEADLINE_COLUMNS), _HEADLINES)


def data_quality(tables: Datasets) -> DataFrame:
    """Return the data quality metrics as a single row."""
    return _cards(tables, _QUALITY_CARDS)


def location_matches(tables: Datasets) -> DataFrame:
    """Count visits by location match type. Matches by id are home visits. Each visit record is counted once."""
    links_df = project(
        tables["unresolved_encounter"], asked=search_key("location_link")
    )
    locations_df = reference_keys(tables).filter("type = 'Location'")
    joined_df = aggregate(links_df, "asked", visits="count(*)").join(
        locations_df, expr("asked = key"), "left"
    )
    match_expr = (
        "CASE by_identifier WHEN true THEN 'identifier' WHEN false THEN 'id' END"
    )
    return aggregate(
        extend(joined_df, location_match=match_expr),
        "location_match",
        visits="sum(visits)",
    )


def patient_breakdown(tables: Datasets) -> DataFrame:
    """Count patients by gender, by age band and vital status, and by marital status."""
    null_fields = {"series": NULL_TEXT, "band_order": NULL_INT}
    charts_expr = explode_rows(
        named_struct(chart="'gender'", category="gender", **null_fields),
        named_struct(
            chart="'age_band'",
            category="age_band",
            series="vital_status",
            band_order=AGE_BAND_ORDER,
        ),
        named_struct(
            chart="'marital_status'", category="marital_status", **null_fields
        ),
    )
    exploded_df = project(tables["patients"], charts_expr)
    return aggregate(exploded_df, *exploded_df.columns, patients="count(*)")


def visits_by_year_class(tables: Datasets) -> DataFrame:
    """Return visit count and average duration per year and class, with the yearly count across all classes."""
    group_cols = ("visit_year", "visit_class")
    return project(
        chart(
            tables,
            ["visits", "average_visit_minutes"],
            group_cols,
            only={"visit_year": CHART_YEARS},
        ),
        *group_cols,
        "visits",
        year_visits="sum(visits) OVER (PARTITION BY visit_year)",
        average_minutes="average_visit_minutes",
    )


def visit_class_costs(tables: Datasets) -> DataFrame:
    """Return visit count, total cost and average cost per class. Null costs are not treated as 0."""
    costs_df = chart(
        tables,
        ["visits", "costed_visits", "visit_cost_usd", "average_cost_per_visit"],
        ["visit_class"],
    )
    return costs_df.withColumnRenamed("average_cost_per_visit", "average_cost_usd")


def top_visit_types(
    tables: Datasets, year: int = DEFAULT_YEAR, size: int = 12
) -> DataFrame:
    """Return the most frequent visit types in the given year."""
    counts_df = chart(
        tables, ["visits"], ["visit_year", "visit_type"], only={"visit_year": [year]}
    )
    return top_with_ties(counts_df, size, "visits", "visit_year").drop("visit_year")


def top_organizations(
    tables: Datasets, year: int = DEFAULT_YEAR, size: int = 10
) -> DataFrame:
    """Return the top organizations by visit count in the given year and by visit cost across all years."""
    yearly_df = chart(
        tables, ["visits", "visit_cost_usd"], ["organization", "visit_year"]
    )
    totals_df = aggregate(
        yearly_df.filter("organization IS NOT NULL"),
        "organization",
        visits=f"double(sum(visits) FILTER (WHERE visit_year = {literal(year)}))",
        cost=f"round({stable_sum('visit_cost_usd')}, 2)",
    )
    unpivoted_df = totals_df.unpivot(
        "organization", ["visits", "cost"], "ranking", "value"
    ).filter("value IS NOT NULL")
    return top_with_ties(
        unpivoted_df.select("ranking", "organization", "value"),
        size,
        "value",
        "ranking",
    )


def top_conditions(tables: Datasets, clinical: int = 15, social: int = 10) -> DataFrame:
    """Return the top clinical conditions and social findings by number of affected patients."""
    counts_df = chart(
        tables, ["patients_affected"], ["condition_kind", "condition"]
    ).filter("patients_affected > 0")
    ranked_df = top_with_ties(
        counts_df, max(clinical, social), "patients_affected", "condition_kind"
    )
    return ranked_df.filter(
        f"rank <= if(condition_kind = '{CLINICAL}', {literal(clinical)}, {literal(social)})"
    )


def diagnosis_trend(tables: Datasets) -> DataFrame:
    """Count diagnoses by onset year and kind, and clinical diagnoses by status."""
    counts_df = chart(
        tables, ["diagnoses"], ["condition_kind", "onset_year", "clinical_status"]
    )
    in_range = is_in("onset_year", CHART_YEARS)
    is_clinical = f"condition_kind = '{CLINICAL}'"
    charts_expr = explode_rows(
        named_struct(
            chart="'onset'",
            onset_year="onset_year",
            clinical_status=NULL_TEXT,
            shown=in_range,
        ),
        named_struct(
            chart="'status'",
            onset_year=NULL_INT,
            clinical_status="clinical_status",
            shown=is_clinical,
        ),
    )
    charts_df = project(counts_df, "condition_kind", "diagnoses", charts_expr).filter(
        "shown"
    )
    return aggregate(
        charts_df,
        "chart",
        "condition_kind",
        "onset_year",
        "clinical_status",
        diagnoses="sum(diagnoses)",
    )


def condition_age_pivot(tables: Datasets, size: int = 10) -> DataFrame:
    """Return the most common clinical conditions, with patient counts pivoted by age band."""
    group_cols = ["condition_kind", "condition", "age_band"]
    counts_df = chart(
        tables, ["patients_affected"], group_cols, only={"condition_kind": [CLINICAL]}
    )
    band_cols = {
        f"age_{band.replace('-', '_').replace('+', '_plus')}": literal(band)
        for band in AGE_BANDS
    }
    pivot_exprs = {
        name: f"sum(if(age_band <=> {band}, patients_affected, 0))"
        for name, band in (band_cols | {"no_patient": "NULL"}).items()
    }
    df = aggregate(
        counts_df,
        "condition_kind",
        "condition",
        patients="sum(patients_affected)",
        **pivot_exprs,
    )
    return top_with_ties(
        df.filter("patients > 0"), size, "patients", "condition_kind"
    ).drop("condition_kind", "rank")


def top_treatments(tables: Datasets, size: int = 10) -> DataFrame:
    """Return the most frequently used medications, procedures and vaccines."""
    return top_with_ties(
        chart(tables, ["uses"], ["kind", "name"]), size, "uses", "kind"
    )


def treatments_by_year(tables: Datasets) -> DataFrame:
    """Count prescriptions, procedures and vaccines for each of `CHART_YEARS`, filling missing years with 0."""
    measures = [
        "prescriptions",
        "patients_prescribed",
        "procedures_done",
        "vaccines_given",
    ]
    df = chart(tables, measures, ["year"], only={"year": CHART_YEARS})
    years_df = project(
        df.sparkSession.range(CHART_YEARS.start, CHART_YEARS.stop, 1, 1), year="int(id)"
    )
    return aggregate(
        union_all([df, years_df]),
        "year",
        **{name: f"coalesce(sum({name}), 0)" for name in measures},
    )


def vital_trend(tables: Datasets, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Return the yearly reading count and average value of the given measure."""
    keys = ["measure", "measured_year"]
    filters = {"measure": [measure], "measured_year": CHART_YEARS}
    return chart(
        datasets_for_measures(tables, measure),
        ["readings", "average_value"],
        keys,
        filters,
    ).drop("measure")


def vitals_by_age(tables: Datasets, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Average the given measure by age band and gender, and the blood pressures by age band only."""
    group_cols = ["measure", "age_band", "gender"]
    measures = [measure, *BLOOD_PRESSURES]
    df = chart(
        datasets_for_measures(tables, *measures),
        ["readings", "total_value"],
        group_cols,
        {"measure": measures},
    )
    return aggregate(
        extend(df, gender=f"if(measure = {literal(measure)}, gender, NULL)"),
        "measure",
        "age_band",
        "gender",
        readings="sum(readings)",
        average_value=f"{stable_sum('total_value')} / sum(readings)",
    )


def vital_measures(tables: Datasets) -> DataFrame:
    """Return the reading count and overall average for each named measure and unit."""
    return chart(
        tables, ["readings", "average_value"], ["measure_group", "measure", "unit"]
    )


def claims_by_year_type(tables: Datasets) -> DataFrame:
    """Aggregate claims by type for each of `CHART_YEARS`. The null-year row totals all claims of that type."""
    yearly_df = chart(
        tables, ["claims", "claim_amount_usd"], ["claim_type", "billed_year"]
    )
    years_expr = f"explode(if({is_in('billed_year', CHART_YEARS)}, array(billed_year, NULL), array(NULL)))"
    df = project(
        yearly_df, "claim_type", "claims", "claim_amount_usd", billed_year=years_expr
    )
    return aggregate(
        df,
        "claim_type",
        "billed_year",
        claims="sum(claims)",
        amount_usd=stable_sum("claim_amount_usd"),
    )


def claims_by_age_band(tables: Datasets) -> DataFrame:
    """Aggregate claims by patient age band."""
    return project(
        chart(tables, ["claims", "patients_billed", "claim_amount_usd"], ["age_band"]),
        "age_band",
        band_order=AGE_BAND_ORDER,
        claims="claims",
        patients="patients_billed",
        amount_usd="claim_amount_usd",
    )


# Maps every report to the sort keys used to display its rows.
_DISPLAY_ORDER = {
    headline_measures: (),
    patient_breakdown: ("chart", "band_order", "-patients"),
    visits_by_year_class: ("visit_year", "-visits"),
    visit_class_costs: ("-average_cost_usd",),
    top_visit_types: ("rank",),
    top_organizations: ("ranking", "rank"),
    top_conditions: ("condition_kind", "rank"),
    diagnosis_trend: ("chart", "condition_kind", "onset_year", "-diagnoses"),
    condition_age_pivot: ("-patients",),
    top_treatments: ("kind", "rank"),
    treatments_by_year: ("year",),
    vital_trend: ("measured_year",),
    vitals_by_age: ("measure", AGE_BAND_ORDER, "gender"),
    vital_measures: ("measure_group", "measure", "-readings"),
    claims_by_year_type: ("claim_type", "billed_year"),
    claims_by_age_band: ("band_order",),
    data_quality: (),
    location_matches: ("-visits",),
}
REPORTS = {report.__name__: report for report in _DISPLAY_ORDER}


def get_sorted_report(name: str, tables: Datasets, **parameters: object) -> DataFrame:
    """Return the named report, sorted in display order."""
    df = REPORTS[name](tables, **parameters)
    return df.orderBy(
        *(expr(key).asc_nulls_last() for key in _DISPLAY_ORDER[REPORTS[name]]),
        *df.columns,
    )


def _cards(tables: Datasets, measure_groups: Sequence[Sequence[str]]) -> DataFrame:
    return cross_join_all(chart(tables, measures) for measures in measure_groups)
