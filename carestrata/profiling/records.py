"""Record-level profiling: resource types, fields, codes, values, dates and patient demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.functions.documents import (
    is_non_empty,
    object_fields,
    is_present,
    quoted_text,
    shape,
    text,
    value,
)
from carestrata.functions.sql import NULL_TEXT, explode_rows, literal, named_struct
from carestrata.operators.ranking import add_row_number
from carestrata.operators.records import records
from carestrata.operators.relational import aggregate, extend, project, union_all
from carestrata.session import checkpoint

# Candidate fields for a record's primary date, in priority order. A period's start is the fallback.
DATE_FIELDS = (
    "effectiveDateTime",
    "recordedDate",
    "authoredOn",
    "onsetDateTime",
    "performedDateTime",
    "occurrenceDateTime",
    "issued",
    "date",
    "created",
)
PERIOD_FIELDS = ("period", "billablePeriod", "performedPeriod", "effectivePeriod")

# CodeableConcept fields that hold a record's primary code.
CODED_FIELDS = ("code", "vaccineCode", "medicationCodeableConcept")


def record_types(entries: DataFrame) -> DataFrame:
    """Return the record count, file count and min/median/max records per file for each resource type."""
    return aggregate(
        aggregate(entries, "resource_type", "file_name", n="count(*)"),
        "resource_type",
        total="sum(n)",
        files_with="count(*)",
        per_file_min="min(n)",
        per_file_median="median(n)",
        per_file_max="max(n)",
    )


def field_fill(entries: DataFrame) -> DataFrame:
    """Compute the fill rate of each top-level field by resource type.

    Record totals come from the same pass: each record is counted on its first field, or on a null field if it has none.
    """
    fields = records(entries).selectExpr(
        "resource_type",
        f"posexplode_outer({object_fields()}) AS (place, field, member)",
    )
    count_exprs = {
        "filled": f"count_if({is_non_empty('member')})",
        "firsts": "count_if(coalesce(place, 0) = 0)",
    }
    counts = checkpoint(aggregate(fields, "resource_type", "field", **count_exprs))
    totals = aggregate(
        project(counts, "firsts", of_type="resource_type"),
        "of_type",
        records="sum(firsts)",
    )
    joined = counts.filter("filled > 0").join(
        totals, counts.resource_type.eqNullSafe(totals.of_type)
    )
    fill_pct_expr = "double(bround(CAST(filled AS DECIMAL(18)) * 100 / CAST(records AS DECIMAL(16)), 1))"
    return project(
        joined, "resource_type", "field", "filled", "records", fill_pct=fill_pct_expr
    )


def field_shapes(entries: DataFrame) -> DataFrame:
    """Count the JSON shapes of each top-level field and flag type conflicts, such as array versus object."""
    fields = records(entries).selectExpr(
        "resource_type", f"explode({object_fields()}) AS (field, member)"
    )
    shapes = aggregate(
        extend(fields, shape=shape("member")),
        "field",
        "resource_type",
        "shape",
        records="count(*)",
    )

    def has_conflict(partition_by: str) -> str:
        min_shape, max_shape = (
            f"{agg}(nullif(shape, 'null')) OVER (PARTITION BY {partition_by})"
            for agg in ("min", "max")
        )
        return f"NOT {min_shape} <=> {max_shape}"

    with_overall_flag = extend(shapes, conflict_overall=has_conflict("field"))
    flagged = extend(
        with_overall_flag, conflict_in_type=has_conflict("field, resource_type")
    )
    return flagged.select(*shapes.columns, "conflict_in_type", "conflict_overall")


def count_code_usage(entries: DataFrame) -> DataFrame:
    """Count each (system, code, display) by resource type, across all codings in `CODED_FIELDS`."""
    coding_schema = "array<struct<system:string,code:string,display:string>>"
    coding_arrays = ", ".join(
        f"coalesce({value(f'{field}.coding', coding_schema)}, array())"
        for field in CODED_FIELDS
    )
    codings = records(entries).selectExpr(
        "resource_type", f"inline(concat({coding_arrays}))"
    )
    return aggregate(
        codings, "resource_type", "system", "code", "display", uses="count(*)"
    )


def code_systems(code_usage: DataFrame) -> DataFrame:
    """Roll up `count_code_usage` to total uses and distinct codes per resource type and code system."""
    return aggregate(
        code_usage,
        "resource_type",
        "system",
        uses="sum(uses)",
        codes="count(DISTINCT code)",
    )


def top_codes(
    code_usage: DataFrame, system_usage: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` most frequent codes per resource type, with the total usage of their code systems."""
    order_by = "uses DESC, system NULLS LAST, code NULLS LAST, display NULLS LAST"
    join_key = "struct(resource_type, system)"
    ranked_codes = project(
        add_row_number(code_usage, order_by, "resource_type", top_n), "*", key=join_key
    )
    joined = ranked_codes.join(
        project(system_usage, key=join_key, system_uses="uses"), "key"
    )
    return joined.select(
        "resource_type", "position", "system", "code", "display", "uses", "system_uses"
    )


def observation_values(entries: DataFrame, top_units: int = 15) -> DataFrame:
    """Count observations for every value type, including unrecognized ones, and for the most frequent units."""
    is_value_field = "startswith(name, 'value') AND NOT is_variant_null(member)"
    first_value_field = f"array_min(map_keys(map_filter({object_fields()}, (name, member) -> {is_value_field})))"
    counts = _count_by_metric(
        records(entries, "Observation"),
        value_type=(
            f"coalesce({first_value_field}, if({is_present('component')}, 'component', 'none'))",
            "true",
        ),
        unit=(text("valueQuantity.unit"), is_present("valueQuantity")),
    )
    sections = (
        add_row_number(
            counts.filter(f"metric = '{metric}'"),
            "n DESC, item NULLS LAST",
            "metric",
            limit,
        )
        for metric, limit in (("value_type", None), ("unit", top_units))
    )
    return union_all(sections).selectExpr(
        "metric AS section", "position", "item", "n AS observations"
    )


def date_ranges(entries: DataFrame) -> DataFrame:
    """Return the min and max primary date per resource type, unparsed so that malformed values stay visible."""
    period_starts = (
        f"nullif({text(f'{period}.start')}, '')" for period in PERIOD_FIELDS
    )
    primary_date = f"nullif(left(coalesce({', '.join([*map(quoted_text, DATE_FIELDS), *period_starts])}), 10), '')"
    dates = project(records(entries), "resource_type", day=primary_date)
    ranges = aggregate(
        dates,
        "resource_type",
        first_date="min(day)",
        last_date="max(day)",
        with_date="count(day)",
    )
    return ranges.filter("with_date > 0")


def patient_demographics(entries: DataFrame, top_cities: int = 5) -> DataFrame:
    """Return gender, state, city and deceased counts and the birth date range as (metric, item, n) rows."""
    has_address = is_present("address[0]")
    is_deceased = f"{is_present('deceasedDateTime')} OR to_json({value('deceasedBoolean')}) = 'true'"
    counts = _count_by_metric(
        records(entries, "Patient"),
        gender=(text("gender"), "true"),
        state=(text("address[0].state"), has_address),
        top_city=(text("address[0].city"), has_address),
        deceased=(NULL_TEXT, is_deceased),
        birth=(text("birthDate"), f"{text('birthDate')} <> ''"),
    )
    cities = add_row_number(
        counts.filter("metric = 'top_city'"),
        "n DESC, item NULLS LAST",
        "metric",
        top_cities,
    )
    summary = aggregate(
        counts,
        cities="count(item) FILTER (WHERE metric = 'top_city')",
        deceased="coalesce(sum(n) FILTER (WHERE metric = 'deceased'), 0)",
        birth_min="min(struct(item, n)) FILTER (WHERE metric = 'birth')",
        birth_max="max(struct(item, n)) FILTER (WHERE metric = 'birth')",
    )
    unpivot_expr = explode_rows(
        *(
            named_struct(metric=literal(name), item=NULL_TEXT, n=name)
            for name in ("cities", "deceased")
        ),
        *(
            named_struct(metric=literal(name), item=f"{name}.item", n=f"{name}.n")
            for name in ("birth_min", "birth_max")
        ),
    )
    distributions = counts.filter("metric IN ('gender', 'state')")
    return union_all(
        [
            distributions,
            cities.drop("position"),
            project(summary, unpivot_expr).filter("n IS NOT NULL"),
        ]
    )


def _count_by_metric(df: DataFrame, **metrics: tuple[str, str]) -> DataFrame:
    """Count rows as `n` per metric and item in one pass. Each metric is an (item expression, filter condition) pair."""
    structs = (
        named_struct(metric=literal(name), item=item, applies=condition)
        for name, (item, condition) in metrics.items()
    )
    return checkpoint(
        aggregate(
            project(df, explode_rows(*structs)).filter("applies"),
            "metric",
            "item",
            n="count(*)",
        )
    )
