"""Infer a single merged schema for all records and report how each field is stored.

Spark merges the schemas it sees: objects get the union of their fields, and numbers the widest type. When
types are incompatible, such as an address that is an array in one record and an object in another, the
merged type is VARIANT, which preserves the full value instead of turning it into null.

A field that cannot become a column is rescued individually into the `rescued_members` map of the records that
contain it. No value is lost, no other field is affected, and the report lists the outcome for every field.
A field too wide or deep in one resource type is rescued for that type only; the others keep their typed column.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from carestrata.functions.documents import object_fields, value
from carestrata.functions.sql import is_in, literal
from carestrata.operators.relational import (
    aggregate,
    extend,
    project,
    create_local_df,
    union_all,
)
from carestrata.session import scratch_table
from carestrata.silver.entries import explode_entries

# Placeholders in the report's `field` column for entire files and entries that match no record schema.
UNREADABLE_FILE = "(file without an entry list)"
ODD_ENTRY = "(entry without a record)"

# Practical limits for a Parquet schema: top-level fields, distinct nested names per field, and nesting depth.
MAX_FIELDS, MAX_NAMES, MAX_DEPTH = 2000, 1000, 32

# Null-safe join key for the resource type.
_TYPE_KEY = "to_json(array(resource_type))"
_QUOTED = r"`(?:[^`]|``)*+`"
_MEMBER_NAME = literal(rf"({_QUOTED}|\w++): ")
_DEPTH = (
    f"aggregate(regexp_extract_all(regexp_replace(shape, {literal(_QUOTED)}, ''), '[<>]', 0), array(0, 0),"
    " (at, sign) -> if(sign = '<', array(at[0] + 1, greatest(at[0] + 1, at[1])), array(at[0] - 1, at[1])))[1]"
)


@dataclass(frozen=True)
class MergedSchema:
    """The storage schema for the records, and a `report` with one row per resource type and field.

    The report gives the field's nested `data_type` in that resource type, its `merged_type` across all types, its
    `stored_type`, and whether all or part of it is `rescued` as VARIANT, with the `reason`. For affected resource
    types, `exempt` lists the `exempt_fields` that were excluded from schema inference and are rescued in full.
    """

    stored: StructType
    report: DataFrame
    exempt: DataFrame

    def apply(self, df: DataFrame) -> DataFrame:
        """Cast `resource` in `records_and_rescued` output to the stored schema; other fields go in `rescued_members`."""
        is_rescued = f"NOT {is_in('name', self.stored.names)} OR array_contains(exempt_fields, name) IS TRUE"
        rescued_expr = f"map_filter({object_fields()}, (name, member) -> {is_rescued})"
        with_exemptions = extend(df, type_key=_TYPE_KEY).join(
            self.exempt, "type_key", "left"
        )
        typed_resource = (
            df["resource"].try_cast(self.stored)
            if self.stored.names
            else df["resource"]
        )
        result = with_exemptions.withColumns(
            {"rescued_members": expr(rescued_expr), "resource": typed_resource}
        )
        return result.drop(*self.exempt.columns)


def records_and_rescued(bundles: DataFrame) -> DataFrame:
    """Return one row per entry, plus one for each file that has no entry list.

    Rows without a valid record have `misfit` set and their raw text, if any, in `rescued`.
    """
    with_raw_text = extend(
        bundles, unlisted_text="if(record_count IS NULL, content, NULL)"
    )
    entries = explode_entries(
        with_raw_text.filter("NOT record_count <=> 0"), "unlisted_text", keep_empty=True
    )
    is_record = f"{value('', 'struct<>')} IS NOT NULL"
    return project(
        entries,
        "file_name",
        "entry_index",
        "resource_type",
        resource=f"if({is_record}, resource, NULL)",
        misfit=f"CASE WHEN entry_index IS NULL THEN '{UNREADABLE_FILE}' WHEN NOT {is_record} THEN '{ODD_ENTRY}' END",
        rescued=f"if({is_record}, NULL, coalesce(unlisted_text, to_json(resource)))",
    )


def merge_shapes(df: DataFrame, max_fields: int = MAX_FIELDS) -> MergedSchema:
    """Infer one schema from `records_and_rescued` output. The `max_fields` most frequent fields can become columns."""
    fields = df.selectExpr(
        "resource_type",
        "misfit",
        f"explode_outer({object_fields()}) AS (field, member)",
    )
    fields = extend(fields, type_key=_TYPE_KEY)
    unmergeable_by_type, unmergeable_overall = _find_unmergeable_fields(fields)
    flagged = fields.join(unmergeable_by_type, ["type_key", "field"], "left").join(
        unmergeable_overall, "field", "left"
    )
    # Duplicate each value to merge its schema at two levels: within its resource type, and overall.
    duplicated = project(
        project(flagged, "*", overall="explode(array(false, true))"),
        "overall",
        "field",
        "member",
        misfit="if(overall, NULL, misfit)",
        resource_type="if(overall, NULL, resource_type)",
        flaw="coalesce(own_flaw, if(overall, shared_flaw, NULL))",
    )
    schema_expr = "schema_of_variant_agg(if(flaw IS NULL, member, NULL))"
    schemas = aggregate(
        duplicated,
        "overall",
        "misfit",
        "field",
        "resource_type",
        records="count(*)",
        data_type=f"if(any(flaw IS NULL), {schema_expr}, 'VARIANT')",
        flaw="if(any(flaw IS NULL), NULL, max(flaw))",
    )
    schemas = scratch_table(schemas, "shapes")
    merged = schemas.filter("overall AND field IS NOT NULL")

    columns, outcomes = {}, []
    for row in (
        merged.filter("flaw IS NULL").orderBy(desc("records"), "field").take(max_fields)
    ):
        if not row.field or row.field.lower() in columns:
            outcomes.append(
                {
                    "field": row.field,
                    "reason": "its name is empty, or a commoner one in another case",
                }
            )
            continue
        stored_type = _to_parquet_type(_parse_variant_schema(row.data_type))
        columns[row.field.lower()] = StructField(row.field, stored_type)
        reason = (
            "some of its shapes have no common type"
            if _has_variant(stored_type)
            else None
        )
        outcomes.append(
            {
                "field": row.field,
                "stored_type": stored_type.simpleString(),
                "reason": reason,
            }
        )

    outcomes_df = create_local_df(
        df.sparkSession, outcomes, "field string, stored_type string, reason string"
    )
    per_field = project(
        merged, "field", merged_type="data_type", shared_flaw="flaw"
    ).join(outcomes_df, "field", "left")
    rare_field_reason = (
        "if(stored_type IS NULL, 'it is too rare for a column of its own', NULL)"
    )
    reason = f"coalesce(flaw, shared_flaw, reason, {rare_field_reason})"
    report_columns = (
        "resource_type",
        "field",
        "records",
        "data_type",
        "merged_type",
        "stored_type",
    )
    field_report = project(
        schemas.filter("NOT overall").join(per_field, "field"),
        *report_columns,
        reason=reason,
    )
    malformed_report = project(
        schemas.filter("misfit IS NOT NULL"),
        "records",
        field="misfit",
        reason="'it is no record'",
    )
    report = extend(
        union_all([field_report, malformed_report]), rescued="reason IS NOT NULL"
    )
    schema = StructType([columns[name] for name in sorted(columns)])
    exempt = aggregate(
        unmergeable_by_type.filter(is_in("field", schema.names)),
        "type_key",
        exempt_fields="collect_list(field)",
    )
    return MergedSchema(schema, report, exempt)


def _find_unmergeable_fields(fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find fields whose merged schema could grow without bound, without merging any schemas.

    Returns the fields that exceed a limit within one resource type (`own_flaw`), then those that exceed it across
    the remaining types (`shared_flaw`).
    """
    keys = ["type_key", "field"]
    schemas = project(fields, *keys, shape="schema_of_variant(member)").distinct()
    schema_stats = project(
        schemas,
        *keys,
        depth=_DEPTH,
        names=f"regexp_extract_all(shape, {_MEMBER_NAME}, 1)",
    )
    nested_names = project(
        scratch_table(schema_stats, "member-names"),
        *keys,
        "depth",
        name="explode_outer(names)",
    )
    reason = (
        f"CASE WHEN count(DISTINCT name) > {MAX_NAMES} THEN 'it uses names as data'"
        f" WHEN max(depth) > {MAX_DEPTH} THEN 'it is nested too deeply' END"
    )
    by_type = scratch_table(
        aggregate(nested_names, *keys, own_flaw=reason).filter("own_flaw IS NOT NULL"),
        "unmergeable-in-type",
    )
    overall = aggregate(
        nested_names.join(by_type, keys, "left_anti"), "field", shared_flaw=reason
    )
    return by_type, scratch_table(
        overall.filter("shared_flaw IS NOT NULL"), "unmergeable-fields"
    )


def _parse_variant_schema(variant_schema: str) -> DataType:
    """Parse a VARIANT schema string into a DataType. It differs from DDL only in using OBJECT for STRUCT."""
    ddl = re.sub(
        r"`[^`]*`|\b(OBJECT)<",
        lambda match: "STRUCT<" if match[1] else match[0],
        variant_schema,
    )
    return DataType.fromDDL(ddl)


def _to_parquet_type(data_type: DataType) -> DataType:
    """Replace each part of an inferred type that Parquet cannot store with VARIANT.

    This applies to null-only types, empty structs, and structs whose field names are empty or differ
    only in case.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_type(data_type.elementType))
    if not isinstance(data_type, StructType):
        return VariantType() if isinstance(data_type, NullType) else data_type
    if (
        not 0
        < len(data_type)
        == len({name.lower() for name in data_type.names if name})
    ):
        return VariantType()
    return StructType(
        [
            StructField(field.name, _to_parquet_type(field.dataType))
            for field in data_type
        ]
    )


def _has_variant(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_has_variant(field.dataType) for field in data_type)
    return (
        _has_variant(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else isinstance(data_type, VariantType)
    )
