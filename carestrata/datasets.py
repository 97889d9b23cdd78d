"""Resolve datasets by name, whether they are already materialized or must be derived."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from carestrata.functions.sql import literal
from carestrata.operators.records import REFERENCE_TYPES, prefilter_by_text, of_type
from carestrata.operators.relational import project, union_all
from carestrata.session import scratch_table
from carestrata.silver.typed import TYPED_TABLES, flatten_resource_types


@dataclass(frozen=True)
class DatasetDefinition:
    """A dataset's description and the function that builds it from upstream datasets."""

    description: str
    build: Callable[[Datasets], DataFrame]


class Datasets:
    """Dataset resolver that returns the `given` tables as is and lazily builds the rest from their definitions.

    This lets the same check or report run against both raw entries and a materialized warehouse.
    See `catalog` for the definitions and factory functions.
    """

    def __init__(
        self,
        definitions: Mapping[str, DatasetDefinition],
        given: Mapping[str, DataFrame],
        as_of: date,
    ):
        self.as_of = as_of
        self._definitions = definitions
        self._given = given
        self._known: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._known:
            self._known[name] = (
                self._given[name]
                if self.is_given(name)
                else self._definitions[name].build(self)
            )
        return self._known[name]

    def is_given(self, name: str) -> bool:
        return name in self._given

    def entries_of(self, *resource_types: str) -> DataFrame:
        """Return the unparsed entries for `resource_types`, which must not mix reference and non-reference types."""
        is_reference = resource_types[0] in REFERENCE_TYPES
        return of_type(
            self["reference_entries" if is_reference else "patient_entries"],
            *resource_types,
        )

    def stacked(self, resource_types: Sequence[str], *columns: str) -> DataFrame:
        """Return the union of several typed tables, with resource_type, resource_id, file_name and `columns`.

        Materialized tables are unioned directly. Raw entries are scanned once for all types.
        """
        typed_tables = [TYPED_TABLES[name] for name in resource_types]
        if not all(self.is_given(table.name) for table in typed_tables):
            return flatten_resource_types(
                self.entries_of(*resource_types), resource_types, columns
            )
        return union_all(
            project(
                self[table.name],
                "file_name",
                *(column for column in columns if column in table.fields),
                resource_type=literal(table.resource_type),
                resource_id=table.id_column,
            )
            for table in typed_tables
        )

    def narrowed(self, resource_type: str, *substrings: str) -> Datasets:
        """Prefilter `resource_type` entries to those that may contain one of `substrings`, such as specific codes.

        Raw entries that cannot match are dropped before parsing. The caller must still apply an exact filter.
        """
        if self.is_given(TYPED_TABLES[resource_type].name):
            return self
        entries = prefilter_by_text(
            self["patient_entries"],
            *substrings,
            unless=f"NOT resource_type <=> '{resource_type}'",
        )
        return Datasets(
            self._definitions,
            ChainMap({"patient_entries": entries}, self._given),
            self.as_of,
        )

    def flattened_once(self, resource_types: Sequence[str], *columns: str) -> Datasets:
        """Flatten `columns` into a scratch table in a single scan, for jobs that read many typed tables."""
        if all(self.is_given(TYPED_TABLES[name].name) for name in resource_types):
            return self
        staged_df = scratch_table(
            self.stacked(resource_types, *columns), "typed", ["resource_type"]
        )
        return Datasets(
            self._definitions,
            ChainMap(split_by_resource_type(staged_df, resource_types), self._given),
            self.as_of,
        )


def split_by_resource_type(
    df: DataFrame, resource_types: Sequence[str]
) -> dict[str, DataFrame]:
    """Split `df` into one typed table per resource type, keyed by table name.

    Columns missing from `df` become placeholders so that all definitions still resolve. Evaluating one raises an error.
    """
    tables, columns = {}, df.columns
    for table in (TYPED_TABLES[name] for name in resource_types):
        fields = {
            name: name if name in columns else f"raise_error('{name} was not kept')"
            for name in table.fields
        }
        resource_df = of_type(df, table.resource_type)
        tables[table.name] = project(
            resource_df,
            f"resource_id AS {table.id_column}",
            **fields,
            file_name="file_name",
        )
    return tables
