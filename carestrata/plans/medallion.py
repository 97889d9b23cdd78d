"""Medallion pipeline: load landed files through bronze, silver, quarantine and gold, then publish atomically."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carestrata import catalog
from carestrata.datasets import Datasets
from carestrata.gold.vocabulary import DEFAULT_AS_OF
from carestrata.operators.relational import aggregate, extend, create_local_df
from carestrata.quality import gate, ledger, quarantine, rules, source_gates
from carestrata.session import run_in_parallel, scratch_folder
from carestrata.silver.entries import parse_bundles
from carestrata.silver.typed import ENCOUNTER, TYPED_TABLES
from carestrata.sources.store import PendingVersion, TableStore, Version
from carestrata.streaming.bronze import BronzeTable

Builder = Callable[[Datasets], DataFrame]

LEDGER = "quarantine_ledger"
GATES = ("reconciliation", "source_checks")

_TYPED = (
    *(table.name for table in TYPED_TABLES.values()),
    "silver_observation_component",
)
_PLAIN_GOLD = (
    "gold_fact_vitals",
    "gold_fact_claim",
    "gold_fact_condition",
    "gold_fact_medication",
    "gold_fact_procedure",
    "gold_fact_immunization",
    "gold_dim_organization",
)

# Each row in these tables depends only on its source file, so a run appends just the rows from new files.
APPEND_TABLES = frozenset(
    {"silver_entries", "checked_fields", "file_issues", *_TYPED, *_PLAIN_GOLD}
)
# Additive aggregates and their grouping keys: a run adds the sums from new files to the previous totals.
# All other tables have cross-file dependencies (reference data may be late) and are rebuilt from narrow stored columns.
ADDITIVE_TABLE_KEYS = {"gold_record_counts": ("resource_type",), "load_checks": ()}

# Tables within a stage depend only on earlier stages and are written in parallel.
STAGES = (
    ("silver_entries", "gold_load_statistics"),
    (
        "checked_fields",
        "repeated_ids",
        "load_checks",
        "gold_record_counts",
        *_TYPED,
        "file_issues",
    ),
    ("quarantine", "silver_encounter", "gold_dim_patient", *_PLAIN_GOLD),
    (*GATES, LEDGER, "gold_fact_encounter"),
)
ALL_TABLES = tuple(name for stage in STAGES for name in stage)
GATE_TABLES = tuple(
    name for name in ALL_TABLES if not name.startswith(("gold_dim_", "gold_fact_"))
)

# Intermediate and operational tables, which are not consumer-facing datasets.
_INTERNAL = (
    ENCOUNTER.name,
    "checked_fields",
    "file_issues",
    "repeated_ids",
    "load_checks",
    "source_checks",
    LEDGER,
)


@dataclass(frozen=True)
class Run:
    """The result of an update: the bronze version it read and the tables it built, published or not."""

    bronze: Version
    built: Version

    @property
    def delivery(self) -> int:
        """The latest delivery loaded or announced at the time of the run."""
        return self.built.facts["delivery"]

    @property
    def published(self) -> bool:
        return self.built.is_published

    @property
    def rule_results(self) -> list[rules.RuleResult]:
        """The counts for each data quality rule, which are stored with each table version."""
        return rules.evaluate_stored_tables(self.bronze, self.built)

    @property
    def failed_rules(self) -> list[str]:
        return rules.failures(self.rule_results)

    @property
    def gate_passed(self) -> bool:
        """Whether reconciliation passed. A row-level rule may still have blocked publication."""
        return not any(name.startswith("reconciliation.") for name in self.failed_rules)

    def summary(self) -> DataFrame:
        """Return (dataset, row_count, published) for each consumer-facing dataset."""
        rows = [
            {
                "dataset": name,
                "row_count": version.row_count(name),
                "published": version.is_published,
            }
            for version in (self.bronze, self.built)
            for name in sorted(version)
            if name not in _INTERNAL
        ]
        return create_local_df(
            self.built.store.spark,
            rows,
            "dataset string, row_count bigint, published boolean",
        )


class Warehouse:
    """The bronze table and all tables derived from it, stored under one `root`.

    Bronze ingests files unconditionally. The derived tables are published atomically, and only if every blocking
    rule passes; until then readers see the last good version. A failed run's tables are retained for
    debugging and so that the next run does not have to parse the same files again.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        label: str = catalog.DEFAULT_LABEL,
    ):
        self.spark = spark
        self.root = (root or scratch_folder(spark, "warehouse")).rstrip("/")
        self.label = label
        self.bronze = BronzeTable(spark, f"{self.root}/bronze", label)
        self.store = TableStore(spark, f"{self.root}/tables", owner="warehouse")
        self._announced = TableStore(spark, f"{self.root}/announced", owner="warehouse")

    def announce(self, source_files: DataFrame, delivery: int) -> None:
        """Record a delivery's expected file and record counts from its source files (with content), before copying.

        Once any delivery is announced, an update is published only if the loaded files and records exactly
        match those announced. Announcing a delivery again overwrites its counts.
        """
        draft = self._announced.draft()
        counts = extend(
            source_gates.type_counts(parse_bundles(source_files)),
            delivery=str(delivery),
        )
        if source_gates.EXPECTED in draft:
            counts = counts.unionByName(
                draft[source_gates.EXPECTED].filter(f"delivery <> {delivery}")
            )
        draft.replace(source_gates.EXPECTED, counts)
        draft.commit(delivery=max(delivery, draft.facts.get("delivery", delivery)))

    def update(
        self, landing: str, as_of: date = DEFAULT_AS_OF, delivery: int | None = None
    ) -> Run:
        """Ingest new files from the landing folder and update all tables."""
        self.bronze.load(landing, delivery)
        return self.build(as_of)

    def full_refresh(self, landing: str, as_of: date = DEFAULT_AS_OF) -> Run:
        """Reset bronze and rebuild all tables from the current contents of the landing folder."""
        self.bronze.start_over()
        return self.update(landing, as_of)

    def rebuild_from(self, files: DataFrame, only: Collection[str] = ALL_TABLES) -> Run:
        """Run a full refresh from a DataFrame of files instead of a folder."""
        self.bronze.replace_with(files)
        return self.build(only=only)

    def build(
        self,
        as_of: date = DEFAULT_AS_OF,
        only: Collection[str] = ALL_TABLES,
        from_start: bool = False,
    ) -> Run:
        """Bring the derived tables (or the subset in `only`) up to date with bronze.

        Set `from_start` to recompute all rows from bronze after changing a table definition or a rule.
        A build that omits any of the `GATES` is never published.
        """
        bronze = self.bronze.store.latest()
        announced = self._announced.latest()
        previous = self.store.latest()
        generation = bronze.facts.get("generation", 0)
        build_scope = {"bronze_generation": generation, "built_tables": sorted(only)}
        versions = {
            "bronze_version": bronze.number,
            "announced_version": announced.number,
        }
        inputs = {
            **build_scope,
            **versions,
            "as_of": as_of.isoformat(),
            "label": self.label,
        }
        is_incremental = (
            not from_start and build_scope.items() <= previous.facts.items()
        )
        if is_incremental and inputs.items() <= previous.facts.items():
            return Run(bronze, previous)

        delivery = max(
            version.facts.get("delivery", 0) for version in (bronze, announced)
        )
        has_ledger = (
            previous.row_count(LEDGER)
            and previous.facts["bronze_generation"] == generation
        )
        builder_overrides = {
            "quarantine": quarantine.CHECKS,
            LEDGER: [
                partial(
                    ledger.open_issues,
                    earlier=previous[LEDGER] if has_ledger else None,
                    delivery=delivery,
                )
            ],
        }
        draft = self.store.draft(empty=not is_incremental)
        processed_bronze = self._bronze_of(draft)
        for stage in STAGES:
            names = [name for name in stage if name in only]
            new_data = catalog.build_datasets(
                draft.added_since(previous),
                bronze.added_since(processed_bronze),
                as_of=as_of,
            )
            extra_inputs = (
                {"row_counts": draft.recount(gate.COUNTED_TABLES)}
                if "reconciliation" in names
                else {}
            )
            if is_incremental and "quarantine" in names:
                extra_inputs |= {
                    quarantine.EARLIER: previous["quarantine"],
                    quarantine.UNCHECKED: new_data["checked_fields"],
                }
            all_data = catalog.build_datasets(
                extra_inputs, draft, bronze, announced, as_of=as_of
            )
            stage_builders = {
                name: builder_overrides.get(name, [catalog.TABLES[name].build])
                for name in names
            }
            self._write_stage(stage_builders, draft, all_data, new_data)
        return Run(
            bronze,
            draft.commit(publish=set(GATES) <= set(only), delivery=delivery, **inputs),
        )

    def runs(self) -> list[Run]:
        """Return every run that committed a version, oldest first."""
        versions = map(self.store.version, range(1, self.store.latest().number + 1))
        return [Run(self._bronze_of(version), version) for version in versions]

    def published(self) -> Datasets:
        """Return the latest published tables, with the bronze version they were built from."""
        version = self.store.published()
        if not version.number:
            raise LookupError(f"No run has been published at {self.root}")
        return catalog.build_datasets(
            version,
            self._bronze_of(version),
            as_of=date.fromisoformat(version.facts["as_of"]),
        )

    def issues(self) -> DataFrame:
        """Return the quarantine ledger from the latest update, published or not."""
        return self.store.latest()[LEDGER]

    def create_views(self) -> None:
        """Register each published table as a temporary view for use in SQL."""
        tables = self.published()
        for name in filter(tables.is_given, catalog.TABLES):
            tables[name].createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List the folders referenced only by older versions. Deleting them is left to the operator."""
        active_bronze_versions = map(
            self._bronze_of, (self.store.latest(), self.store.published())
        )
        return (
            self.bronze.store.unused_folders(*active_bronze_versions)
            + self.store.unused_folders()
        )

    def _bronze_of(self, version: Version) -> Version:
        return self.bronze.store.version(version.facts.get("bronze_version", 0))

    def _write_stage(
        self,
        tables: Mapping[str, Sequence[Builder]],
        draft: PendingVersion,
        all_data: Datasets,
        new_data: Datasets,
    ) -> None:
        """Run all builders for `tables` in parallel and write their output to `draft`."""
        previous_totals = {
            name: draft[name]
            for name in ADDITIVE_TABLE_KEYS
            if name in tables and name in draft
        }
        for name in tables.keys() - APPEND_TABLES:
            draft.drop(name)

        def write_part(task: tuple[str, Builder]) -> None:
            name, build = task
            df = build(
                new_data
                if name in APPEND_TABLES or name in previous_totals
                else all_data
            )
            if name in previous_totals:
                sums = {
                    column: f"sum({column})"
                    for column in df.columns
                    if column not in ADDITIVE_TABLE_KEYS[name]
                }
                df = aggregate(
                    df.unionByName(previous_totals[name]),
                    *ADDITIVE_TABLE_KEYS[name],
                    **sums,
                )
            draft.append(name, df, catalog.get_storage_layout(name, self.label))

        run_in_parallel(
            self.spark,
            write_part,
            [(name, build) for name, builders in tables.items() for build in builders],
        )
