"""Tests for reconciliation against announced deliveries, the issue ledger and recovery. All faults are synthetic."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from carestrata import catalog
from carestrata.cli import main
from carestrata.plans.medallion import LEDGER, Warehouse
from carestrata.plans.recovery import recover
from carestrata.plans.status import source_gate_history
from carestrata.sources.store import PendingVersion
from carestrata.streaming.bronze import SET_ASIDE
from tests import builders as build
from tests.comparison import sort_rows, collect_sorted_rows

PATIENT = build.patient_history("someone")[0]
INVALID_FILES = {
    "page.json": "<html>",
    "twins.json": build.bundle([PATIENT | {"id": "t1"}, PATIENT | {"id": "t2"}]),
    "unlicensed.json": build.bundle([build.record("Practitioner", "quack")], "batch"),
    "twice.json": build.bundle([build.record("Device", "d")] * 2, "batch"),
    "note.json": build.bundle([build.record("DocumentReference", "n")], "batch"),
}


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory) -> SimpleNamespace:
    """Load two deliveries, then run recovery.

    The first delivery is missing its reference file. The second adds that file, a correction and invalid files.
    """
    base_dir = tmp_path_factory.mktemp("gates")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    first_files = build.valid_files("a") | {
        "old.json": build.bundle([PATIENT, build.record("Goal", "g")])
    }
    second_files = INVALID_FILES | {"corrected.json": build.bundle([PATIENT])}
    runs = []
    for delivery, source_files, landed_files in (
        (1, first_files, dict(list(first_files.items())[1:])),
        (2, second_files, first_files | second_files),
    ):
        source = build.write_landing_files(
            base_dir / f"source-{delivery}", source_files
        )
        for _ in range(delivery):
            main(
                [
                    "announce",
                    "--source",
                    source,
                    "--warehouse",
                    warehouse.root,
                    "--delivery",
                    str(delivery),
                ]
            )
        runs.append(
            warehouse.update(
                landing := build.write_landing_files(
                    base_dir / "landing", landed_files
                ),
                delivery=delivery,
            )
        )
    issues_df = warehouse.issues()
    return SimpleNamespace(
        warehouse=warehouse,
        landing=landing,
        runs=runs,
        issues=issues_df,
        recovery=recover(warehouse),
    )


def test_missing_file_blocks_update_even_when_reconciliation_passes(story):
    expected_failures = [
        "source_checks.all_copied_files_loaded",
        "source_checks.types_match_profile",
    ]
    assert story.runs[0].failed_rules == expected_failures
    assert collect_sorted_rows(source_gate_history(story.warehouse)) == [
        (1, 3, 2, 3, 7, 0, 7, True, False),
        (2, 9, 3, 0, 7, 7, 0, True, True),
        (2, 9, 9, 0, 7, 7, 0, False, False),
    ]


def test_detects_links_and_unknown_records_missing_from_quarantine(story):
    version = story.runs[0].built
    empty_tables = {
        name: version[name].limit(0) for name in ("quarantine", "file_issues")
    }
    checks = (
        catalog.TABLES["source_checks"]
        .build(catalog.build_datasets(empty_tables, version))
        .first()
    )
    assert (
        checks.link_fields_unbalanced,
        checks.unknown_records,
        checks.unknown_records_quarantined,
    ) == (6, 1, 0)


def test_failed_update_ledger_lists_each_open_issue_once_with_first_seen_delivery(
    story,
):
    assert collect_sorted_rows(
        story.issues.select("rule_id", "file_name", "entry_index", "found_delivery")
    ) == [
        ("Q1", "page.json", None, 2),
        ("Q5", "corrected.json", 0, 2),
        ("Q5", "old.json", 0, 2),
        ("Q5", "twice.json", 0, 2),
        ("Q5", "twice.json", 1, 2),
        ("Q6", "old.json", 1, 1),
    ]
    initial_ledger_df = story.runs[0].built[LEDGER]
    assert (
        initial_ledger_df.filter(
            "rule_id = 'Q3' AND entry_index = 1 AND raw_value IS NOT NULL"
        ).count()
        == 3
    )
    assert collect_sorted_rows(
        initial_ledger_df.filter("rule_id = 'Q6'")
    ) == collect_sorted_rows(story.issues.filter("rule_id = 'Q6'"))


def test_update_checks_only_new_records_and_open_issues_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark)
    table_names = ("silver_entries", "checked_fields", "quarantine")
    early_records = [
        build.visit("v1"),
        build.visit("v2", "nobody"),
        build.record("Patient", "undated"),
    ]
    early_records += [
        build.claim("c1", "late", 1),
        build.claim("c2", "never", 1),
        build.record("Encounter", "bare"),
    ]
    early_records += [
        build.visit("v3", serviceProvider=build.search("Organization", "nowhere"))
    ]
    late_records = [
        *build.reference_records(),
        PATIENT | {"id": "p"},
        build.visit("late"),
        build.claim("c3", "lost", 1),
    ]
    warehouse.bronze.load(
        build.write_landing_files(tmp_path, {"early.json": build.bundle(early_records)})
    )
    first_version = warehouse.build(only=table_names).built
    warehouse.bronze.load(
        build.write_landing_files(
            tmp_path,
            {"late.json": build.bundle([*late_records, build.claim("c4", "v1", 1)])},
        )
    )

    input_files = set()
    original_append = PendingVersion.append

    def spy_append(draft, name, df, layout):
        input_files.update(df.inputFiles())
        original_append(draft, name, df, layout)

    with monkeypatch.context() as patch:
        patch.setattr(PendingVersion, "append", spy_append)
        issues_df = warehouse.build(only=table_names).built["quarantine"]
    assert input_files.isdisjoint(first_version["checked_fields"].inputFiles())
    assert collect_sorted_rows(issues_df) == collect_sorted_rows(
        warehouse.build(only=table_names, from_start=True).built["quarantine"]
    )
    assert {
        row.rule_id
        for row in first_version["quarantine"].exceptAll(issues_df).collect()
    } == {"Q2", "Q3"}
    assert {row.resource_id for row in issues_df.collect()} == {
        "v2",
        "v3",
        "undated",
        "bare",
        "c2",
        "c3",
    }


def test_recovery_permanently_quarantines_files_and_publishes_valid_data(story):
    assert collect_sorted_rows(story.recovery.report()) == [
        ("a.json", 20, "kept", None, True, 20),
        ("corrected.json", 1, "kept", None, True, 1),
        ("hospitalInformation1.json", 4, "kept", None, True, 4),
        ("note.json", 1, "visit_pattern", None, True, 0),
        ("old.json", 2, "superseded", "corrected.json", True, 0),
        ("page.json", 0, "not_a_bundle", None, True, 0),
        ("twice.json", 2, "bad_id", None, True, 0),
        ("twins.json", 2, "not_one_patient", None, True, 0),
        ("unlicensed.json", 1, "failed_rule", None, True, 0),
    ]
    invalid_df = story.recovery.run.bronze[SET_ASIDE].filter("outcome <> 'superseded'")
    assert collect_sorted_rows(invalid_df.select("file_name", "content")) == sort_rows(
        INVALID_FILES.items()
    )
    assert (
        story.warehouse.update(story.landing).built.number
        == story.recovery.run.built.number
    )


def test_recover_and_history_cli_commands(story, capsys):
    for command, expected_output in (
        (["recover"], "Published."),
        (["history", "--source-gates"], "|9  "),
    ):
        assert main([*command, "--warehouse", story.warehouse.root]) == 0
        assert expected_output in capsys.readouterr().out
