"""End-to-end warehouse tests: incremental builds, quality gates, crash recovery, published tables and the CLI."""

from __future__ import annotations

import os
from datetime import date
from types import SimpleNamespace

import pytest

from carestrata import catalog
from carestrata.cli import main
from carestrata.plans.backfill import LoadMismatchError, backfill
from carestrata.plans.medallion import ALL_TABLES, APPEND_TABLES, Warehouse
from carestrata.plans.status import run_history
from carestrata.quality.jobs import reconciliation_gate
from carestrata.reports.export import MODEL, QUALITY_MODEL, YEARS
from carestrata.reports.pages import REPORTS
from carestrata.session import checkpoint, run_in_parallel
from carestrata.sources.store import TableStore, save
from tests import builders as build
from tests.comparison import assert_tables_equal, collect_sorted_rows
from tests.crashes import crash_at_commit

CLOCK_COLUMNS = ("loaded_at", "checked_at", "found_at", "found_delivery")


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory) -> SimpleNamespace:
    """Load three deliveries: one patient, then reference data and a second patient, then a renamed duplicate file."""
    base_dir = tmp_path_factory.mktemp("story")
    files = build.valid_files("a", "b")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    landing = build.write_landing_files(
        base_dir / "landing", {"a.json": files["a.json"]}
    )
    first_run = warehouse.update(landing)

    build.write_landing_files(
        base_dir / "landing",
        {name: text for name, text in files.items() if name != "a.json"},
    )
    with crash_at_commit(lambda draft: "reconciliation" in draft):
        warehouse.update(landing)
    published_after_crash = warehouse.store.published()
    second_run = warehouse.update(landing)

    third_run = warehouse.update(
        build.write_landing_files(
            base_dir / "landing", {"a (copy).json": files["a.json"]}
        )
    )
    full_build = catalog.build_datasets(
        {"files": build.create_dataframe(spark, "bundle_files", build.file_rows(files))}
    )
    raw_tables = {
        name: checkpoint(full_build[name])
        for name in ("bronze_bundles", "silver_entries")
    }
    runs = {
        "first": first_run,
        "after_crash": published_after_crash,
        "second": second_run,
        "third": third_run,
    }
    return SimpleNamespace(
        warehouse=warehouse,
        landing=landing,
        raw=catalog.build_datasets(raw_tables),
        **runs,
    )


def test_successful_run_publishes_27_datasets_labelled_synthetic(story):
    summary = collect_sorted_rows(story.second.summary())
    assert len(summary) == 27 and all(
        row_count > 0 or name == "quarantine" for name, row_count, _ in summary
    )
    assert all(published for *_, published in summary)
    assert all(
        "SYNTHETIC" in table.comment for table in story.second.built.tables.values()
    )
    assert len(story.second.rule_results) == 26


def test_incremental_build_after_crash_matches_full_build(spark, story):
    def assert_matches_full_build(table_name: str) -> None:
        assert_tables_equal(
            *(
                tables[table_name].drop(*CLOCK_COLUMNS, "resource")
                for tables in (story.second.built, story.raw)
            )
        )

    assert story.after_crash.number == story.first.built.number
    run_in_parallel(
        spark, assert_matches_full_build, set(ALL_TABLES) - {"gold_load_statistics"}
    )


def test_incremental_run_appends_without_rewriting_existing_parts(story):
    for name in APPEND_TABLES - {"file_issues"}:
        assert (
            story.first.built.tables[name].parts.items()
            < story.second.built.tables[name].parts.items()
        )


def test_late_arriving_reference_data_clears_quarantine(story):
    assert story.first.published and story.first.built.row_count("quarantine") == 7
    assert story.second.built.row_count("quarantine") == 0


def test_failed_quality_gate_retains_file_in_bronze_and_blocks_publishing(story):
    assert (
        story.third.failed_rules == ["reconciliation.no_id_loaded_twice"]
        and not story.third.published
    )
    assert story.third.bronze.row_count("bronze_bundles") == 4
    assert story.third.built.row_count("gold_dim_patient") == 3
    assert story.warehouse.published()["gold_dim_patient"].count() == 2


def test_run_history_reports_published_state_after_each_run(story):
    assert collect_sorted_rows(run_history(story.warehouse)) == [
        (1, 1, 1, 20, True, 1, 1, 1, 100.25),
        (2, 2, 3, 44, True, 2, 2, 2, 200.5),
        (3, 1, 4, 64, False, 2, 2, 2, 200.5),
    ]


def test_update_without_new_files_is_noop(story):
    assert (
        story.warehouse.update(story.landing).built.number == story.third.built.number
    )


def test_reports_match_between_published_tables_and_raw_entries(spark, story):
    published = story.warehouse.published()
    run_in_parallel(
        spark,
        lambda report: assert_tables_equal(report(published), report(story.raw)),
        REPORTS.values(),
    )


def test_full_refresh_drops_invalid_file_removed_from_landing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing = build.write_landing_files(
        tmp_path / "landing", build.valid_files("a") | {"bad.json": "<html>"}
    )
    assert warehouse.update(landing).failed_rules == [
        "reconciliation.all_files_are_bundles"
    ]
    with pytest.raises(LookupError):
        warehouse.published()

    os.remove(f"{landing}/bad.json")
    refresh_run = warehouse.full_refresh(landing, as_of=date(2000, 3, 1))
    assert collect_sorted_rows(
        warehouse.published()["gold_dim_patient"].select("patient_id", "age_years")
    ) == [("a", 20)]
    assert warehouse.bronze.load(landing).number == refresh_run.bronze.number


def test_rebuild_recomputes_all_rows_from_bronze(spark):
    warehouse = Warehouse(spark)
    table_names = ["silver_entries"]
    first_run = warehouse.rebuild_from(
        build.create_dataframe(
            spark, "bundle_files", build.file_rows(build.valid_files("a"))
        ),
        table_names,
    )
    rebuild_run = warehouse.build(only=table_names, from_start=True)
    before, after = (
        run.built.tables["silver_entries"] for run in (first_run, rebuild_run)
    )
    assert before.counts == after.counts and before.parts.keys().isdisjoint(after.parts)


def test_build_without_quality_gates_is_not_published(spark):
    files_df = build.create_dataframe(
        spark, "bundle_files", build.file_rows(build.valid_files("a"))
    )
    assert (
        not Warehouse(spark).rebuild_from(files_df, only=["silver_entries"]).published
    )


def test_live_warehouse_rejects_resets_and_writes_from_other_jobs(
    spark, story, empty_feed
):
    with pytest.raises(PermissionError, match="loaded from a folder"):
        reconciliation_gate(spark, empty_feed, story.warehouse.root)
    for store in (story.warehouse.store, story.warehouse.bronze.store):
        with pytest.raises(PermissionError, match="may write"):
            save(spark.range(1), "reconciliation", store.root)


def test_backfill_resumes_from_first_incomplete_batch(spark, tmp_path):
    files = {
        f"{index:02}.json": build.bundle([build.record("Patient", f"{index:02}")])
        for index in range(51)
    }
    source = build.write_landing_files(tmp_path / "source", files)
    landing = str(tmp_path / "landing")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with crash_at_commit(lambda draft: len(draft.facts.get("finished", ())) == 1):
        backfill(warehouse, source, landing)

    file_size = len(files["00.json"])
    assert collect_sorted_rows(backfill(warehouse, source, landing)) == [
        (1, 50, 50 * file_size, 50, 50, 50, True),
        (2, 1, file_size, 51, 51, 51, True),
        *((batch, 0, 0, 51, 51, 51, True) for batch in (3, 4, 5)),
    ]
    assert warehouse.store.published().number == 2


def test_backfill_raises_when_loaded_and_landed_files_differ(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing = build.write_landing_files(tmp_path / "landing", {"gone.json": "{}"})
    warehouse.bronze.load(landing)
    os.remove(f"{landing}/gone.json")
    with pytest.raises(LoadMismatchError):
        backfill(
            warehouse,
            build.write_landing_files(tmp_path / "source", {"a.json": "{}"}),
            landing,
        )


@pytest.mark.parametrize(
    ("arguments", "printed"),
    [
        (["history"], "100.25"),
        (["issues"], "a (copy).json"),
        (["unused"], "reconciliation/part=v1-"),
        (["report", "visit_class_costs"], "200.5"),
        (["report", "vital_trend", "--measure", "Systolic BP"], "120.0"),
        (
            [
                "chart",
                "visits",
                "--by",
                "organization",
                "gender",
                "--only",
                "visit_year",
                "2021",
            ],
            "Test Clinic",
        ),
        (
            [
                "sql",
                "SELECT * FROM IDENTIFIER(:t)",
                "--parameter",
                "t",
                "gold_dim_organization",
            ],
            "Test Clinic",
        ),
    ],
)
def test_cli_commands_read_published_tables(story, capsys, arguments, printed):
    assert main([*arguments, "--warehouse", story.warehouse.root]) == 0
    assert printed in capsys.readouterr().out


def test_cli_commands_exit_with_1_only_on_failed_checks(story, capsys, tmp_path):
    warehouse_args = ["--warehouse", story.warehouse.root]
    assert main(["update", "--landing", story.landing, *warehouse_args]) == 1
    assert "Not published: reconciliation.no_id_loaded_twice" in capsys.readouterr().out
    assert main(["drift", "--landing", story.landing, *warehouse_args]) == 0

    check_args = [
        "check-counts",
        *warehouse_args,
        "--output",
        str(tmp_path / "counts"),
        "--source",
    ]
    assert main([*check_args, story.landing]) == 0
    assert (
        main(
            [
                *check_args,
                build.write_landing_files(tmp_path / "other", build.valid_files("a")),
            ]
        )
        == 1
    )


def test_export_fully_overwrites_previous_export(spark, story, tmp_path):
    store = TableStore(spark, str(tmp_path))
    stale_draft = store.draft()
    stale_draft.replace("left_over", spark.range(1))
    stale_draft.commit()

    assert (
        main(["export", "--warehouse", story.warehouse.root, "--output", store.root])
        == 0
    )
    model = store.published()
    assert set(model) == {*MODEL, *QUALITY_MODEL, YEARS}
    assert (
        collect_sorted_rows(
            model["gold_dim_patient"].select("age_band", "age_band_order")
        )
        == [("35-49", 35)] * 2
    )
    assert model.row_count(YEARS) == 103
