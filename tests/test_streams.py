"""Tests that streaming results match the batch SQL regardless of batching, ordering, replays or failures."""

from __future__ import annotations

import os
import shutil

import pytest

from carestrata import catalog
from carestrata.session import run_in_parallel
from carestrata.sources.feed import Feed
from carestrata.sources.store import TableStore
from carestrata.streaming import (
    claim_totals,
    duplicates,
    jobs,
    late_links,
    typed_tables,
    upsert,
)
from carestrata.streaming.runner import process_available, start_stream
from tests import builders as build
from tests.comparison import assert_tables_equal, collect_sorted_rows
from tests.crashes import crash_at_commit
from tests.odd_feed import build_edge_case_tables

EDGE_CASE_TABLES = build_edge_case_tables()


def split_into_thirds(table_name: str) -> list[list[dict]]:
    return [EDGE_CASE_TABLES[table_name][start::3] for start in (2, 1, 0)]


def run_batches_with_failures(
    spark, job, feed_dir, batches: list[dict[str, list[dict]]]
):
    """Append each batch and run the job, injecting a crash before the second batch's commit and after the third's."""
    for batch_index, batch in enumerate(batches):
        for table_name, rows in batch.items():
            build.append_to_feed(feed_dir, table_name, rows)
        if batch_index in (1, 2):
            with crash_at_commit(after=batch_index == 2):
                job(spark, str(feed_dir), str(feed_dir / "out"))
        result = job(spark, str(feed_dir), str(feed_dir / "out"))
    return result


def test_micro_batches_have_adaptive_execution_enabled(spark, odd_feed):
    aqe_settings = []

    def capture_aqe_setting(batch_df, _):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    start_stream(
        Feed(spark, odd_feed).stream("bundle_entries"),
        TableStore(spark),
        capture_aqe_setting,
    ).awaitTermination()
    assert aqe_settings == ["true"]


def test_claim_totals(spark, tmp_path, expected_of_odd):
    batches = [
        {"bundle_entries": rows}
        for rows in (
            *split_into_thirds("bundle_entries"),
            EDGE_CASE_TABLES["bundle_entries"],
        )
    ]
    assert_tables_equal(
        run_batches_with_failures(spark, jobs.stream_claim_totals, tmp_path, batches),
        expected_of_odd["stream_claim_totals"],
    )


def test_reads_late_file_with_old_modification_time(spark, tmp_path):
    for name in "ab":
        build.append_to_feed(
            tmp_path,
            "bundle_entries",
            build.entry_rows([build.claim(name, "v", 1)], name),
        )
        if name == "b":
            os.utime(
                max((tmp_path / "bundle_entries.parquet").iterdir()), (86_400, 86_400)
            )
        totals_df = jobs.stream_claim_totals(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert collect_sorted_rows(totals_df) == [(2021, "institutional", 2, 2.0)]


def test_duplicate_loads(spark, tmp_path, expected_of_odd):
    newest_first = sorted(
        EDGE_CASE_TABLES["bundle_files"],
        key=lambda row: (row["delivery"], row["file_name"]),
        reverse=True,
    )
    batches = [
        {"bundle_files": rows}
        for rows in (newest_first[:15], newest_first[15:20], newest_first[20:])
    ]
    flagged_df = run_batches_with_failures(
        spark, jobs.stream_duplicate_loads, tmp_path, batches
    )
    assert_tables_equal(flagged_df, expected_of_odd["stream_duplicate_loads"])
    assert flagged_df.filter("same_content").count() == 1


def test_duplicates_reference_earliest_copy_even_if_it_arrives_last(spark, tmp_path):
    bundle_json = build.bundle([build.record("Patient", "p")])
    batches = [{"bundle_files": build.file_rows({name: bundle_json})} for name in "bca"]
    flagged_df = run_batches_with_failures(
        spark, jobs.stream_duplicate_loads, tmp_path, batches
    )
    assert collect_sorted_rows(flagged_df) == [
        ("b", 1, 1, 1, "a", True),
        ("c", 1, 1, 1, "a", True),
    ]


def test_late_reference_links(spark, tmp_path, expected_of_odd):
    first, second, third = split_into_thirds("bundle_entries")
    batches = [
        {
            "bundle_entries": first,
            "reference_entries": EDGE_CASE_TABLES["reference_entries"][7:],
        },
        {"bundle_entries": first + second},
        {"reference_entries": EDGE_CASE_TABLES["reference_entries"][:7]},
        {"bundle_entries": third},
    ]
    late_links_df = run_batches_with_failures(
        spark, jobs.stream_late_reference_links, tmp_path, batches
    )
    assert_tables_equal(late_links_df, expected_of_odd["stream_late_reference_links"])
    store = TableStore(spark, str(tmp_path / "out"))
    assert (
        store.version(2).row_count("quarantined_visits")
        > store.version(3).row_count("quarantined_visits")
        > 0
    )


def test_running_stream_fully_retracts_superseded_claims(spark, tmp_path):
    def append_claims(load_time: int, *claims: dict) -> None:
        build.append_to_feed(
            tmp_path,
            "bundle_entries",
            build.entry_rows(claims, f"{load_time}.json", load_time),
        )

    append_claims(
        1,
        build.claim("a", "v", 0.1),
        build.claim("typo", "v", 1e30),
        build.claim("moved", "v", 5, "other"),
    )
    store = TableStore(spark, str(tmp_path / "out"))
    source_df = claim_totals.extract_claim_versions(
        Feed(spark, str(tmp_path)).stream("bundle_entries")
    )
    query = start_stream(
        source_df, store, claim_totals.update_totals, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_claims(
            2,
            build.claim("typo", "v", 0.2),
            build.claim("moved", "v", None, "pharmacy"),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    totals_df = store.published()[claim_totals.TOTALS].select(
        *claim_totals.TOTAL_COLUMNS
    )
    assert collect_sorted_rows(totals_df) == [
        (2021, "institutional", 2, 0.3),
        (2021, "pharmacy", 1, None),
    ]


def test_streamed_typed_tables_match_batch_tables(spark, tmp_path, odd_feed):
    def run_job(spark, data_dir, output_dir):
        files_df = Feed(spark, data_dir).stream("bundle_files")
        return process_available(
            files_df, TableStore(spark, output_dir), typed_tables.append_records
        )

    streamed_tables = run_batches_with_failures(
        spark,
        run_job,
        tmp_path,
        [{"bundle_files": rows} for rows in split_into_thirds("bundle_files")],
    )
    batch_tables = catalog.datasets_from_files(spark, odd_feed)
    table_names = [table.name for table in typed_tables.TABLES]
    run_in_parallel(
        spark,
        lambda name: assert_tables_equal(
            streamed_tables[name].drop("delivery"), batch_tables[name]
        ),
        table_names,
    )
    patient_counts_df = (
        typed_tables.get_row_counts_by_delivery(streamed_tables)
        .filter("dataset = 'silver_patient'")
        .drop("dataset")
    )
    assert collect_sorted_rows(patient_counts_df) == [
        (1, 2, 2),
        (3, 21, 23),
        (4, 1, 24),
    ]


@pytest.mark.parametrize(
    "order", [(0, 1, 2), (2, 0, 2, 0, 1)], ids=["once each", "shuffled and replayed"]
)
def test_upserts(spark, tmp_path, expected_of_odd, order):
    table = upsert.CurrentRecords(spark, str(tmp_path))
    loads = [
        build.create_dataframe(spark, "bundle_entries", rows)
        for rows in split_into_thirds("bundle_entries")
    ]
    with crash_at_commit():
        table.merge(loads[1])
    assert not table.store.published()
    for load_index in order:
        table.merge(loads[load_index])

    expected = expected_of_odd["upsert_corrected_records"]
    assert_tables_equal(table.read().select(*expected.column_names), expected)
    assert table.read().filter("NOT sha2(resource, 256) <=> resource_sha256").isEmpty()
    null_key_rows = (
        row
        for row in EDGE_CASE_TABLES["bundle_entries"]
        if None in (row["resource_type"], row["resource_id"])
    )
    assert table.quarantined().count() == len(
        {(row["file_name"], row["entry_index"]) for row in null_key_rows}
    )


def test_missing_stream_checkpoint_raises_error(spark, odd_feed, tmp_path):
    jobs.stream_claim_totals(spark, odd_feed, str(tmp_path))
    shutil.rmtree(tmp_path / "_stream")
    with pytest.raises(Exception, match="checkpoint .* was lost"):
        jobs.stream_claim_totals(spark, odd_feed, str(tmp_path))


def count_rows_written_by_last_load(
    process_batch, store: TableStore, *loads
) -> dict[str, int]:
    for load_df in loads:
        previous_version = store.latest()
        draft = store.draft()
        process_batch(load_df, draft)
        added = draft.commit().added_since(previous_version)
    return {
        name: sum(table.parts.values())
        for name, table in added.tables.items()
        if table.parts
    }


def test_incremental_load_writes_only_changed_duplicate_flags(spark):
    def create_files_df(names):
        bundles = {
            name: build.bundle([build.record("Patient", name[1:])]) for name in names
        }
        return build.create_dataframe(spark, "bundle_files", build.file_rows(bundles))

    store = TableStore(spark)
    history_df = create_files_df(f"{prefix}{i}" for prefix in "bc" for i in range(200))
    rows_written = count_rows_written_by_last_load(
        duplicates.flag_repeats, store, history_df, create_files_df(["a7", "d8"])
    )
    assert rows_written == {
        duplicates.FIRST_HOLDERS: 2,
        duplicates.REPEATS: 4,
        duplicates.FLAGGED: 3,
    }
    assert duplicates.get_files_with_duplicates(store.published()).count() == 202


def test_organization_update_rewrites_only_referencing_visits(spark):
    def create_arrivals_df(visits, keys, load_time):
        organizations = [
            build.record("Organization", key, identifier=build.identifiers(key))
            for key in keys
        ]
        row_sets = build.entry_rows(visits, loaded=1), build.entry_rows(
            organizations, f"{load_time}.json", load_time
        )
        return late_links.build_arrival_stream(
            *(
                build.create_dataframe(spark, "bundle_entries", rows)
                for rows in row_sets
            )
        )

    store = TableStore(spark)
    keys = [str(i) for i in range(200)]
    visits = [
        build.visit(key, serviceProvider=build.search("Organization", key))
        for key in keys
    ]
    incremental_df = (
        create_arrivals_df([], ["1"], 0)
        .union(create_arrivals_df([], ["2"], 3))
        .union(create_arrivals_df([], ["3"], 9))
    )
    rows_written = count_rows_written_by_last_load(
        late_links.resolve,
        store,
        create_arrivals_df(visits, keys[:150], 5),
        incremental_df,
    )
    assert rows_written == {late_links.ORGANIZATIONS: 2, late_links.RESOLVED: 2}
    late_links_df = late_links.get_late_linked_visits(store.published())
    assert collect_sorted_rows(
        late_links_df.groupBy("resolved_at").count().select("count")
    ) == [(1,), (148,), (50,)]


def test_single_correction_writes_one_row_and_replays_add_no_duplicates(spark):
    def create_load_df(num_patients, load_time):
        records = [build.record("Patient", str(i)) for i in range(num_patients)]
        return build.create_dataframe(
            spark, "bundle_entries", build.entry_rows(records, loaded=load_time)
        )

    store = TableStore(spark)
    rows_written = count_rows_written_by_last_load(
        upsert.merge_load,
        store,
        create_load_df(200, 1),
        create_load_df(40, 2),
        create_load_df(1, 3),
    )
    assert rows_written == {upsert.RECORDS: 1}
    count_rows_written_by_last_load(upsert.merge_load, store, create_load_df(200, 1))
    assert store.published().row_count(upsert.RECORDS) == 200
