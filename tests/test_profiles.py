"""Tests for profiles with no exact SQL equivalent: approximations, JSON documents and inferred schemas."""

from __future__ import annotations

import json
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from carestrata import catalog
from carestrata.operators.relational import project
from carestrata.profiling import document, jobs, schema, sketches
from carestrata.profiling.source import (
    EXTRACT,
    SECTIONS,
    SUMMARY,
    profile_source,
    section_rows,
)
from carestrata.session import settings
from carestrata.silver.entries import parse_bundles
from carestrata.sources.store import TableStore
from tests import builders as build
from tests.comparison import sort_rows, collect_sorted_rows
from tests.crashes import crash_at_commit


def test_approx_patient_count_is_exact_at_low_cardinality(
    spark, odd_feed, expected_of_odd
):
    estimates_df = jobs.approx_patients_per_code(spark, odd_feed)
    assert collect_sorted_rows(estimates_df) == collect_sorted_rows(
        expected_of_odd["exact_patients_per_code"]
    )


def test_approx_patient_count_is_within_tolerance_and_ignores_duplicates(spark):
    def estimate_patients(num_rows: int, num_partitions: int) -> int:
        resource = """'{"code":{"coding":[{"code":"c"}]},"subject":{"reference":"' || id % 60000 || '"}}'"""
        constants = {
            "resource_type": "'Condition'",
            "resource_id": "''",
            "file_name": "''",
        }
        entries_df = project(
            spark.range(0, num_rows, 1, num_partitions), resource=resource, **constants
        )
        return (
            sketches.patients_per_code(
                catalog.build_datasets({"silver_entries": entries_df})
            )
            .first()
            .approx_patients
        )

    assert (
        estimate_patients(60_000, 1)
        == estimate_patients(150_000, 7)
        == pytest.approx(60_000, rel=0.05)
    )


def test_percentile_rank_error_is_within_one_percent(
    spark, sample_feed, expected_of_sample
):
    groups = defaultdict(list)
    for reading in expected_of_sample["numeric_reading"].to_pylist():
        groups[reading["code"], reading["unit"]].append(reading["value_num"])
    estimates = collect_sorted_rows(jobs.approx_value_percentiles(spark, sample_feed))
    assert len(estimates) == len(groups)
    for code, unit, count, min_value, max_value, *quantiles in estimates:
        values = sorted(groups[code, unit])
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_sample_files_are_not_rewritten(spark, odd_feed, tmp_path):
    def write_sample() -> dict[str, int]:
        jobs.profile_size_spread_sample(spark, odd_feed, str(tmp_path), sample_size=4)
        return {path.name: path.stat().st_ino for path in tmp_path.iterdir()}

    inodes = write_sample()
    assert len(inodes) == 4 and "empty.json" in inodes
    assert write_sample() == inodes


def test_interrupted_profile_resumes_without_rereading_source(spark, tmp_path):
    source = build.write_landing_files(
        tmp_path / "source",
        build.valid_files("a") | {"cut.json": "{", "empty.json": ""},
    )
    output = tmp_path / "profile"
    with crash_at_commit(lambda draft: "patients" in draft):
        profile_source(spark, source, str(output))
    committed_tables = TableStore(spark, str(output)).latest().tables
    os.remove(f"{source}/a.json")

    profile_df = section_rows(profile_source(spark, source, str(output)))
    assert collect_sorted_rows(
        profile_df.filter("section <> 'resources' OR item = 'Condition'")
    ) == sort_rows(
        [
            ("files", "transaction", 1, 20, None, None),
            ("files", "batch", 1, 4, None, None),
            ("files", None, 2, 0, None, None),
            ("resources", "Condition", 3, 1, None, None),
            ("patients", "female|QX|false", 1, None, "1980-02-29", "1980-02-29"),
            (
                "encounter_dates",
                None,
                1,
                None,
                build.DEFAULT_TIMESTAMP,
                build.DEFAULT_TIMESTAMP,
            ),
            ("conditional_links", "Practitioner", 3, 3, None, None),
            ("conditional_links", "Organization", 2, 2, None, None),
            ("conditional_links", "Location", 3, 2, None, None),
        ]
    )
    assert (
        TableStore(spark, str(output)).latest().tables["resources"]
        == committed_tables["resources"]
    )
    [document_path] = output.glob("profile-*.json")
    assert json.loads(document_path.read_text())["seconds"].keys() >= SECTIONS.keys()


def test_resumes_only_incomplete_profile_of_same_source(spark, tmp_path):
    output = str(tmp_path / "profile")
    bundle_json = build.bundle(build.patient_history("a"))
    with crash_at_commit(lambda draft: "patients" in draft):
        profile_source(
            spark, build.write_landing_files(tmp_path / "other", {"x.json": ""}), output
        )
    assert (
        profile_source(
            spark, build.write_landing_files(tmp_path / "source", {}), output
        )[SUMMARY]
        .first()
        .files
        == 0
    )

    profile = profile_source(
        spark,
        build.write_landing_files(
            tmp_path / "source", {"Made_Up_a.json": bundle_json, "a_b.json": "{"}
        ),
        output,
    )
    expected_summary = [
        (None, None, 2, len(bundle_json.encode()) + 1, 20, 0, 20, 20),
        ("a_b.json", None, 1, 1, 0, 0, 0, 0),
    ]
    with open(profile.facts["document"], encoding="utf-8") as file:
        profile_document = json.load(file)
    assert [
        tuple(row.values()) for row in profile_document[SUMMARY]
    ] == expected_summary and EXTRACT not in profile
    assert [row["total"] for row in profile_document["resources"]][:4] == [3, 3, 2, 1]


def test_profile_document_matches_sql(spark, odd_feed, expected_of_odd):
    profile = json.loads(jobs.bundle_profile_document(spark, odd_feed).first().document)
    assert profile["files"] == expected_of_odd["profile_file_summary"].to_pylist()
    double_encoded_counts = expected_of_odd["profile_text_damage"][
        "double_encoded"
    ].to_pylist()
    assert profile["text_damage"][0]["double_encoded"] == sum(double_encoded_counts) > 0
    for section, name in {
        "record_types": "profile_record_types",
        "field_fill": "profile_field_fill",
        "code_systems": "profile_code_systems",
        "top_codes": "profile_top_codes",
        "observation_values": "profile_observation_values",
        "date_ranges": "profile_date_ranges",
        "patients": "profile_patient_demographics",
        "links": "profile_link_kinds",
    }.items():
        assert sort_rows(
            row.values() for row in profile[section]
        ) == collect_sorted_rows(expected_of_odd.over_files(name))


def test_large_section_is_complete_and_sorted_by_count(spark, tmp_path):
    draft = TableStore(spark, str(tmp_path)).draft()
    sizes = {"short": 1, "empty": 0, "long": 100_000, "last": 2}
    for name, size in sizes.items():
        draft.replace(name, spark.range(size))
    with open(
        document.write_document(draft.commit(), dict.fromkeys(sizes, "id")),
        encoding="utf-8",
    ) as file:
        assert json.load(file) == {
            name: [{"id": n} for n in reversed(range(size))]
            for name, size in sizes.items()
        }


@pytest.mark.parametrize("names", ["a", "abc"])
def test_document_concatenates_part_files_without_collecting_rows(
    spark, tmp_path, monkeypatch, names
):
    draft = TableStore(spark, str(tmp_path)).draft()
    for name in names:
        draft.replace(name, spark.range(500))
    monkeypatch.setattr(
        type(spark.range(0)),
        "toLocalIterator",
        lambda _: pytest.fail("rows left the executors"),
    )
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "40",
    }
    with settings(spark, small_files_conf):
        path = document.write_document(
            draft.commit(), dict.fromkeys(names, "id"), note="é"
        )
    with open(path, encoding="utf-8") as file:
        assert json.load(file) == {"note": "é"} | dict.fromkeys(
            names, [{"id": n} for n in reversed(range(500))]
        )


def test_schema_conflicts_and_malformed_files_are_rescued(spark):
    files = build.file_rows(
        build.valid_files("a")
        | {"page.json": "<html>", "odd.json": '{"entry":[{"resource":5}]}'}
    )
    records_df = schema.records_and_rescued(
        parse_bundles(build.create_dataframe(spark, "bundle_files", files))
    )

    merged = schema.merge_shapes(records_df)
    field_schemas = {
        (row.resource_type, row.field): row
        for row in merged.report.drop("stored_type", "reason").collect()
    }
    assert field_schemas["Location", "address"][2:] == (
        1,
        "OBJECT<city: STRING, state: STRING>",
        "VARIANT",
        True,
    )
    assert field_schemas["Patient", "gender"][2:] == (1, "STRING", "STRING", False)
    assert (
        field_schemas[None, schema.UNREADABLE_FILE].records
        == field_schemas[None, schema.ODD_ENTRY].records
        == 1
    )

    typed_df = merged.apply(records_df)
    patient_df = typed_df.filter("resource.id = 'a'").selectExpr(
        "resource.gender", "string(resource.address:[0].city)"
    )
    assert collect_sorted_rows(patient_df) == [("female", "Testton")]
    assert collect_sorted_rows(
        typed_df.filter("misfit IS NOT NULL").select("rescued")
    ) == [("5",), ("<html>",)]


def test_merged_schema_round_trip_is_lossless(spark, tmp_path):
    edge_case_fields = {
        "empty": {},
        "cases": {"a": 1, "A": 2},
        "odd names": {"a.b`": [[1]], "OBJECT<": "x"},
        "blank": {"": 1},
    }
    edge_case_fields["deep"] = json.loads('{"a":' * 30 + "1" + "}" * 30)
    records = [
        build.record("Basic", "b", **edge_case_fields),
        build.patient_history("p")[0] | {"maritalStatus": "M"},
    ]
    records += build.reference_records()
    feed = build.write_feed(
        tmp_path, bundle_files=build.file_rows({"a.json": build.bundle(records)})
    )
    jobs.infer_merged_schema(spark, feed, f"{feed}/out")
    stored_df = TableStore(spark, f"{feed}/out").published()["merged_records"]
    assert dict(stored_df.select("resource.gender", "resource.cases").dtypes) == {
        "gender": "string",
        "cases": "variant",
    }
    assert reconstruct_records(stored_df) == records


def test_fields_outside_schema_are_rescued_individually_and_reported(spark):
    rare_fields = {f"rare{i:04}": i for i in range(1500)}
    incompatible_fields = {
        "Gender": "x",
        "": 1,
        "keyed": rare_fields,
        "deep": json.loads("[" * 300 + "]" * 300),
    }
    records = [build.record("Patient", name, gender="male") for name in "ab"]
    records.append(build.record("Basic", "junk", **incompatible_fields, **rare_fields))
    files_df = build.create_dataframe(
        spark, "bundle_files", build.file_rows({"a.json": build.bundle(records)})
    )
    records_df = schema.records_and_rescued(parse_bundles(files_df))

    merged = schema.merge_shapes(records_df, max_fields=15)
    assert merged.stored.names == [
        "gender",
        "id",
        *list(rare_fields)[:10],
        "resourceType",
    ]
    rescued_by_field = {row.field: row.rescued for row in merged.report.collect()}
    assert rescued_by_field == {
        name: name not in merged.stored.names for record in records for name in record
    }
    assert reconstruct_records(merged.apply(records_df)) == records


def test_oversized_fields_do_not_affect_schemas_of_other_record_types(spark):
    # Synthetic fields: too wide, too deeply nested, and too wide only when merged across two record types.
    wide = {f"k{n}": n for n in range(1001)}
    deep = json.loads("[" * 40 + "]" * 40)
    records = [
        build.record("Condition", "c", code={"text": "x"}),
        build.record("Basic", "b", code=wide),
    ]
    records += [{"id": "untyped", "code": deep}]
    records += [
        build.record(
            resource_type, "h", half={f"{resource_type}{n}": n for n in range(600)}
        )
        for resource_type in ("Left", "Right")
    ]
    files_df = build.create_dataframe(
        spark, "bundle_files", build.file_rows({"a.json": build.bundle(records)})
    )
    records_df = schema.records_and_rescued(parse_bundles(files_df))

    merged = schema.merge_shapes(records_df)
    field_schemas = {
        (row.resource_type, row.field): (row.data_type, row.rescued)
        for row in merged.report.collect()
    }
    assert field_schemas["Condition", "code"] == ("OBJECT<text: STRING>", False)
    assert (
        field_schemas["Basic", "code"]
        == field_schemas[None, "code"]
        == ("VARIANT", True)
    )
    assert (
        field_schemas["Left", "half"][0].startswith("OBJECT<Left0: ")
        and field_schemas["Left", "half"][1]
    )
    assert merged.stored.names == ["code", "id", "resourceType"]
    assert reconstruct_records(merged.apply(records_df)) == records


def reconstruct_records(df) -> list[dict]:
    json_df = df.orderBy("entry_index").selectExpr(
        "to_json(resource)", "to_json(rescued_members)"
    )
    return [
        json.loads(typed) | json.loads(rescued) for typed, rescued in json_df.collect()
    ]
