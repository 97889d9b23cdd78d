"""Tests for the silver, gold and quarantine tables, using hand-computed expected values."""

from __future__ import annotations

import json
from datetime import date

from carestrata import catalog
from carestrata.gold import dimensions
from carestrata.quality.jobs import (
    quarantine_required_fields,
    reconciliation_gate,
    rule_metrics,
)
from carestrata.silver import jobs as silver
from carestrata.sources.store import TableStore
from tests import builders as build
from tests.comparison import assert_tables_equal, sort_rows, collect_sorted_rows


def test_entries_preserve_complete_records(spark, odd_feed, expected_of_odd):
    actual = silver.silver_entries(spark, odd_feed).toArrow()
    expected = expected_of_odd["unpacked_entries"]
    assert_tables_equal(actual.drop(["resource"]), expected.drop(["resource"]))
    actual_resources, expected_resources = (
        [row[-1] and json.loads(row[-1]) for row in collect_sorted_rows(table)]
        for table in (actual, expected)
    )
    assert actual_resources == expected_resources


def test_entries_preserve_numeric_precision(spark, tmp_path):
    number = "1234567890.123456789012"
    bundle_json = build.bundle([build.record("Basic", "b", amount="N")]).replace(
        '"N"', number
    )
    feed = build.write_feed(
        tmp_path, bundle_files=build.file_rows({"a.json": bundle_json})
    )
    assert number in silver.silver_entries(spark, feed).first().resource


def test_silver_patient_excludes_direct_identifiers(spark):
    [patient] = collect_sorted_rows(
        build.create_datasets(spark, build.patient_history("p"))["silver_patient"]
    )
    assert patient == (
        "p",
        "female",
        date(1980, 2, 29),
        None,
        False,
        "M",
        "Testton",
        "QX",
        "00100",
        "file.json",
    )


def test_derives_age_band_and_vital_status(spark):
    cases = {
        ("2004-04-12", None): (18, "18-34", "Alive", None),
        ("2004-04-13", None): (17, "0-17", "Alive", None),
        ("1942", None): (80, "80+", "Alive", None),
        ("2023-01", None): (-1, "0-17", "Alive", None),
        ("1980-02-30", None): (None, "80+", "Alive", None),
        ("1950-01-01", "1999-12-31T23:00:00-05:00"): (50, "50-64", "Deceased", 2000),
        ("1950-01-01", "unknown"): (72, "65-79", "Deceased", None),
    }
    records = [
        build.record(
            "Patient",
            f"{birth_date} {deceased_at}",
            birthDate=birth_date,
            deceasedDateTime=deceased_at,
        )
        for birth_date, deceased_at in cases
    ]
    patients_df = build.create_datasets(spark, records)["gold_dim_patient"]
    actual = collect_sorted_rows(
        patients_df.select(
            "patient_id", "age_years", "age_band", "vital_status", "death_year"
        )
    )
    assert actual == sort_rows(
        (f"{birth_date} {deceased_at}", *values)
        for (birth_date, deceased_at), values in cases.items()
    )


def test_unknown_age_band_is_configurable(spark):
    patients_df = build.create_datasets(spark, [build.record("Patient", "p")])[
        "silver_patient"
    ]
    assert (
        dimensions.patients(patients_df, unknown_band="Unknown").first().age_band
        == "Unknown"
    )


def test_age_uses_as_of_date(spark):
    entries_df = build.create_dataframe(
        spark, "bundle_entries", build.entry_rows(build.patient_history("p"))
    )
    tables = catalog.build_datasets(
        {"silver_entries": entries_df}, as_of=date(2000, 3, 1)
    )
    assert tables["gold_dim_patient"].first().age_years == 20


def test_locations_match_by_identifier_then_id_or_are_quarantined(spark):
    keys = ("loc-1", "home", "x")
    visits = [
        build.visit(key, location=[{"location": build.search("Location", key)}])
        for key in keys
    ]
    other_records = [
        build.visit("none", location=None),
        build.patient_history("p")[0],
        *build.reference_records(),
    ]
    tables = build.create_datasets(spark, visits + other_records)
    assert collect_sorted_rows(
        tables["silver_encounter"].select(
            "encounter_id", "location_id", "location_match"
        )
    ) == [
        ("home", "home", "id"),
        ("loc-1", "ward", "identifier"),
        ("none", None, None),
        ("x", None, None),
    ]
    assert collect_sorted_rows(
        tables["quarantine"].select("rule_id", "resource_id", "field")
    ) == [("Q3", "x", "location")]


def test_duplicate_reference_key_fans_out_encounters_but_not_reports(spark):
    duplicate_practitioner = build.record(
        "Practitioner", "twin", identifier=build.identifiers("npi-1")
    )
    tables = build.create_datasets(
        spark, [build.visit("v"), duplicate_practitioner, *build.reference_records()]
    )
    assert collect_sorted_rows(
        tables["silver_encounter"].select("practitioner_id")
    ) == [("doctor",), ("twin",)]
    assert tables["visits"].count() == 1


def test_visit_cost_sums_institutional_claims(spark):
    claims = [
        build.claim("a", "billed", 10.5),
        build.claim("b", "billed", "2"),
        build.claim("c", "billed", 99, kind="pharmacy"),
        build.claim("d", "no amount", "pending"),
    ]
    tables = build.create_datasets(
        spark, [*map(build.visit, ("billed", "no amount", "no claim")), *claims]
    )
    costs_df = tables["gold_fact_encounter"].select("encounter_id", "claim_cost_usd")
    assert collect_sorted_rows(costs_df) == [
        ("billed", 12.5),
        ("no amount", None),
        ("no claim", None),
    ]


def test_observation_uses_first_matching_value_type_or_is_quarantined(spark):
    fields_by_type = {
        "quantity": {"valueQuantity": {"value": "abc"}, "component": []},
        "component": {"valueQuantity": None, "component": {}},
        "code": {"valueCodeableConcept": {}, "valueString": "x"},
        "text": {"valueString": ""},
        None: {"valueBoolean": True},
    }
    tables = build.create_datasets(
        spark,
        [
            build.record("Observation", value_type, **fields)
            for value_type, fields in fields_by_type.items()
        ],
    )
    assert collect_sorted_rows(
        tables["silver_observation"].select("observation_id", "value_type")
    ) == sort_rows(zip(fields_by_type, fields_by_type))
    assert collect_sorted_rows(
        tables["quarantine"].select("rule_id", "resource_id", "field")
    ) == [("Q4", None, "value")]


def test_only_blood_pressure_components_become_vitals(spark):
    components = [
        build.quantity("8480-6", 120),
        build.quantity("8462-4", "n/a"),
        build.quantity("8867-4", 60),
        None,
    ]
    observation = build.record(
        "Observation", "o", **build.quantity("39156-5", "22.5"), component=components
    )
    vitals_df = build.create_datasets(spark, [observation])["gold_fact_vitals"]
    assert collect_sorted_rows(vitals_df.select("measure", "value")) == [
        ("BMI", 22.5),
        ("Systolic BP", 120.0),
    ]


def test_warnings_are_counted_and_only_failures_block_publishing(
    spark, odd_feed, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    claims_df = silver.silver_claim(spark, odd_feed, store.root)
    null_total_count = claims_df.filter("total_amount IS NULL").count()
    assert null_total_count and store.published().tables["silver_claim"].counts == {
        "rows": claims_df.count(),
        "has_total": null_total_count,
    }

    assert (
        silver.silver_practitioner(spark, odd_feed, store.root)
        .filter("npi IS NULL")
        .count()
        == 1
    )
    assert store.latest().failed_rules == ["practitioner.has_npi"]
    assert list(store.published()) == ["silver_claim"]


def test_later_jobs_do_not_publish_table_that_failed_validation(
    spark, odd_feed, empty_feed, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    silver.silver_practitioner(spark, odd_feed, store.root)
    quarantine_required_fields(spark, odd_feed, store.root)
    assert not store.published()
    silver.silver_practitioner(spark, empty_feed, store.root)
    assert set(store.published()) == {
        "silver_practitioner",
        "quarantine_required_fields",
    }


def test_rule_metrics_are_recorded_for_each_run(spark, empty_feed, tmp_path):
    for _ in range(2):
        rule_metrics(spark, empty_feed, str(tmp_path))
    history_df = TableStore(spark, str(tmp_path)).published()["rule_history"]
    assert collect_sorted_rows(history_df.groupBy("run").count()) == [(1, 15), (2, 15)]


def test_reconciliation_gate_reports_totals_and_failed_rules(
    spark, odd_feed, expected_of_odd, tmp_path
):
    totals_df = reconciliation_gate(spark, odd_feed, str(tmp_path))
    assert_tables_equal(
        totals_df.drop("checked_at"), expected_of_odd["reconciliation_totals"]
    )
    version = TableStore(spark, f"{tmp_path}/tables").latest()
    assert not version.is_published
    expected_failures = {
        "reconciliation.all_files_are_bundles",
        "reconciliation.no_id_loaded_twice",
    }
    assert expected_failures < set(version.failed_rules)
