"""Check job results and side output tables against hand-calculated values for a small feed.

All people, places and corrupted text in these tests are synthetic.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from carestrata.jobs import JOBS
from carestrata.plans import second_wave
from carestrata.quality import audits, quarantine
from carestrata.session import run_in_parallel
from carestrata.silver import supporting
from carestrata.sources.store import TableStore
from tests import builders as build
from tests.comparison import sort_rows, collect_sorted_rows

DEFAULT_TIMESTAMP = datetime(2021, 6, 24, 10)


def build_practitioner_role(record_id: str, npi: str, location_key: str) -> dict:
    def build_identifier_reference(key: str) -> dict:
        return {"identifier": {"value": key}}

    links = {
        "practitioner": build_identifier_reference(npi),
        "organization": build_identifier_reference("org-1"),
        "location": [build_identifier_reference(location_key)],
    }
    return build.record(
        "PractitionerRole",
        record_id,
        code=[build.codeable_concept("gp", "General practice")],
        **links,
    )


@pytest.fixture(scope="module")
def feed(tmp_path_factory) -> str:
    """Write a feed with two valid patient histories.

    The first also has a home visit, a visit with an unmatched location, pharmacy claims and an unknown resource type.
    """

    def build_visit_at(location_key: str) -> dict:
        return build.visit(
            location_key,
            "a",
            location=[{"location": build.search("Location", location_key)}],
        )

    def build_pharmacy_claim(
        record_id: str, amount: object, prescription_id: str
    ) -> dict:
        return build.claim(record_id, "a-visit", amount, "pharmacy", "a") | {
            "prescription": build.reference_to(prescription_id)
        }

    pharmacy_claims = [
        build_pharmacy_claim("p1", 2.5, "a-rx"),
        build_pharmacy_claim("p2", 9, "a-rx2"),
        build_pharmacy_claim("p3", None, "lost"),
    ]
    patient_a_records = [
        *build.patient_history("a", 10),
        build_visit_at("home"),
        build_visit_at("nowhere"),
        *pharmacy_claims,
        build.record("Goal", "goal"),
    ]
    entries = build.entry_rows(patient_a_records, "a.json") + build.entry_rows(
        build.patient_history("b", 30), "b.json"
    )
    entries += build.entry_rows(
        [build_pharmacy_claim("p2", -1, "a-rx2")], "corrected.json", loaded=1
    )

    roles = [
        build_practitioner_role("r1", "npi-1", "loc-1"),
        build_practitioner_role("r2", "unknown", "home"),
    ]
    duplicate_key_records = [
        build.record("Practitioner", "twin", identifier=build.identifiers("npi-1")),
        build.reference_records()[-1],
    ]
    reference_entries = build.entry_rows(
        build.reference_records() + roles, "1.json"
    ) + build.entry_rows(duplicate_key_records, "2.json", 1)
    files = build.valid_files("a") | {
        "again.json": build.bundle(duplicate_key_records, "batch"),
        "bad.json": "<Ã± ��",
    }
    tables = {
        "bundle_entries": entries,
        "reference_entries": reference_entries,
        "bundle_files": build.file_rows(files),
    }
    return build.write_feed(tmp_path_factory.mktemp("worked"), **tables)


# Job name -> (columns to compare, all expected rows).
JOB_RESULT_CASES = {
    "report_location_matches": ("*", [("identifier", 2), ("id", 1), (None, 1)]),
    "report_data_quality": ("*", [(4, 26, 1, 1, 0)]),
    "report_headline_measures": (
        "patients visits visit_cost_usd diagnoses prescriptions",
        [(2, 4, 40.0, 6, 4)],
    ),
    "report_patient_breakdown": (
        "category patients",
        [("female", 2), ("35-49", 2), ("M", 2)],
    ),
    "report_visits_by_year_class": ("*", [(2021, "Outpatient", 4, 4, 30.0)]),
    "report_visit_class_costs": ("*", [("Outpatient", 4, 2, 40.0, 20.0)]),
    "report_top_visit_types": ("*", [("Check-up", 4, 1)]),
    "report_top_organizations": ("ranking value", [("visits", 4.0), ("cost", 40.0)]),
    "report_top_conditions": (
        "condition patients_affected",
        [("Cough", 2), ("Sore toe", 2), ("Stress", 2)],
    ),
    "report_diagnosis_trend": (
        "chart onset_year diagnoses",
        [("onset", 2021, 2), ("status", None, 4)],
    ),
    "report_condition_age_pivot": (
        "condition patients age_35_49",
        [("Cough", 2, 2), ("Sore toe", 2, 2)],
    ),
    "report_vital_trend": ("*", [(2021, 2, 22.5)]),
    "report_vitals_by_age": (
        "gender average_value",
        [("female", 22.5), (None, 120.0), (None, 80.0)],
    ),
    "report_vital_measures": (
        "measure readings",
        [("BMI", 2), ("Systolic BP", 2), ("Diastolic BP", 2)],
    ),
    "report_claims_by_year_type": (
        "billed_year amount_usd",
        [(2021, 40.0), (None, 40.0), (2021, 10.5), (None, 10.5)],
    ),
    "report_claims_by_age_band": (
        "age_band claims patients amount_usd",
        [("35-49", 6, 2, 50.5)],
    ),
    "flatten_benefit_statements": (
        "claim_id stated_usd claimed_usd",
        [("a-claim", 10, 10), ("b-claim", 30, 30)],
    ),
    "flatten_clinical_notes": (
        "note_text note_bytes written_at",
        [("Made-up note, é.\n", 18, DEFAULT_TIMESTAMP)] * 2,
    ),
    "flatten_report_results": (
        "result_index found value_num",
        [(0, True, 22.5), (1, True, None)] * 2,
    ),
    "flatten_other_records": (
        "status subject_text",
        [("final", "Rest"), ("active", None), (None, None)] * 2,
    ),
    "flatten_practitioner_roles": (
        "role_id role_code practitioner_id organization_id location_id",
        [("r1", "gp", "twin", "clinic", "ward"), ("r2", "gp", None, "clinic", "home")],
    ),
    "pharmacy_spend_by_medicine": (
        "prescription_found medicine claims patients amount_usd",
        [
            (True, "Syrup", 1, 1, 2.5),
            (True, "Drops", 1, 1, -1.0),
            (False, None, 1, 1, None),
        ],
    ),
    "ambiguous_reference_keys": (
        "link_key route ids links",
        [("npi-1", "identifier", 2, 8), ("home", "id", 1, 1)],
    ),
    "quarantine_summary": (
        "rule_id resource_type field issues files",
        [("Q3", "Encounter", "location", 1, 1)],
    ),
    "quarantine_stricter_checks": (
        "resource_id field",
        [("a-bp", "code"), ("b-bp", "code")],
    ),
    "gold_landing_statistics": ("*", [(datetime(2022, 4, 16), 4, 26, 0.0)]),
}

# Job name -> (side output table, columns to compare, all expected rows).
STORED_TABLE_CASES = {
    "record_accounting": (
        "unknown_records",
        "file_name resource_id",
        [("a.json", "goal")],
    ),
    "quarantine_bad_files": (
        "quarantine_bad_files",
        "problem content",
        [("not_json", "<Ã± ��")],
    ),
    "profile_text_damage": ("text_damage_totals", "double_encoded", [(1,)]),
    "second_wave_run": (
        "silver_medication",
        "medication_id medicine",
        [("a-drug", "Drops"), ("b-drug", "Drops")],
    ),
}


@pytest.fixture(scope="module")
def results(spark, feed) -> dict[str, list[tuple]]:
    def run_job(name: str) -> list[tuple]:
        return collect_sorted_rows(
            JOBS[name](spark, feed).select(*JOB_RESULT_CASES[name][0].split())
        )

    return dict(
        zip(JOB_RESULT_CASES, run_in_parallel(spark, run_job, JOB_RESULT_CASES))
    )


@pytest.mark.parametrize("name", JOB_RESULT_CASES)
def test_job_returns_expected_rows(results, name):
    assert results[name] == sort_rows(JOB_RESULT_CASES[name][1])


@pytest.mark.parametrize("name", STORED_TABLE_CASES)
def test_job_writes_expected_side_output(spark, feed, tmp_path, name):
    table_name, columns, expected_rows = STORED_TABLE_CASES[name]
    JOBS[name](spark, feed, str(tmp_path))
    assert (
        collect_sorted_rows(
            TableStore(spark, str(tmp_path))
            .published()[table_name]
            .select(*columns.split())
        )
        == expected_rows
    )


def test_treatment_totals_by_name_and_by_year(spark, feed):
    by_year_df = JOBS["report_treatments_by_year"](spark, feed)
    assert collect_sorted_rows(
        by_year_df.filter("prescriptions + procedures_done + vaccines_given > 0")
    ) == [(2021, 4, 2, 2, 2)]
    assert (
        JOBS["report_top_treatments"](spark, feed).groupBy().sum("uses").first()[0] == 8
    )


def test_profile_top_codes_writes_all_code_systems(spark, feed, tmp_path):
    JOBS["profile_top_codes"](spark, feed, str(tmp_path))
    stored_rows = collect_sorted_rows(
        TableStore(spark, str(tmp_path)).published()["code_systems"]
    )
    assert ("Condition", "http://codes.example", 6, 3) in stored_rows
    assert stored_rows == collect_sorted_rows(JOBS["profile_code_systems"](spark, feed))


def test_files_to_copy_totals_match_batch_progress(spark, odd_feed, tmp_path):
    progress_df = JOBS["landing_batch_progress"](spark, odd_feed, str(tmp_path))
    files_to_copy_df = TableStore(spark, str(tmp_path)).published()["files_to_copy"]
    [totals] = collect_sorted_rows(
        progress_df.selectExpr("sum(wrong_size + missing)", "sum(bytes_to_copy)")
    )
    assert (
        collect_sorted_rows(files_to_copy_df.selectExpr("count(*)", "sum(length)"))
        == [totals]
        and min(totals) > 0
    )


def test_link_reconciliation_raises_on_count_mismatch(spark, feed, monkeypatch):
    original_broken_links = quarantine.broken_reference_links
    monkeypatch.setattr(
        quarantine,
        "broken_reference_links",
        lambda links, keys: original_broken_links(links, keys).limit(0),
    )
    with pytest.raises(audits.LinkReconciliationError, match="location"):
        JOBS["link_balance"](spark, feed)


def test_second_wave_retains_supporting_records_and_quarantines_broken_links(
    spark, tmp_path
):
    links = [
        build.reference_to("plan"),
        build.reference_to("elsewhere"),
        {"reference": "#part"},
        {"reference": "Practitioner/7"},
    ]
    links += [build.search("Location", key) for key in ("loc-1", "home", "home")]
    entries = build.entry_rows([build.record("CarePlan", "plan", goal=links)]) * 2
    entries += build.entry_rows([build.record("Patient", "elsewhere")], "other.json")
    reference_entries = build.entry_rows(build.reference_records() * 2)
    feed = build.write_feed(
        tmp_path, bundle_entries=entries, reference_entries=reference_entries
    )

    reconciliation_df = JOBS["second_wave_run"](spark, feed, f"{feed}/out")
    assert (
        collect_sorted_rows(reconciliation_df.filter("records > 0"))
        == [("CarePlan", 1, 1, 2, 1, 4, 1, 2, 1)]
        and reconciliation_df.count() == 13
    )
    tables = TableStore(spark, f"{feed}/out").published()
    link_targets = collect_sorted_rows(
        tables[second_wave.LINKS].select("link_index", "target_id")
    )
    assert link_targets == [
        (0, "plan"),
        (1, None),
        (3, None),
        (4, "ward"),
        (5, "home"),
        (6, "home"),
    ]
    issues = collect_sorted_rows(
        tables[second_wave.QUARANTINE].select("rule_id", "original_value")
    )
    assert issues == [("Q2", "urn:uuid:elsewhere"), ("Q3", "Practitioner/7")]


def test_second_wave_commits_no_tables_on_row_count_mismatch(
    spark, feed, tmp_path, monkeypatch
):
    original_medications = supporting.medications
    monkeypatch.setattr(
        supporting,
        "medications",
        lambda entries: original_medications(entries).limit(1),
    )
    with pytest.raises(second_wave.TableReconciliationError, match="Medication"):
        JOBS["second_wave_run"](spark, feed, str(tmp_path))
    assert not TableStore(spark, str(tmp_path)).latest()
