"""Tests for measures, filters and report parameters."""

from __future__ import annotations

import pytest

from carestrata.cli import main
from carestrata.reports import pages
from carestrata.reports.measures import chart
from tests import builders as build
from tests.comparison import sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def tables(spark):
    emergency_fields = {
        "class": {"code": "EMER"},
        "period": {"start": "2019"},
        "type": [build.codeable_concept("2", "Fall")],
    }
    visits = [
        build.visit("fall", "a", **emergency_fields),
        build.visit("stranger", "nobody", **{"class": None}),
    ]
    return build.create_datasets(
        spark,
        build.patient_history("a", 10)
        + build.patient_history("b", 30)
        + visits
        + build.reference_records(),
    )


def test_keeps_fact_rows_without_matching_patient(tables):
    by_gender_df = chart(
        tables, ["visits", "patients_with_visits", "average_cost_per_visit"], ["gender"]
    )
    assert collect_sorted_rows(by_gender_df) == sort_rows(
        [("female", 3, 2, 20.0), (None, 1, 1, None)]
    )


def test_filters_on_fact_and_dimension_columns(tables):
    assert collect_sorted_rows(
        chart(tables, ["visits"], only={"age_band": ["35-49"], "visit_year": [2021]})
    ) == [(2,)]
    non_outpatient_df = chart(
        tables, ["visits"], ["visit_class"], without={"visit_class": ["Outpatient"]}
    )
    assert collect_sorted_rows(non_outpatient_df) == sort_rows(
        [("Emergency", 1), (None, 1)]
    )


def test_top_n_keeps_all_rows_for_top_values(tables):
    top_df = chart(tables, ["visits"], ["visit_type", "visit_class"], top=1)
    assert collect_sorted_rows(top_df) == sort_rows(
        [("Check-up", "Outpatient", 2), ("Check-up", None, 1)]
    )


def test_different_measures_are_never_averaged_together(tables):
    for group_by in (["measure_group"], ["measure_group", "gender"]):
        averages_df = chart(tables, ["average_value"], group_by).drop("gender")
        assert collect_sorted_rows(averages_df) == [("Body", 22.5), ("Heart", None)]


def test_reports_accept_year_and_measure_parameters(tables):
    assert collect_sorted_rows(pages.top_visit_types(tables, year=2019)) == [
        ("Fall", 1, 1)
    ]
    expected_organizations = [
        ("cost", "Test Clinic", 40.0, 1),
        ("visits", "Test Clinic", 1.0, 1),
    ]
    assert (
        collect_sorted_rows(pages.top_organizations(tables, year=2019))
        == expected_organizations
    )
    assert collect_sorted_rows(pages.vital_trend(tables, "Diastolic BP")) == [
        (2021, 2, 80.0)
    ]


def test_every_report_has_a_display_order(tables):
    for name in pages.REPORTS.keys() - {"data_quality"}:
        assert pages.get_sorted_report(name, tables).columns
    sorted_rows = pages.get_sorted_report("visit_class_costs", tables).collect()
    assert [row.visit_class for row in sorted_rows] == ["Outpatient", None, "Emergency"]


def test_rejects_invalid_requests(tables, empty_feed):
    with pytest.raises(ValueError, match="exactly one fact"):
        chart(tables, ["visits", "claims"])
    with pytest.raises(ValueError, match="Unknown measure"):
        pages.vital_trend(tables, "Shoe size")
    with pytest.raises(SystemExit, match="does not take: year"):
        main(["job", "silver_claim", "--data", empty_feed, "--year", "2020"])
