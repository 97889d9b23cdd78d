"""Tests for the visit cost model: accuracy on held-out years, data leakage and model persistence."""

from __future__ import annotations

import math
import statistics

import pytest

from carestrata.analytics import cost_model
from carestrata.catalog import datasets_from_entries
from carestrata.operators.relational import extend
from carestrata.session import checkpoint
from carestrata.sources.store import TableStore
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def visits(spark, sample_feed):
    return checkpoint(
        cost_model.build_visit_features(datasets_from_entries(spark, sample_feed))
    )


@pytest.fixture(scope="module")
def trained(spark, visits):
    return cost_model.train_and_score(visits, TableStore(spark))


def collect_predictions(predictions_df) -> list[tuple]:
    return collect_sorted_rows(predictions_df.select("encounter_id", "predicted_usd"))


def test_scores_every_dated_visit_with_positive_cost(trained, expected_of_sample):
    expected = [
        (encounter_id, year >= 2021, pytest.approx(cost))
        for encounter_id, _, year, cost in collect_sorted_rows(
            expected_of_sample["current_visit_cost"]
        )
        if year and cost and cost > 0
    ]
    assert (
        collect_sorted_rows(trained[cost_model.PREDICTIONS_TABLE].drop("predicted_usd"))
        == expected
    )


def test_model_outperforms_median_baseline_on_held_out_data(trained):
    rows = trained[cost_model.PREDICTIONS_TABLE].collect()
    median_cost = statistics.median(row.cost_usd for row in rows if not row.held_out)
    model_error = statistics.mean(
        abs(math.log(row.predicted_usd / row.cost_usd)) for row in rows if row.held_out
    )
    baseline_error = statistics.mean(
        abs(math.log(median_cost / row.cost_usd)) for row in rows if row.held_out
    )
    assert model_error < 0.6 * baseline_error
    assert trained.facts["model_error"] == pytest.approx(model_error)
    assert trained.facts["baseline_error"] == pytest.approx(baseline_error, rel=0.01)


def test_predictions_are_independent_of_held_out_costs_and_partitioning(
    spark, visits, trained
):
    perturbed_df = extend(
        visits, cost_usd="if(visit_year >= 2021, cost_usd * 100, cost_usd)"
    ).repartition(5)
    retrained = cost_model.train_and_score(perturbed_df, TableStore(spark))
    assert collect_predictions(
        retrained[cost_model.PREDICTIONS_TABLE]
    ) == collect_predictions(trained[cost_model.PREDICTIONS_TABLE])


def test_saved_model_reproduces_predictions_without_cost_column(visits, trained):
    predictions_df = cost_model.load_model(trained.store).transform(
        visits.drop("cost_usd")
    )
    assert collect_predictions(predictions_df) == collect_predictions(
        trained[cost_model.PREDICTIONS_TABLE]
    )


@pytest.mark.parametrize(
    "first_held_out_year",
    [1000, 2021, 3000],
    ids=["nothing to learn", "little", "no test set"],
)
def test_predictions_are_positive_and_finite_on_malformed_data(
    spark, odd_feed, first_held_out_year
):
    features_df = cost_model.build_visit_features(
        datasets_from_entries(spark, odd_feed)
    )
    predictions_df = cost_model.train_and_score(
        features_df, TableStore(spark), first_held_out_year
    )[cost_model.PREDICTIONS_TABLE]
    assert collect_predictions(predictions_df) and all(
        0 < predicted < math.inf for _, predicted in collect_predictions(predictions_df)
    )
