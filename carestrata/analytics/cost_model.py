"""Predict the expected cost of a visit to help detect billing outliers.

Visit class, type, duration and procedure count have multiplicative effects on cost, so the model is a ridge
regression on log cost. No features are derived from the visit's own claims or insurer statements.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from carestrata.analytics.costs import get_current_visits
from carestrata.datasets import Datasets
from carestrata.functions.times import minutes_between, utc_year
from carestrata.gold.views import get_latest_records
from carestrata.operators.relational import aggregate, extend, project
from carestrata.session import checkpoint
from carestrata.silver.typed import PROCEDURE
from carestrata.sources.store import TableStore, Version

log = logging.getLogger(__name__)

FIRST_HOLDOUT_YEAR = 2021
PREDICTIONS_TABLE = "visit_cost_predictions"
FEATURES = ("class_code", "visit_type", "has_length", "log_minutes", "log_procedures")

# Feature hashing bounds the model size regardless of visit type cardinality.
_NUM_HASHED_FEATURES = 512
_RIDGE_PENALTY = 0.01
# A negative duration, or one longer than a year, indicates an invalid timestamp.
_MAX_VISIT_MINUTES = 366 * 24 * 60


def build_visit_features(tables: Datasets) -> DataFrame:
    """Return encounter_id, visit_year, cost_usd and `FEATURES` for each visit with a start time and a positive cost."""
    visits = get_current_visits(tables, "class_code", "type_text", "start_at", "end_at")
    procedure_counts = aggregate(
        get_latest_records(tables, PROCEDURE, "encounter_id"),
        "encounter_id",
        procedures="count(*)",
    )
    billed_visits = visits.filter("start_at IS NOT NULL AND cost_usd > 0").join(
        procedure_counts, "encounter_id", "left"
    )
    has_valid_duration = f"(minutes BETWEEN 0 AND {_MAX_VISIT_MINUTES}) IS TRUE"
    return project(
        extend(billed_visits, minutes=minutes_between("start_at", "end_at")),
        "encounter_id",
        "cost_usd",
        visit_year=utc_year("start_at"),
        class_code="upper(trim(class_code))",
        visit_type="lower(trim(type_text))",
        has_length=has_valid_duration,
        log_minutes=f"if({has_valid_duration}, round(log1p(minutes), 1), 0)",
        log_procedures="log1p(coalesce(procedures, 0))",
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a model whose `transform` adds predicted_usd to the output of `build_visit_features`.

    Visits with identical features are first aggregated into one weighted row, which leaves the least-squares
    solution unchanged. Predictions are clipped to the training cost range and rounded to cents.
    """
    weighted_df = checkpoint(
        aggregate(
            train_df, *FEATURES, visits="double(count(*))", log_cost="avg(ln(cost_usd))"
        )
    )
    low, high = aggregate(
        weighted_df, low="min(log_cost)", high="max(log_cost)"
    ).first()
    if low == high:
        return PipelineModel([_build_usd_transformer(f"{low or 0.0!r}D")])
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LinearRegression(
        labelCol="log_cost",
        weightCol="visits",
        regParam=_RIDGE_PENALTY,
        solver="normal",
    )
    model = regression.fit(hasher.transform(weighted_df))
    return PipelineModel(
        [
            hasher,
            model,
            _build_usd_transformer(f"least(greatest(prediction, {low!r}D), {high!r}D)"),
        ]
    )


def train_and_score(
    visits: DataFrame, store: TableStore, first_holdout_year: int = FIRST_HOLDOUT_YEAR
) -> Version:
    """Train on the `build_visit_features` rows before `first_holdout_year`, then score all visits.

    The committed version contains the predictions. Its `facts` record the saved model's path and the holdout
    metrics `model_error` and `baseline_error`: the mean of |ln(predicted / cost)| for the model and for a
    baseline that always predicts the median training cost.
    """
    visits = checkpoint(
        extend(visits, held_out=f"visit_year >= {int(first_holdout_year)}")
    )
    train_df = visits.filter("NOT held_out AND cost_usd < double('inf')")
    model = fit(train_df)
    draft = store.draft()
    model_dir = f"models/v{draft.number}-{uuid.uuid4().hex[:12]}"
    model.save(f"{store.root}/{model_dir}")
    draft.replace(
        PREDICTIONS_TABLE,
        model.transform(visits).select(
            "encounter_id", "held_out", "cost_usd", "predicted_usd"
        ),
    )

    median_cost = aggregate(train_df, cost="percentile_approx(cost_usd, 0.5)").scalar()
    metrics = aggregate(
        draft[PREDICTIONS_TABLE]
        .filter("held_out")
        .withColumn("median_usd", median_cost),
        model_error="avg(abs(ln(predicted_usd / cost_usd)))",
        baseline_error="avg(abs(ln(median_usd / cost_usd)))",
    ).first()
    log.info(
        "Held-out error of the cost model: %s, against %s for the median", *metrics
    )
    return draft.commit(model=model_dir, **metrics.asDict())


def load_model(store: TableStore) -> PipelineModel:
    """Load the most recently trained model from `store` to score new loads."""
    return PipelineModel.load(f"{store.root}/{store.published().facts['model']}")


def _build_usd_transformer(log_cost_expr: str) -> SQLTransformer:
    usd_expr = f"greatest(round(exp({log_cost_expr}), 2), 0.01D)"
    return SQLTransformer(
        statement=f"SELECT *, {usd_expr} AS predicted_usd FROM __THIS__"
    )
