"""Predict which active customers will soon be soft-deleted, using point-in-time features from history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit

from tidemark.functions.times import MICROS_PER_DAY, instant, micros_between
from tidemark.scratch import materialize

# Prior effect size of each feature, in log odds per unit. Features are scaled by these values under a single
# ridge penalty, so weak signals contribute only when supported by many training examples.
_FEATURE_SCALES = {
    "log_revenue": 2.0,
    "log_employees": 0.1,
    "log_versions": 0.1,
    "log_idle_days": 0.05,
    "deleted_before": 0.3,
}
_INDUSTRY_SCALE, _INDUSTRY_BUCKETS = 0.25, 64
_CONVERGENCE_TOLERANCE = 1e-5


def build_labeled_features(
    history: DataFrame, cutoffs: Sequence[datetime], horizon: timedelta
) -> DataFrame:
    """Build point-in-time features and the ``deleted_soon`` label for each customer active at each cutoff (``cut``)."""
    as_of_condition = "effective_from <= cut"

    def latest_positive_expr(column: str) -> str:
        return f"max_by(CAST({column} AS DOUBLE), IF({as_of_condition} AND {column} > 0, version, NULL))"

    bucket_expr = f"pmod(hash(lower(trim(industry))), {_INDUSTRY_BUCKETS})"
    idle_micros = micros_between(
        f"max(IF({as_of_condition}, effective_from, NULL))", "cut"
    )
    within_horizon = f"{micros_between('cut', 'effective_from')} BETWEEN 1 AND {horizon // timedelta(microseconds=1)}"
    return (
        history.selectExpr(
            "*", f"explode(array({', '.join(map(instant, cutoffs))})) AS cut"
        )
        .groupBy("customer_id", "cut")
        .agg(
            expr(
                f"max_by(NOT is_deleted, IF({as_of_condition}, version, NULL)) AS live"
            ),
            expr(f"bool_or(is_deleted AND {within_horizon}) AS deleted_soon"),
            expr(f"ln({latest_positive_expr('annual_revenue')}) AS log_revenue"),
            expr(f"ln({latest_positive_expr('employee_count')}) AS log_employees"),
            expr(f"ln(count_if({as_of_condition})) AS log_versions"),
            expr(f"log1p({idle_micros} / {MICROS_PER_DAY}) AS log_idle_days"),
            expr(
                f"CAST(bool_or({as_of_condition} AND is_deleted) AS DOUBLE) AS deleted_before"
            ),
            expr(
                f"max_by({bucket_expr}, IF({as_of_condition}, version, NULL)) AS industry_bucket"
            ),
        )
        .where("live")
        .drop("live")
    )


def _scaled_feature_exprs(training_stats: Row) -> list[str]:
    """Build feature expressions that are mean-imputed, centred, clipped to three standard deviations and scaled.

    Features that are constant in the training set are dropped, as they would make the fit singular.
    """
    feature_exprs = []
    for name, scale in _FEATURE_SCALES.items():
        if stddev := training_stats[f"spread_{name}"]:
            centred_expr = f"coalesce({name} - {training_stats[f'mean_{name}']}D, 0)"
            feature_exprs.append(
                f"{scale}D * least(greatest({centred_expr}, -{3 * stddev}D), {3 * stddev}D)"
            )
    buckets = training_stats.buckets if len(training_stats.buckets) > 1 else []
    return feature_exprs + [
        f"IF(industry_bucket = {bucket}, {_INDUSTRY_SCALE}D, 0D)" for bucket in buckets
    ]


def predict_deletion_risk(
    history: DataFrame, train_at: datetime, score_at: datetime, horizon: timedelta
) -> DataFrame:
    """Fit a logistic regression on customers active at ``train_at``; predict ``risk`` for those active at ``score_at``.

    ``deleted_soon`` is the actual outcome within the horizon, included for model evaluation.
    """
    if train_at + horizon > score_at:
        raise ValueError("the training labels would look past the scored cut")
    labeled_df = materialize(
        build_labeled_features(history, [train_at, score_at], horizon)
    )
    training_df, scoring_df = (
        labeled_df.where(f"cut = {instant(cutoff)}") for cutoff in (train_at, score_at)
    )
    training_stats = training_df.selectExpr(
        "count(*) AS cases",
        "count_if(deleted_soon) AS deletions",
        "sort_array(collect_set(industry_bucket)) AS buckets",
        *[f"round(avg({name}), 6) AS mean_{name}" for name in _FEATURE_SCALES],
        *[f"round(stddev_pop({name}), 6) AS spread_{name}" for name in _FEATURE_SCALES],
    ).first()
    feature_exprs = _scaled_feature_exprs(training_stats)
    if not feature_exprs or training_stats.deletions in (0, training_stats.cases):
        base_rate = (training_stats.deletions + 1) / (training_stats.cases + 2)
        return scoring_df.select(
            "customer_id", "deleted_soon", lit(base_rate).alias("risk")
        )

    examples_df = training_df.select(
        array_to_vector(expr(f"array({', '.join(feature_exprs)})")).alias("features"),
        expr("CAST(deleted_soon AS DOUBLE) AS label"),
    )
    # With so few features, Newton's method converges in a few iterations where a gradient method needs dozens.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1 / training_stats.cases, tol=_CONVERGENCE_TOLERANCE
    )
    model = estimator.fit(examples_df)
    terms = [
        f"{weight}D * {feature}"
        for weight, feature in zip(model.coefficients.toArray(), feature_exprs)
        if weight
    ]
    log_odds = " + ".join([f"{model.intercept}D", *terms])
    return scoring_df.selectExpr(
        "customer_id", "deleted_soon", f"round(1 / (1 + exp(-({log_odds}))), 6) AS risk"
    )
