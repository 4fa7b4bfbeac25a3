"""Retrain the production model every quarter, and as soon as its live performance drops."""

from collections.abc import Container
from dataclasses import replace
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import utc_date
from holdfast.functions.literals import constant_table
from holdfast.jobs.training import fit_on_train
from holdfast.models.churn_model import ChurnModel
from holdfast.models.classifier import scored_table
from holdfast.models.dataset import Dataset, DatasetConfig, max_concurrent_fits
from holdfast.models.learners import BoostedTrees, Learner
from holdfast.models.registry import PRODUCTION, STAGING, ModelRegistry
from holdfast.operators.changes import apply_changes
from holdfast.operators.cleaning import clean, with_label
from holdfast.operators.metrics import confusion, evaluate, rate
from holdfast.operators.monitoring import monthly_performance
from holdfast.runtime import collect_bounded, truncate_lineage, run_concurrently
from holdfast.schema import KEY, LABEL

_MONTHS_PER_QUARTER = 3
_MAX_MONTHS = 1_200
_VERSION_FIELDS = """
    model_version int, as_of date, reason string, customers bigint, test_f1 double, test_roc_auc double,
    incumbent_f1 double, promoted boolean, stage string"""


class Retraining(NamedTuple):
    as_of: date
    reason: str


class _Candidate(NamedTuple):
    model: ChurnModel
    test_customers: DataFrame
    notes: dict


def find_due_retrainings(
    since: date, as_of: date, drop_months: Container[date], last_trained: date | None
) -> list[Retraining]:
    """List due retrainings, checking each month the day after it ends. ``drop_months`` holds month start dates."""
    due = []
    if last_trained is None:
        last_trained = min(since, as_of).replace(day=1)
        due.append(Retraining(last_trained, "first_model"))
    month, age_months = last_trained, 0
    while (review_date := (month + timedelta(days=31)).replace(day=1)) <= as_of:
        age_months += 1
        if month in drop_months or age_months == _MONTHS_PER_QUARTER:
            due.append(
                Retraining(
                    review_date,
                    "performance_drop" if month in drop_months else "quarterly",
                )
            )
            age_months = 0
        month = review_date
    return due


def _arrival_date_range(
    feed: DataFrame, score_log: DataFrame
) -> tuple[date | None, date | None]:
    arrival_dates = feed.select(utc_date("received_at").alias("day")).union(
        score_log.select(utc_date("logged_at"))
    )
    return arrival_dates.agg(F.min("day"), F.max("day")).first()


def _find_performance_drop_months(
    score_log: DataFrame, snapshot: DataFrame, model_name: str | None, max_drop_pct: int
) -> set[date]:
    """Return only the first month of each performance drop, so a sustained drop triggers a single retraining."""
    if model_name is None:
        (model_name,) = score_log.agg(F.mode("model_name", deterministic=True)).first()
    was_degraded = F.lag("retrain", default=False).over(
        Window.partitionBy("model_name").orderBy("month_start")
    )
    metrics = monthly_performance(
        score_log.filter(F.col("model_name") == model_name),
        clean(snapshot),
        max_drop_pct,
    )
    months = (
        metrics.withColumn("dropped", F.col("retrain") & ~was_degraded)
        .filter("dropped")
        .select("month_start")
    )
    return {
        month for (month,) in collect_bounded(months, _MAX_MONTHS, "months of scores")
    }


def _train_as_of(
    snapshot: DataFrame,
    feed: DataFrame,
    run: Retraining,
    learner: Learner,
    config: DatasetConfig,
) -> _Candidate:
    """Train on data received before ``run.as_of``. Unlabelled feed records carry no churn signal and are skipped."""
    labelled_changes = feed.filter(
        (utc_date("received_at") < run.as_of) & F.col(LABEL).isNotNull()
    )
    customers = truncate_lineage(apply_changes(snapshot, labelled_changes))
    dataset = Dataset.prepare(customers, replace(config, label=LABEL))
    classifier = fit_on_train(dataset, learner)
    scored = scored_table(classifier, dataset.split("test"))
    metrics = evaluate(scored).first()
    metadata = run._asdict() | {
        "customers": customers.count(),
        "test_f1": metrics.f1,
        "test_roc_auc": metrics.roc_auc,
    }
    return _Candidate(
        ChurnModel(dataset.preprocessing, classifier),
        customers.join(scored, KEY, "semi"),
        metadata,
    )


def _f1(model: ChurnModel, customers: DataFrame) -> float:
    return (
        confusion(model(clean(customers)).withColumnRenamed(LABEL, "churned"))
        .selectExpr(rate("f1"))
        .first()[0]
    )


def _apply_pending_stage_transitions(registry: ModelRegistry) -> None:
    """Apply the promotion decisions saved with new versions, including any left pending by an interrupted run."""
    for version in registry.describe():
        if version["stage"] is None and "promoted" in version:
            registry.move(
                version["model_version"], PRODUCTION if version["promoted"] else STAGING
            )


def retrain_when_due(
    snapshot: DataFrame,
    feed: DataFrame,
    score_log: DataFrame,
    registry: ModelRegistry,
    learner: Learner = BoostedTrees(),
    max_drop_pct: int = 5,
    as_of: date | None = None,
    model_name: str | None = None,
    config: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Backfill every retraining due by ``as_of`` and return one row per model version.

    The schedule runs from the month of the first arrival in ``feed`` or ``score_log`` to ``as_of`` (default: the last
    arrival). With no arrivals and no ``as_of``, nothing is due. A performance drop is a fall of over ``max_drop_pct``
    percent in the monthly F1 of ``model_name`` (default: the model with the most logged scores). A new version is
    promoted only if it is no worse than the production model on the new version's test set; otherwise it stays in
    staging. Reruns are idempotent.
    """
    spark = snapshot.sparkSession
    snapshot, feed = with_label(snapshot, config.label), with_label(feed, config.label)
    _apply_pending_stage_transitions(registry)
    train_dates = [
        date.fromisoformat(version["as_of"])
        for version in registry.describe()
        if "as_of" in version
    ]
    first_arrival, last_arrival = _arrival_date_range(feed, score_log)
    as_of = as_of or last_arrival
    drops = _find_performance_drop_months(score_log, snapshot, model_name, max_drop_pct)
    due = (
        find_due_retrainings(
            first_arrival or as_of, as_of, drops, max(train_dates, default=None)
        )
        if as_of
        else []
    )
    should_load_incumbent = due and PRODUCTION in registry.stages().values()
    incumbent = (
        registry.load(registry.production_version()) if should_load_incumbent else None
    )
    parallelism = (
        max_concurrent_fits(spark, int(snapshot.count() * config.train))
        if len(due) > 1
        else 1
    )
    candidates = run_concurrently(
        spark,
        lambda run: _train_as_of(snapshot, feed, run, learner, config),
        due,
        parallelism,
    )
    for model, test_customers, metadata in candidates:
        incumbent_f1 = _f1(incumbent, test_customers) if incumbent else None
        promoted = incumbent is None or metadata["test_f1"] >= incumbent_f1
        registry.register(
            model, **metadata, incumbent_f1=incumbent_f1, promoted=promoted
        )
        _apply_pending_stage_transitions(registry)
        incumbent = model if promoted else incumbent
    return constant_table(spark, registry.describe(), _VERSION_FIELDS)
