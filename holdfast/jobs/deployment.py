"""Track, promote and apply models."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.scores import Scorer, predicted, segment
from holdfast.jobs.training import fit_on_train
from holdfast.models.churn_model import ChurnModel
from holdfast.models.classifier import Classifier, scored_table
from holdfast.models.dataset import Dataset, TrainingRows
from holdfast.models.learners import BoostedTrees, Learner
from holdfast.models.registry import PRODUCTION, STAGING, ModelRegistry
from holdfast.models.run_store import DEFAULT_EXPERIMENT, RunStore
from holdfast.operators.changes import (
    FEED_ORDER,
    snapshot_to_feed_records,
    get_latest_records,
    segment_movements,
)
from holdfast.operators.cleaning import clean
from holdfast.operators.rebalancing import rebalance
from holdfast.schema import KEY
from holdfast.sources.stored_tables import KeyedTable
from holdfast.sources.tables import publish


def train_and_log_run(
    dataset: Dataset,
    store: RunStore,
    experiment: str = DEFAULT_EXPERIMENT,
    learner: Learner = BoostedTrees(),
    strategy: str = "none",
) -> str:
    """Fit a model with a rebalancing strategy, log it as a run of ``experiment`` and return the run ID."""
    train_df, weighting = rebalance(dataset.split("train"), strategy, dataset.seed)
    classifier = Classifier.fit(
        replace(learner, weighting=weighting), TrainingRows.of(train_df)
    )
    return log_training_run(
        dataset, classifier, store, experiment, imbalance_strategy=strategy
    )


def log_training_run(
    dataset: Dataset,
    classifier: Classifier,
    store: RunStore,
    experiment: str,
    **tags: str,
) -> str:
    """Log a fitted classifier with its preprocessing and validation results, and return the run ID."""
    model = ChurnModel(dataset.preprocessing, classifier)
    val_scores = scored_table(classifier, dataset.split("val"))
    return store.log_run(experiment, model, val_scores, tags)


def register_run(
    store: RunStore, run_id: str, registry: ModelRegistry, stage: str = STAGING
) -> int:
    """Register a tracked run's model in ``stage`` and return the new version number. Needs no training data."""
    run = store.run(run_id)
    model = ChurnModel.load(store.spark, f"{run.folder}/model")
    version = registry.register(
        model, run_id=run_id, model_type=run.model_type, logged_f1=run.metrics.f1
    )
    registry.move(version, stage)
    return version


def promote_best_run(
    store: RunStore, run_ids: Sequence[str], registry: ModelRegistry
) -> list[dict]:
    """Register the runs in order, promote the best by F1 (the last on a tie) and return the new versions' metadata."""
    results = [
        (store.run(run_id).metrics.f1, register_run(store, run_id, registry))
        for run_id in run_ids
    ]
    registry.move(max(results)[1], PRODUCTION)
    return [
        entry
        for entry in registry.describe()
        if entry["model_version"] in {version for _, version in results}
    ]


def train_and_promote(
    dataset: Dataset, registry: ModelRegistry, learner: Learner = BoostedTrees()
) -> int:
    """Fit a model, promote it to production and return its version number."""
    version = registry.register(
        ChurnModel(dataset.preprocessing, fit_on_train(dataset, learner))
    )
    registry.move(version, PRODUCTION)
    return version


def score_with_production(
    records: DataFrame,
    registry: ModelRegistry,
    output: str,
    keep_cols: Sequence[str] = (KEY,),
) -> DataFrame:
    """Score raw records with the production model and write ``scores``. Needs no training data."""
    version = registry.production_version()
    scores = registry.load(version)(records).selectExpr(
        *keep_cols, f"{version} AS model_version", "score"
    )
    return publish(output, scores=scores.withColumn("predicted", predicted()))["scores"]


def score_table(spark: SparkSession, store_path: str) -> KeyedTable:
    """Return the stored table of each customer's current score, its source record's version and the snapshot score."""
    schema = f"{KEY} string, score double, segment string, changed_at timestamp, update_id bigint, old_score double"
    return KeyedTable(spark, f"{store_path}/scores", schema, [KEY], newer_by=FEED_ORDER)


def rescore_changed(
    snapshot: DataFrame, feed: DataFrame, scorer: Scorer, store_path: str
) -> DataFrame:
    """Upsert scores for the customers in ``feed`` and return their segment movements since ``snapshot``.

    The first run initialises the score table from the snapshot. After that, only newer records are scored.
    """

    def score_records(records: DataFrame, old_score_col: str) -> DataFrame:
        scored = scorer(clean(records)).withColumns(
            {"segment": segment(), "old_score": F.col(old_score_col)}
        )
        return scored.select(KEY, "score", "segment", *FEED_ORDER, "old_score")

    table = score_table(snapshot.sparkSession, store_path)
    table.start_from(score_records(snapshot_to_feed_records(snapshot), "score"))
    stored = table.read().select(
        KEY, F.struct(*FEED_ORDER).alias("_stored"), "old_score"
    )
    is_newer = F.coalesce(F.struct(*FEED_ORDER) > F.col("_stored"), F.lit(True))
    table.upsert(
        score_records(
            get_latest_records(feed).join(stored, KEY, "left").filter(is_newer),
            "old_score",
        )
    )
    return segment_movements(
        table.read().join(feed.select(KEY).distinct(), KEY, "semi")
    )
