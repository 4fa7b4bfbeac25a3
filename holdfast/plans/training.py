"""End-to-end model training workflows on the raw customer table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.functions.literals import constant_table, explode_literals
from holdfast.functions.scores import predicted
from holdfast.jobs import campaigns, deployment, explaining, training
from holdfast.jobs.retraining import retrain_when_due
from holdfast.models.classifier import Classifier, fit_classifiers, union_with_key
from holdfast.models.dataset import Dataset, DatasetConfig, TrainingRows
from holdfast.models.learners import (
    DEFAULT_LEARNERS,
    BoostedTrees,
    Forest,
    LeafLimitedTrees,
    Learner,
    Logistic,
)
from holdfast.models.registry import DEFAULT_MODEL_NAME, PRODUCTION, ModelRegistry
from holdfast.models.run_store import DEFAULT_EXPERIMENT, RunStore
from holdfast.models.tuning import search_space
from holdfast.operators.changes import get_latest_records
from holdfast.operators.economics import Costs
from holdfast.operators.rebalancing import STRATEGIES, count_by_class
from holdfast.plans.inputs import load_encoded_subscribers
from holdfast.runtime import new_scratch_path
from holdfast.schema import INPUTS, KEY, LABEL, SPLIT
from holdfast.sources.tables import read_subscribers, read_table

SHORT_SEARCH = 20


def _prepare_dataset(
    spark: SparkSession, data_dir: str, setup: DatasetConfig
) -> Dataset:
    return Dataset.prepare(read_subscribers(spark, data_dir), setup)


def _train(dataset: Dataset, output: str | None, learner: Learner) -> DataFrame:
    return training.train_and_score(
        dataset, learner, output or new_scratch_path(dataset.spark, learner.name)
    )


def _tune(
    dataset: Dataset, output: str | None, model_type: str, trials: int, seed: int
) -> DataFrame:
    output_dir = output or new_scratch_path(dataset.spark, "search")
    return training.tune(dataset, search_space(model_type), output_dir, trials, seed)


def train_logistic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Logistic = Logistic(),
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Fit a class-balanced logistic regression and score every customer."""
    return _train(_prepare_dataset(spark, data_dir, setup), output, learner)


def train_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Forest = Forest(),
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Fit a class-balanced random forest and score every customer."""
    return _train(_prepare_dataset(spark, data_dir, setup), output, learner)


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: BoostedTrees = BoostedTrees(),
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Fit class-weighted boosted trees, the main churn model, and score every customer."""
    return _train(_prepare_dataset(spark, data_dir, setup), output, learner)


def train_leaf_limited_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: LeafLimitedTrees = LeafLimitedTrees(),
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Fit boosted trees with a limited leaf count and a minimum leaf size, and score every customer."""
    return _train(_prepare_dataset(spark, data_dir, setup), output, learner)


def train_and_select(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learners: Sequence[Learner] = DEFAULT_LEARNERS,
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Fit one classifier per learner, select the best by validation F1, evaluate it on the test set and save it."""
    output_dir = output or new_scratch_path(spark, "selection")
    return training.train_and_select(
        _prepare_dataset(spark, data_dir, setup), output_dir, learners
    )


def compare_rebalancing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strategies: Sequence[str] = tuple(STRATEGIES),
    learner: Learner = BoostedTrees(),
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Fit the boosted model with each class imbalance strategy and flag the best one."""
    output_dir = output or new_scratch_path(spark, "rebalancing")
    return training.compare_rebalancing(
        _prepare_dataset(spark, data_dir, setup), output_dir, strategies, learner
    )


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trials: int = SHORT_SEARCH,
    seed: int = DEFAULT_SEED,
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Tune the boosted model's hyperparameters on validation F1, then test and save the best model."""
    return _tune(
        _prepare_dataset(spark, data_dir, setup),
        output,
        BoostedTrees.name,
        trials,
        seed,
    )


def tune_leaf_limited_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trials: int = SHORT_SEARCH,
    seed: int = DEFAULT_SEED,
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Tune the leaf-limited boosted model's hyperparameters, then test and save the best model."""
    return _tune(
        _prepare_dataset(spark, data_dir, setup),
        output,
        LeafLimitedTrees.name,
        trials,
        seed,
    )


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trials: int = SHORT_SEARCH,
    seed: int = DEFAULT_SEED,
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Tune the random forest's hyperparameters, then test and save the best model."""
    return _tune(
        _prepare_dataset(spark, data_dir, setup), output, Forest.name, trials, seed
    )


def train_and_calibrate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = BoostedTrees(),
    method: str = "sigmoid",
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Fit the boosted model and recalibrate it if its validation probabilities are poorly calibrated."""
    output_dir = output or new_scratch_path(spark, "calibration")
    return training.train_and_calibrate(
        _prepare_dataset(spark, data_dir, setup), output_dir, learner, method
    )


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their logistic regression coefficients on all customers; return no rows if a class is absent."""
    encoded_df = load_encoded_subscribers(spark, data_dir)
    if not all(count_by_class(encoded_df).values()):
        return constant_table(
            spark,
            [],
            "feature string, coefficient double, importance double, place int",
        )
    return Classifier.fit(Logistic(), TrainingRows.of(encoded_df)).importances(spark)


def train_and_explain(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = BoostedTrees(),
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Fit the boosted model and attribute every customer's score to the 32 features."""
    output_dir = output or new_scratch_path(spark, "explanations")
    return explaining.train_and_explain(
        _prepare_dataset(spark, data_dir, setup), output_dir, learner
    )


def compare_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learners: Sequence[Learner] = DEFAULT_LEARNERS,
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Fit four classifiers and rank the features by consensus of six importance methods."""
    output_dir = output or new_scratch_path(spark, "importance")
    return explaining.compare_feature_importance(
        _prepare_dataset(spark, data_dir, setup), output_dir, learners
    )


def train_and_choose_threshold(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    costs: Costs = Costs(),
    learner: Learner = BoostedTrees(),
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Fit the boosted model and find the contact threshold with the highest net savings."""
    output_dir = output or new_scratch_path(spark, "threshold")
    return campaigns.train_and_choose_threshold(
        _prepare_dataset(spark, data_dir, setup), output_dir, costs, learner
    )


def train_and_plan_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    costs: Costs = Costs(),
    learner: Learner = BoostedTrees(),
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Fit the boosted model and recommend cost-effective segments to target, within ``costs.budget`` if it is set."""
    raw_df = read_subscribers(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "retention")
    return campaigns.train_and_plan_retention(
        Dataset.prepare(raw_df, setup), raw_df, output_dir, costs, learner
    )


def train_and_log_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiment: str = DEFAULT_EXPERIMENT,
    learner: Learner = BoostedTrees(),
    strategy: str = "none",
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Fit a model, log the run to the store at ``output`` and return the experiment's best run."""
    store = RunStore(spark, output or new_scratch_path(spark, "runs"))
    deployment.train_and_log_run(
        _prepare_dataset(spark, data_dir, setup), store, experiment, learner, strategy
    )
    params_expr = "from_json(params, 'n_trees int, max_depth int, learning_rate double') AS settings"
    best_run_df = store.best_run(experiment).selectExpr("*", params_expr)
    return best_run_df.selectExpr(
        "run_id",
        "model_type",
        "tags.imbalance_strategy",
        "settings.*",
        "confusion.tp + confusion.fp + confusion.fn + confusion.tn AS val_rows",
        "confusion.tp + confusion.fn AS val_churners",
        "confusion.*",
        "metrics.*",
    )


def promote_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
    learner: Learner = BoostedTrees(),
    setup: DatasetConfig = DatasetConfig(),
    run_store: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Promote a new model or a tracked run's model to production at ``output``, load it by name and score the feed."""
    if (run_store is None) != (run_id is None):
        raise ValueError("A tracked run is named by run_store and run_id together")
    registry_dir = output or new_scratch_path(spark, "models")
    registry = ModelRegistry(spark, registry_dir, model_name)
    if run_id is None:
        deployment.train_and_promote(
            _prepare_dataset(spark, data_dir, setup), registry, learner
        )
    else:
        deployment.register_run(
            RunStore(spark, run_store), run_id, registry, PRODUCTION
        )
    latest_df = get_latest_records(read_table(spark, data_dir, "subscriber_feed"))
    return deployment.score_with_production(
        latest_df, registry, f"{registry_dir}/{model_name}/scored", [KEY, "update_id"]
    )


def promote_tracked_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learners: Sequence[Learner] = (Logistic(), BoostedTrees()),
    setup: DatasetConfig = DatasetConfig(),
) -> DataFrame:
    """Log one run per learner, register the models by run id, promote the best and score with every version."""
    output_dir = output or new_scratch_path(spark, "tracked")
    dataset = _prepare_dataset(spark, data_dir, setup)
    store = RunStore(spark, f"{output_dir}/runs")
    registry = ModelRegistry(spark, f"{output_dir}/models")
    models = fit_classifiers(learners, dataset.split("train")).values()
    run_ids = [
        deployment.log_training_run(dataset, model, store, DEFAULT_EXPERIMENT)
        for model in models
    ]

    splits_df = dataset.points.selectExpr(f"row_id AS {KEY}", SPLIT, LABEL)
    customers_df = (
        read_subscribers(spark, data_dir).select(KEY, *INPUTS).join(splits_df, KEY)
    )
    version_schema = "run_id string, model_type string, stage string, logged_f1 double"
    scores = {}
    for version in deployment.promote_best_run(store, run_ids, registry):
        scored_df = registry.load(version["model_version"])(customers_df)
        scores[version["model_version"]] = scored_df.select(
            KEY, explode_literals([version], version_schema), SPLIT, LABEL, "score"
        )
    return union_with_key("model_version", scores).withColumn("predicted", predicted())


def scheduled_retraining(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
    learner: Learner = BoostedTrees(),
    setup: DatasetConfig = DatasetConfig(),
    as_of: date | str | None = None,
    max_drop_pct: int = 5,
    watch: str | None = None,
) -> DataFrame:
    """Retrain quarterly and when the monitored model degrades, then version and promote the models at ``output``."""
    registry = ModelRegistry(
        spark, output or new_scratch_path(spark, "models"), model_name
    )
    feed_df, score_log_df = (
        read_table(spark, data_dir, name) for name in ("subscriber_feed", "score_log")
    )
    as_of_date = date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    snapshot_df = read_subscribers(spark, data_dir)
    return retrain_when_due(
        snapshot_df,
        feed_df,
        score_log_df,
        registry,
        learner,
        max_drop_pct,
        as_of_date,
        watch,
        setup,
    )
