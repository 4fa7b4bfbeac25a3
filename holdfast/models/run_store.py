"""File-based experiment tracking for the parameters, metrics, curves and models of training runs."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.literals import constant_table
from holdfast.models.churn_model import ChurnModel
from holdfast.operators.experiments import best_runs
from holdfast.operators.metrics import (
    CONFUSION_COLUMNS,
    METRICS,
    curve_points,
    evaluate,
    pr_curve,
    roc_curve,
)
from holdfast.runtime import truncate_lineage
from holdfast.sources.folders import (
    new_version,
    safe_subfolder,
    version_folder,
    versions,
)
from holdfast.sources.tables import write_tables

DEFAULT_EXPERIMENT = "churn_prediction"

_TOP_FEATURES = 15
_RUN_FIELDS = f"""
    run_id string, experiment string, model_type string, started_at timestamp, params string,
    tags map<string, string>, folder string,
    confusion struct<{", ".join(f"{name} bigint" for name in CONFUSION_COLUMNS)}>,
    metrics struct<{", ".join(f"{name} double" for name in METRICS)}>"""


@dataclass(frozen=True)
class RunStore:
    """An append-only store of training runs. Each experiment is a subfolder of ``root``."""

    spark: SparkSession
    root: str

    def log_run(
        self,
        experiment: str,
        model: ChurnModel,
        validation_df: DataFrame,
        tags: Mapping[str, str] | None = None,
    ) -> str:
        """Log a model and the metrics for its scored validation rows, and return the new run id.

        The first run creates the experiment. A run becomes visible only after all its tables and its model are written.
        """
        learner = model.classifier.learner
        results = evaluate(validation_df).first().asDict()
        curve_df = truncate_lineage(curve_points(validation_df))
        with new_version(self.spark, safe_subfolder(self.root, experiment)) as folder:
            record = {
                "run_id": f"{experiment}:{uuid.uuid4().hex}",
                "experiment": experiment,
                "model_type": learner.name,
                "started_at": datetime.now(UTC).isoformat(),
                "params": json.dumps(asdict(learner)),
                "tags": dict(tags or {}),
                "folder": folder,
                "confusion": {name: results[name] for name in CONFUSION_COLUMNS},
                "metrics": {name: results[name] for name in METRICS},
            }
            run_df = constant_table(self.spark, [record], _RUN_FIELDS)
            write_tables(
                folder,
                run=run_df,
                confusion_matrix=run_df.select("confusion.*"),
                roc_curve=roc_curve(curve_df),
                pr_curve=pr_curve(curve_df),
                top_features=model.classifier.importances(self.spark).filter(
                    F.col("place") <= _TOP_FEATURES
                ),
            )
            model.save(self.spark, f"{folder}/model")
        return record["run_id"]

    def runs(self, experiment: str) -> DataFrame:
        """Return one row per run. The ``folder`` column is the path to the run's tables and its ``model``."""
        root = safe_subfolder(self.root, experiment)
        run_paths = [
            f"{version_folder(root, version)}/run"
            for version in versions(self.spark, root)
        ]
        if not run_paths:
            raise LookupError(f"Experiment {experiment!r} has no runs")
        return self.spark.read.schema(_RUN_FIELDS).parquet(*run_paths)

    def run(self, run_id: str) -> Row:
        """Look up a run by its id, which is prefixed with the experiment name."""
        experiment, _, _ = run_id.rpartition(":")
        row = (
            experiment
            and self.runs(experiment).filter(F.col("run_id") == run_id).first()
        )
        if not row:
            raise LookupError(f"There is no run {run_id!r}")
        return row

    def best_run(self, experiment: str, metric: str = "f1") -> DataFrame:
        runs = self.runs(experiment)
        return runs.join(best_runs(runs, [metric]), "run_id", "semi")
