"""DuckDB SQL equivalents of the exact (non-approximate) :mod:`holdfast.plans.tracking` results."""

from holdfast.plans.evaluation_sql import SCORE_BIN
from holdfast.plans.inputs_sql import CLEANED, ISSUED_SCORES

_METRICS = [
    "accuracy",
    "precision_score",
    "recall",
    "f1",
    "f1_macro",
    "roc_auc",
    "pr_auc",
    "log_loss",
]
_METHODS = (
    "coefficients",
    "forest",
    "boosted_trees",
    "leaf_limited_trees",
    "permutation",
    "shapley",
)

BEST_RUN = f"""
    SELECT experiment, metric, run_id, metric_value, coalesce(model_type, 'unknown') AS model_type, params,
           count(*) OVER (PARTITION BY experiment, metric) AS runs_compared
    FROM (SELECT *, unnest({_METRICS}) AS metric,
                 unnest([{", ".join(f"metrics.{name}" for name in _METRICS)}]) AS metric_value
          FROM experiment_runs)
    WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY experiment, metric
        ORDER BY if(metric = 'log_loss', metric_value, -metric_value), started_at DESC, run_id) = 1"""

TUNING_REPORT = """
    SELECT study_id, count(*) OVER study AS n_trials, count(*) FILTER (usable) OVER study AS n_usable,
           if(usable, trial_number, NULL) AS best_trial_number, if(usable, objective, NULL) AS best_value,
           if(usable, params, NULL) AS best_params
    FROM (SELECT *, coalesce(trial_state = 'COMPLETE' AND isfinite(objective), false) AS usable FROM tuning_trials)
    WINDOW study AS (PARTITION BY study_id)
    QUALIFY row_number() OVER (study ORDER BY usable DESC, objective DESC, trial_number, trial_id) = 1"""

CONSENSUS_FEATURES = f"""
    WITH entries AS (
        SELECT * FROM (SELECT run_id, generate_subscripts(importances, 1) AS entry_no,
                              unnest(importances, recursive := true) FROM experiment_runs)
        WHERE feature IS NOT NULL AND isfinite(importance) AND method_name IN {_METHODS}
        QUALIFY row_number() OVER (PARTITION BY run_id, method_name, feature ORDER BY entry_no) = 1),
    numbered AS (
        SELECT *, max(importance) OVER (PARTITION BY run_id, method_name) AS peak,
               row_number() OVER (PARTITION BY run_id, method_name ORDER BY importance DESC) AS turn
        FROM entries),
    ranked AS (
        SELECT *, avg(turn) OVER (PARTITION BY run_id, method_name, importance) AS shared_rank
        FROM numbered WHERE peak > 0)
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY avg(shared_rank), feature)::INTEGER AS place,
           feature, avg(shared_rank) AS avg_rank,
           {", ".join(f"max(importance / peak) FILTER (method_name = '{name}') AS {name}" for name in _METHODS)}
    FROM ranked GROUP BY run_id, feature QUALIFY place <= 10"""

WEEKLY_SCORE_DRIFT = f"""
    WITH shares AS (
        SELECT model_name, week_start, bin_no, count(*) AS n_scores, avg(score) AS mean_score,
               (count(*) FILTER (own_bin = bin_no) + 1) / (count(*) + 10) AS part
        FROM (SELECT *, {SCORE_BIN} AS own_bin, unnest(range(10)) AS bin_no FROM ({ISSUED_SCORES})) GROUP BY ALL),
    compared AS (
        SELECT *, first_value(part) OVER weeks AS first_part, first_value(mean_score) OVER weeks AS first_mean
        FROM shares WINDOW weeks AS (PARTITION BY model_name, bin_no ORDER BY week_start))
    SELECT model_name, week_start, max(n_scores) AS n_scores, max(mean_score) AS mean_score,
           max(mean_score - first_mean) AS mean_shift, sum((part - first_part) * ln(part / first_part)) AS psi
    FROM compared GROUP BY model_name, week_start"""

MONTHLY_PERFORMANCE_CHECK = f"""
    WITH latest AS (
        SELECT *, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start
        FROM score_log JOIN ({CLEANED}) USING (customer_id) WHERE score BETWEEN 0 AND 1
        QUALIFY row_number() OVER (
            PARTITION BY model_name, month_start, customer_id ORDER BY scored_at DESC, score_id DESC) = 1),
    months AS (
        SELECT model_name, month_start, count(*) AS customers, avg(score) AS predicted_rate, avg(churn) AS actual_rate,
               2 * count(*) FILTER (score > 0.5 AND churn = 1) AS above,
               greatest(above + count(*) FILTER ((score > 0.5) != (churn = 1)), 1) AS below
        FROM latest GROUP BY model_name, month_start)
    SELECT model_name, month_start, customers, predicted_rate, actual_rate, above / below AS f1,
           first_value(above / below) OVER life AS baseline_f1,
           20 * above * first_value(below) OVER life < 19 * below * first_value(above) OVER life AS retrain
    FROM months WINDOW life AS (PARTITION BY model_name ORDER BY month_start)"""
