"""DuckDB SQL equivalents of the queries in :mod:`holdfast.plans.evaluation` that require no model fitting."""

from holdfast.plans.inputs_sql import HOLDOUT

SCORE_BIN = "len(list_filter(range(1, 10), lambda edge: edge / 10 < score))::INTEGER"

_RANKED = f"""
    SELECT *, rank() OVER upwards + count(*) OVER upwards AS twice_rank, avg(churned) OVER downwards AS precision_here
    FROM ({HOLDOUT})
    WINDOW upwards AS (PARTITION BY model_name, split_name ORDER BY score),
           downwards AS (PARTITION BY model_name, split_name ORDER BY score DESC)"""

_METRIC_TOTALS = f"""
    SELECT model_name, split_name, count(*) AS n_rows,
           count(*) FILTER (score > 0.5 AND churned = 1) AS tp, count(*) FILTER (score > 0.5 AND churned = 0) AS fp,
           count(*) FILTER (score <= 0.5 AND churned = 1) AS fn, count(*) FILTER (score <= 0.5 AND churned = 0) AS tn,
           sum(twice_rank * churned) - (tp + fn) * (tp + fn + 1) AS twice_wins,
           nullif(2 * (tp + fn) * (fp + tn), 0) AS twice_pairs,
           avg(precision_here) FILTER (churned = 1) AS pr_auc,
           avg(-ln(greatest(if(churned = 1, score, 1 - score), 1e-15))) AS log_loss
    FROM ({_RANKED}) GROUP BY model_name, split_name"""

EVALUATE_MODELS = f"""
    SELECT model_name, split_name, n_rows, tp, fp, fn, tn, (tp + tn) / n_rows AS accuracy,
           tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (f1 + 2 * tn / greatest(2 * tn + fp + fn, 1)) / 2 AS f1_macro,
           twice_wins / twice_pairs AS roc_auc, pr_auc, log_loss
    FROM ({_METRIC_TOTALS})"""


def _round_half_even_sql(numerator: str, denominator: str) -> str:
    """Build SQL that rounds a ratio to four decimal places using half-even rounding.

    Rounds half up in integer arithmetic, then subtracts one if an exact tie was rounded to an odd digit.
    """
    dividend = f"(20000 * ({numerator}) + {denominator})"
    divisor = f"(2 * {denominator})"
    return f"({dividend} // {divisor} - if({dividend} % {divisor} = 0, {dividend} // {divisor} % 2, 0)) / 10000"


MODEL_LEADERBOARD = f"""
    WITH shown AS (
        SELECT model_name, split_name, {_round_half_even_sql("tp + tn", "n_rows")} AS accuracy,
               {_round_half_even_sql("tp", "greatest(tp + fp, 1)")} AS "precision",
               {_round_half_even_sql("tp", "greatest(tp + fn, 1)")} AS recall,
               {_round_half_even_sql("2 * tp", "greatest(2 * tp + fp + fn, 1)")} AS f1,
               {_round_half_even_sql("twice_wins", "twice_pairs")} AS roc_auc
        FROM ({_METRIC_TOTALS})),
    placed AS (
        SELECT *, row_number() OVER (ORDER BY f1 DESC, model_name)::INTEGER AS place
        FROM shown WHERE split_name = 'val')
    SELECT model_name, place, accuracy, "precision", recall, f1, roc_auc, place = 1 AS is_winner,
           (SELECT t.f1 FROM shown t
            WHERE t.split_name = 'test' AND t.model_name = p.model_name AND place = 1) AS test_f1
    FROM placed p"""

_CURVE_POINTS = f"""
    WITH scores AS (
        SELECT model_name, split_name, score, sum(churned) AS p, sum(1 - churned) AS n FROM ({HOLDOUT}) GROUP BY ALL)
    SELECT model_name, split_name, row_number() OVER downwards AS point_no, score AS threshold,
           (sum(p) OVER downwards)::BIGINT AS tp, (sum(n) OVER downwards)::BIGINT AS fp
    FROM scores WINDOW downwards AS (PARTITION BY model_name, split_name ORDER BY score DESC)
    UNION ALL SELECT DISTINCT model_name, split_name, 0, NULL, 0, 0 FROM scores"""

ROC_CURVE = f"""
    SELECT *, fp / nullif(max(fp) OVER curve, 0) AS fpr, tp / nullif(max(tp) OVER curve, 0) AS tpr
    FROM ({_CURVE_POINTS}) WINDOW curve AS (PARTITION BY model_name, split_name)"""

PR_CURVE = f"""
    SELECT *, if(point_no = 0, 1, tp / (tp + fp)) AS "precision", tp / nullif(max(tp) OVER curve, 0) AS recall
    FROM ({_CURVE_POINTS}) WINDOW curve AS (PARTITION BY model_name, split_name)"""

CALIBRATION_CURVE = f"""
    SELECT model_name, split_name, {SCORE_BIN} AS bin_no, count(*) AS n_rows, avg(score) AS mean_score,
           avg(churned) AS churn_rate
    FROM ({HOLDOUT}) GROUP BY ALL"""

CALIBRATION_ASSESSMENT = f"""
    SELECT model_name, split_name, count(*) AS n_rows, avg(pow(score - churned, 2)) AS brier, ece,
           ece < 0.05 AS well_calibrated, avg(score) AS mean_score, stddev_pop(score) AS std_score,
           min(score) AS min_score, max(score) AS max_score
    FROM ({HOLDOUT})
    JOIN (SELECT model_name, split_name, sum(n_rows * abs(churn_rate - mean_score)) / sum(n_rows) AS ece
          FROM ({CALIBRATION_CURVE}) GROUP BY ALL) USING (model_name, split_name)
    GROUP BY ALL"""

SCORE_HISTOGRAM = f"""
    WITH ranges AS (
        SELECT model_name, split_name, churned, count(*) AS size, if(min(score) = max(score), 0.5, 0) AS padding,
               min(score) - padding AS lo, max(score) + padding AS hi, (hi - lo) / 30 AS width
        FROM ({HOLDOUT}) GROUP BY model_name, split_name, churned),
    counts AS (
        SELECT model_name, split_name, churned, least(29, floor(30 * (score - lo) / (hi - lo))) AS bin_no, count(*) AS n
        FROM ({HOLDOUT}) JOIN ranges USING (model_name, split_name, churned) GROUP BY ALL)
    SELECT model_name, split_name, churned, bin_no::INTEGER AS bin_no, lo + bin_no * width AS bin_from,
           bin_from + width AS bin_to, coalesce(n, 0) AS n_rows, n_rows / (size * width) AS density
    FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges)
    LEFT JOIN counts USING (model_name, split_name, churned, bin_no)"""

EXAMPLE_CUSTOMERS = f"""
    SELECT model_name, split_name, min(customer_id) FILTER (score > 0.8 AND churned = 1) AS high_risk,
           min(customer_id) FILTER (score < 0.2 AND churned = 0) AS low_risk,
           min(customer_id) FILTER (score > 0.4 AND score < 0.6) AS borderline
    FROM ({HOLDOUT}) GROUP BY ALL"""

_FLAGGED_SCORES = f"""
    SELECT *, (score >= 0.5)::INTEGER AS flag, avg(flag) OVER (PARTITION BY model_name) AS overall
    FROM ({HOLDOUT}) JOIN subscribers USING (customer_id) WHERE split_name = 'test'"""

ERROR_RATES_BY_GROUP = " UNION ALL ".join(
    f"""SELECT model_name, '{name}' AS dimension, coalesce({name}::VARCHAR, '(missing)') AS category,
               count(*) AS n_rows, sum(churned)::BIGINT AS churners, avg(flag) AS flagged_rate,
               avg(flag) FILTER (churned = 0) AS false_positive_rate,
               avg(1 - flag) FILTER (churned = 1) AS false_negative_rate,
               avg(flag) / nullif(max(overall), 0) AS impact_ratio
        FROM ({_FLAGGED_SCORES}) GROUP BY ALL"""
    for name in ("gender", "senior_citizen", "contract", "internet_service")
)
