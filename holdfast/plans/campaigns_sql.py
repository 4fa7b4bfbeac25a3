"""DuckDB SQL equivalents of the queries in :mod:`holdfast.plans.campaigns`."""

from holdfast.plans.inputs_sql import HOLDOUT, SCORED, SEGMENTS, segment_sql
from holdfast.plans.rules_sql import RULE_POINTS

_CONFUSION_COUNTS = f"""
    SELECT model_name, split_name, threshold,
           count(*) FILTER (score >= threshold AND churned = 1) AS tp,
           count(*) FILTER (score >= threshold AND churned = 0) AS fp,
           count(*) FILTER (score < threshold AND churned = 1) AS fn,
           count(*) FILTER (score < threshold AND churned = 0) AS tn
    FROM (SELECT *, unnest(range(2, 19)) / 20 AS threshold FROM ({HOLDOUT})) GROUP BY ALL"""

_TEST_CONFUSION_COUNTS = f"SELECT *, tp + fn AS p, tp + fp + fn + tn AS n FROM ({_CONFUSION_COUNTS}) WHERE split_name = 'test'"

_UNNEST_COST_PLANS = (
    "unnest((SELECT list(cost_plans) FROM cost_plans), recursive := true)"
)

THRESHOLD_COSTS = f"""
    SELECT *, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, 500 * fn + 100 * fp AS total_cost,
           400 * tp AS potential_savings, 400 * tp - 100 * fp AS net_savings, tp + fp AS flagged,
           100 * (tp + fp) / (tp + fp + fn + tn) AS flagged_pct
    FROM ({_CONFUSION_COUNTS})"""

OPTIMAL_THRESHOLD = " UNION ALL ".join(
    f"""SELECT model_name, split_name, '{objective}' AS objective, threshold, tp, fp, fn, "precision", recall, f1,
               total_cost, net_savings, flagged_pct
        FROM ({THRESHOLD_COSTS})
        QUALIFY row_number() OVER (PARTITION BY model_name, split_name ORDER BY {objective} {order}, threshold) = 1"""
    for objective, order in (
        ("net_savings", "DESC"),
        ("total_cost", "ASC"),
        ("f1", "DESC"),
    )
)

BUSINESS_IMPACT = f"""
    SELECT model_name, tp AS caught, fn AS missed, fp AS false_alarms, 100 * (tp + fp) AS retention_cost,
           500 * tp AS saved_revenue, 500 * fn AS lost_revenue, 400 * tp - 100 * fp - 500 * fn AS model_net,
           -500 * p AS no_action_net, 500 * p - 100 * n AS contact_all_net,
           model_net - no_action_net AS gain_vs_no_action, model_net - contact_all_net AS gain_vs_contact_all,
           if(gain_vs_no_action > 0 AND gain_vs_contact_all > 0, 'model', 'other') AS best_strategy
    FROM ({_TEST_CONFUSION_COUNTS}) WHERE threshold = 0.5"""

CAMPAIGN_SCENARIOS = f"""
    SELECT model_name, scenario, contacts, retained, 100 * contacts AS spend, 500 * retained AS saved_revenue,
           500 * (p - retained) AS lost_revenue, saved_revenue - spend - lost_revenue AS net
    FROM (SELECT model_name, p, unnest(['no_action', 'blanket', 'targeted']) AS scenario,
                 unnest([0, n, tp + fp]) AS contacts, unnest([0, p // 2, tp // 2]) AS retained
          FROM ({_TEST_CONFUSION_COUNTS}) WHERE threshold = 0.5)"""

CAMPAIGN_ROI = f"""
    SELECT model_name, tp + fp AS contacts, tp // 2 AS retained,
           1000 * retained - 100 * contacts - 500 * p AS targeted_net, targeted_net + 500 * p AS gain_vs_no_action,
           targeted_net - (1000 * (p // 2) - 100 * n - 500 * p) AS gain_vs_blanket,
           100 * gain_vs_no_action / nullif(500 * p, 0) AS gain_pct, 12 * gain_vs_no_action AS annual_gain,
           100 * (500 * retained - 100 * contacts) / nullif(100 * contacts, 0) AS roi_pct
    FROM ({_TEST_CONFUSION_COUNTS}) WHERE threshold = 0.5"""

CAMPAIGN_THRESHOLD_SWEEP = f"""
    SELECT model_name, threshold, tp + fp AS contacts, tp / greatest(contacts, 1) AS "precision",
           tp / greatest(p, 1) AS recall, tp // 2 AS retained, 1000 * retained - 100 * contacts - 500 * p AS net,
           row_number() OVER (PARTITION BY model_name ORDER BY net DESC, threshold) = 1 AS is_best
    FROM ({_TEST_CONFUSION_COUNTS})"""

THRESHOLD_BY_COST_PLAN = f"""
    WITH priced AS (
        SELECT plan_id, model_name, split_name, threshold, tp + fp AS contacts, tp * success_pct // 100 AS retained,
               churn_cost * (2 * retained - tp - fn) - offer_cost * contacts AS net
        FROM (SELECT *, {_UNNEST_COST_PLANS} FROM ({_CONFUSION_COUNTS}))),
    chosen AS (
        SELECT plan_id, model_name, threshold, net AS val_net FROM priced WHERE split_name = 'val'
        QUALIFY row_number() OVER (PARTITION BY plan_id, model_name ORDER BY net DESC, threshold) = 1)
    SELECT chosen.*, contacts AS test_contacts, retained AS test_retained, net AS test_net
    FROM chosen LEFT JOIN (SELECT * FROM priced WHERE split_name = 'test') USING (plan_id, model_name, threshold)"""

RULE_RETENTION_PLAN = f"""
    SELECT segment, priority, count(points) AS customers, coalesce(avg(points) / 1000, 0) AS mean_score,
           (coalesce(sum(points), 0) // 1000)::BIGINT AS expected_churners, expected_churners // 2 AS retained,
           100 * customers AS investment, 500 * retained - investment AS savings,
           100 * savings / greatest(investment, 1) AS roi_pct, savings > 0 AS recommended
    FROM ({SEGMENTS})
    LEFT JOIN (SELECT {RULE_POINTS} AS points, {segment_sql("points / 1000")} AS segment FROM subscribers)
    USING (segment)
    GROUP BY segment, priority"""

_SEGMENT_SIZES = f"""
    SELECT segment, count(*) AS customers, floor(sum(score::DECIMAL(18, 6)))::BIGINT AS expected_churners
    FROM ({SCORED}) GROUP BY segment"""

SEGMENT_ROI = f"""
    SELECT *, expected_churners // 2 AS retained, 100 * customers AS investment,
           500 * expected_churners AS cost_no_action,
           investment + 500 * (expected_churners - retained) AS cost_with_action,
           cost_no_action - cost_with_action AS savings, 100 * savings / investment AS roi_pct,
           savings > 0 AS recommended
    FROM ({_SEGMENT_SIZES})"""

BUDGET_PLAN = f"""
    WITH RECURSIVE
    priced AS (
        SELECT *, expected_churners * success_pct // 100 AS retained, offer_cost * customers AS investment,
               churn_cost * retained - investment AS savings,
               if(investment = 0, 0, 100 * savings / investment) AS roi_pct
        FROM (SELECT *, {_UNNEST_COST_PLANS} FROM ({_SEGMENT_SIZES}) JOIN ({SEGMENTS}) USING (segment))),
    queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY roi_pct DESC, priority) AS turn
        FROM priced WHERE savings > 0),
    walk AS (
        SELECT plan_id, 0::BIGINT AS turn, false AS funded, budget AS budget_left FROM cost_plans
        UNION ALL
        SELECT q.plan_id, q.turn, coalesce(investment <= w.budget_left, true),
               w.budget_left - if(investment <= w.budget_left, investment, 0)
        FROM walk w JOIN queue q ON q.plan_id = w.plan_id AND q.turn = w.turn + 1)
    SELECT plan_id, segment, row_number() OVER (PARTITION BY plan_id ORDER BY turn)::INTEGER AS plan_order, priority,
           customers, expected_churners, retained, investment, savings, roi_pct, budget_left
    FROM walk JOIN queue USING (plan_id, turn) WHERE funded"""
