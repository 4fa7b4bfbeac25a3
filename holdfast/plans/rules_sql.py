"""DuckDB SQL equivalents of the :mod:`holdfast.plans.rules` results."""

from holdfast.plans.inputs_sql import CLEANED, REASONS, segment_sql, tree_margins_sql

_SHARED_POINTS = """300 + CASE contract WHEN 'Month-to-month' THEN 250 WHEN 'Two year' THEN -150 ELSE 0 END
    + if(tech_support = 'No', 100, 0) + if(online_security = 'No', 80, 0)"""

RULE_POINTS = f"""if(tenure IS NULL, NULL, least(980, greatest(20, {_SHARED_POINTS} - 4 * tenure::BIGINT
    + if(isfinite(monthly_charges) AND monthly_charges > 70, 50, 0)
    + CASE internet_service WHEN 'Fiber optic' THEN 50 WHEN 'No' THEN -100 ELSE 0 END
    + CASE WHEN payment_method = 'Electronic check' THEN 50 WHEN payment_method ILIKE '%automatic%' THEN -50 ELSE 0 END
    + if(paperless_billing = 'Yes', 30, 0))))"""

_OFFERS = {
    "two_year": "'Two year' AS contract",
    "one_year": "'One year' AS contract",
    "add_support": "'Yes' AS tech_support",
    "add_security": "'Yes' AS online_security",
    "auto_card": "'Credit card (automatic)' AS payment_method",
}
_SCENARIOS = _OFFERS | {
    "month_to_month": "'Month-to-month' AS contract",
    "auto_bank": "'Bank transfer (automatic)' AS payment_method",
}


def _apply_scenarios_sql(scenarios: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT * REPLACE ({replace_expr}), '{name}' AS scenario, {index} AS scenario_no FROM ({CLEANED})"
        for index, (name, replace_expr) in enumerate(scenarios.items())
    )


RULE_SCORE = f"SELECT customer_id, {RULE_POINTS} / 1000 AS score, {segment_sql('score')} AS segment FROM subscribers"

RULE_REASONS = f"""
    SELECT customer_id,
           if(tenure IS NULL, NULL, least(980, greatest(20, {_SHARED_POINTS} - 3 * tenure::BIGINT))) / 1000
           AS basic_score,
           {REASONS},
           if(contract = 'Month-to-month', 0.25, -0.15)::DOUBLE AS contract_impact,
           (-0.01 * tenure)::DOUBLE AS tenure_impact,
           if(tech_support = 'No', 0.10, -0.05)::DOUBLE AS support_impact,
           if(online_security = 'No', 0.08, -0.03)::DOUBLE AS security_impact,
           if(internet_service = 'Fiber optic', 0.05, -0.02)::DOUBLE AS internet_impact
    FROM subscribers"""

RECOMMENDED_ACTIONS = """
    SELECT customer_id, 1 AS action_no, 'contract_upgrade' AS action_name FROM subscribers
    WHERE contract = 'Month-to-month'
    UNION ALL SELECT customer_id, 2, 'add_tech_support' FROM subscribers WHERE tech_support = 'No'
    UNION ALL SELECT customer_id, 3, 'add_online_security' FROM subscribers WHERE online_security = 'No'
    UNION ALL SELECT customer_id, 4, 'early_engagement' FROM subscribers WHERE tenure < 12"""


def _rescore_scenarios_sql(scenarios: dict[str, str]) -> str:
    return f"""
        SELECT customer_id, scenario, scenario_no, points, {RULE_POINTS} AS new_points
        FROM ({_apply_scenarios_sql(scenarios)})
        JOIN (SELECT customer_id, {RULE_POINTS} AS points FROM subscribers) USING (customer_id)
        WHERE tenure IS NOT NULL"""


WHAT_IF_SCENARIOS = f"""
    SELECT customer_id, scenario, points / 1000 AS score, new_points / 1000 AS new_score,
           (new_points - points) / 10 AS change_points
    FROM ({_rescore_scenarios_sql(_SCENARIOS)})"""

BEST_INTERVENTION = f"""
    SELECT customer_id, points / 1000 AS score, if(points - new_points > 10, scenario, 'none') AS intervention,
           if(points - new_points > 10, new_points, points) / 1000 AS new_score,
           if(points - new_points > 10, points - new_points, 0) / 1000 AS reduction
    FROM ({_rescore_scenarios_sql(_OFFERS)})
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY new_points, scenario_no) = 1"""

INTERVENTION_MIX_BY_SEGMENT = f"""
    WITH offered AS (
        SELECT customer_id, scenario, scenario_no, present.score, present.score - changed.score AS gain,
               max(gain) OVER (PARTITION BY customer_id) AS best_gain
        FROM ({tree_margins_sql(_apply_scenarios_sql(_OFFERS), "customer_id, scenario, scenario_no")}) changed
        JOIN ({tree_margins_sql(CLEANED, "customer_id")}) present USING (customer_id)),
    chosen AS (
        SELECT score, if(gain > 0.01, scenario, 'none') AS intervention, if(gain > 0.01, gain, 0) AS reduction
        FROM offered WHERE gain >= best_gain - 1e-12
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scenario_no) = 1)
    SELECT {segment_sql("score")} AS segment, intervention, count(*) AS customers, avg(score) AS mean_score,
           avg(score - reduction) AS mean_new_score, sum(reduction) AS churn_avoided
    FROM chosen GROUP BY ALL"""
