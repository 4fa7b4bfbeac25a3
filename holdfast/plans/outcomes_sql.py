"""DuckDB SQL equivalents of the queries in :mod:`holdfast.plans.outcomes`."""

from holdfast.plans.inputs_sql import CLEANED, SCORED, segment_sql

_FIRST_CONTACTS = """
    SELECT *, coalesce(outcome IN ('stayed', 'left'), false) AS decided FROM campaign_contacts
    WHERE customer_id IS NOT NULL AND offer IS NOT NULL AND is_control IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY customer_id, offer ORDER BY contacted_at, contact_id) = 1"""

_GROUP_SIZES = """
    count(*) FILTER (decided AND is_control = 0) AS treated,
    count(*) FILTER (decided AND is_control = 1) AS controls,
    count(*) FILTER (outcome = 'left' AND is_control = 0) AS treated_left,
    count(*) FILTER (outcome = 'left' AND is_control = 1) AS controls_left"""

CAMPAIGN_OUTCOMES = f"""
    WITH sizes AS (SELECT offer, count(*) FILTER (NOT decided) AS pending, {_GROUP_SIZES} FROM ({_FIRST_CONTACTS}) GROUP BY 1),
    rates AS (
        SELECT *, treated_left / nullif(treated, 0) AS t, controls_left / nullif(controls, 0) AS c,
               1.96 * sqrt(t * (1 - t) / treated + c * (1 - c) / controls) AS margin
        FROM sizes)
    SELECT * EXCLUDE (t, c, margin), t AS treated_rate, c AS control_rate, c - t AS uplift,
           uplift - margin AS uplift_low, uplift + margin AS uplift_high, uplift / nullif(c, 0) AS success_rate,
           treated * (500 * uplift - 100) AS savings, treated * (250 * c - 100) AS assumed_savings
    FROM rates"""

PLAN_NEXT_CAMPAIGN = f"""
    WITH placed AS (
        SELECT e.*, {segment_sql("score")} AS segment
        FROM ({_FIRST_CONTACTS}) e JOIN score_log s ON s.customer_id = e.customer_id AND scored_at <= contacted_at
        WHERE decided AND score BETWEEN 0 AND 1
        QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY scored_at DESC, score_id DESC) = 1),
    best AS (
        SELECT segment, offer AS best_offer,
               (controls_left * treated - treated_left * controls) / (treated * controls) AS uplift
        FROM (SELECT segment, offer, {_GROUP_SIZES} FROM placed GROUP BY 1, 2)
        WHERE treated >= 20 AND controls >= 20
        QUALIFY row_number() OVER (PARTITION BY segment ORDER BY uplift DESC, offer) = 1)
    SELECT customer_id, score, segment, best_offer, uplift, 500 * uplift - 100 AS expected_savings,
           coalesce(uplift > 1 / 5, false) AS contact
    FROM ({SCORED}) ANTI JOIN cancellations USING (customer_id) LEFT JOIN best USING (segment)"""

CUSTOMER_LIFETIME_VALUE = f"""
    WITH used AS (SELECT * FROM ({CLEANED}) WHERE tenure >= 0),
    hazards AS (
        SELECT contract, tenure, sum(churn) / sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC) AS hazard
        FROM used GROUP BY 1, 2),
    chances AS (
        SELECT c.*, product(1 - coalesce(hazard, 0)) OVER (PARTITION BY customer_id ORDER BY ahead) AS chance
        FROM (SELECT *, unnest(range(1, 37)) AS ahead FROM used WHERE churn = 0) c
        LEFT JOIN hazards h ON h.contract IS NOT DISTINCT FROM c.contract AND h.tenure = c.tenure + ahead)
    SELECT customer_id, contract, tenure, max(chance) FILTER (ahead = 12) AS stay_12_months,
           sum(chance) AS expected_months, max(monthly_charges) * sum(chance) AS lifetime_value
    FROM chances GROUP BY 1, 2, 3"""

EARLY_WARNING_BACKTEST = """
    WITH leavers AS (
        SELECT customer_id, min(churned_at) AS left_at FROM cancellations WHERE customer_id IS NOT NULL GROUP BY 1),
    seen AS (
        SELECT model_name, customer_id, left_at, min(logged_at) FILTER (score >= 0.5) AS warned_at
        FROM score_log LEFT JOIN leavers USING (customer_id)
        WHERE customer_id IS NOT NULL AND score BETWEEN 0 AND 1 AND (left_at IS NULL OR logged_at < left_at)
        GROUP BY 1, 2, 3),
    leads AS (SELECT *, (epoch_us(left_at) - epoch_us(warned_at)) / 86400e6 AS days FROM seen)
    SELECT model_name, count(left_at) AS leavers, count(*) - count(left_at) AS stayers, count(days) AS warned_leavers,
           count(warned_at) - count(days) AS warned_stayers,
           (SELECT count(*) FROM leavers) - count(left_at) AS unscored_leavers,
           count(days) / nullif(count(left_at), 0) AS recall, count(days) / nullif(count(warned_at), 0) AS precision,
           avg(days) AS mean_lead_days, median(days) AS median_lead_days
    FROM leads GROUP BY 1"""

ACCOUNT_HISTORY_FEATURES = """
    WITH records AS (
        SELECT customer_id, update_id, changed_at, payment_method,
               list_position(['Month-to-month', 'One year', 'Two year'], contract) AS term,
               if(isfinite(monthly_charges), monthly_charges, NULL) AS charge,
               if(charge IS NULL, NULL, floor(epoch_us(changed_at) / 86400e6)) AS day
        FROM (SELECT * FROM subscribers UNION BY NAME SELECT * FROM subscriber_feed) WHERE customer_id IS NOT NULL),
    steps AS (
        SELECT *, term - lag(term IGNORE NULLS) OVER history AS move,
               payment_method != lag(payment_method IGNORE NULLS) OVER history AS switched,
               charge - lag(charge IGNORE NULLS) OVER history AS rise
        FROM records WINDOW history AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST, update_id))
    SELECT customer_id, count(update_id) AS n_updates, max(changed_at) AS last_changed_at,
           count(*) FILTER (move > 0) AS contract_upgrades, count(*) FILTER (move < 0) AS contract_downgrades,
           count(*) FILTER (switched) AS payment_changes, count(*) FILTER (rise > 0) AS price_rises,
           if(count(charge) > 0, coalesce(sum(rise), 0), NULL) AS charge_change,
           if(count(DISTINCT day) > 1, 30 * regr_slope(charge, day), NULL) AS charge_trend
    FROM steps GROUP BY 1"""
