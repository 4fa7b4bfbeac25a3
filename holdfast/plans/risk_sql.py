"""DuckDB SQL equivalents of the exact (non-approximate) :mod:`holdfast.plans.risk` results."""

from holdfast.plans.inputs_sql import CLEANED, CURRENT_SCORES, REASONS, SCORED, SEGMENTS

ATTACH_SCORES = f"""
    SELECT s.*, score_id, model_name, score, scored_at, (score >= 0.5)::INTEGER AS flagged, segment, priority
    FROM subscribers s JOIN ({CURRENT_SCORES}) USING (customer_id) JOIN ({SEGMENTS}) USING (segment)"""

EXECUTIVE_SUMMARY = f"""
    SELECT count(*) AS customers, count(*) FILTER (churn = 1) AS churners, 100 * avg(churn) AS churn_rate_pct,
           100 * avg(churn) FILTER (contract = 'Month-to-month') AS monthly_churn_pct,
           100 * avg(churn) FILTER (contract = 'One year') AS one_year_churn_pct,
           100 * avg(churn) FILTER (contract = 'Two year') AS two_year_churn_pct,
           count(*) FILTER (segment = 'Safe') AS n_safe, count(*) FILTER (segment = 'Monitor') AS n_monitor,
           count(*) FILTER (segment = 'At Risk') AS n_at_risk, count(*) FILTER (segment = 'Critical') AS n_critical,
           count(*) FILTER (score IS NULL) AS n_unscored
    FROM ({CLEANED}) LEFT JOIN ({CURRENT_SCORES}) USING (customer_id)"""

CUSTOM_RISK_SEGMENTS = f"""
    SELECT customer_id, s.scheme, score, band_id, b.segment, priority
    FROM (SELECT customer_id, score, unnest((SELECT list(DISTINCT scheme) FROM risk_bands)) AS scheme FROM ({SCORED})) s
    LEFT JOIN risk_bands b ON b.scheme = s.scheme AND score >= score_from AND (score < score_to OR score_to = 1)
    QUALIFY row_number() OVER (PARTITION BY customer_id, s.scheme ORDER BY band_id DESC) = 1"""

SEGMENT_SUMMARY = f"""
    SELECT band_id, b.scheme, b.segment, b.priority, advice, count(score) AS customers,
           100 * count(score) / greatest((SELECT count(*) FROM ({SCORED})), 1) AS share_pct,
           coalesce(avg(score), 0) AS mean_score
    FROM risk_bands b LEFT JOIN ({CUSTOM_RISK_SEGMENTS}) USING (band_id)
    GROUP BY band_id, b.scheme, b.segment, b.priority, advice"""

SEGMENT_PROFILE = f"""
    SELECT segment, count(*) AS customers, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
           avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score,
           avg(tenure) AS tenure_mean, median(tenure) AS tenure_median,
           avg(monthly_charges) AS monthly_mean, median(monthly_charges) AS monthly_median,
           avg(total_charges) AS total_mean, median(total_charges) AS total_median
    FROM ({SCORED}) GROUP BY segment"""

SEGMENT_CONTRACT_MIX = f"""
    WITH known AS MATERIALIZED (SELECT segment, contract FROM ({SCORED}) WHERE contract IS NOT NULL),
    pairs AS (
        SELECT segment, count(*) AS size, unnest((SELECT list(DISTINCT contract) FROM known)) AS contract
        FROM known GROUP BY segment)
    SELECT segment, contract, coalesce(n, 0) AS customers, customers / size AS "share"
    FROM pairs LEFT JOIN (SELECT *, count(*) AS n FROM known GROUP BY ALL) USING (segment, contract)"""

RISK_RANKING = f"""
    SELECT customer_id, score, row_number() OVER (ORDER BY score DESC, customer_id) AS risk_rank, segment
    FROM ({SCORED})"""

TOP_RISK_CUSTOMERS = f"""
    SELECT risk_rank::INTEGER AS risk_rank, score, segment, c.*
    FROM ({RISK_RANKING}) JOIN ({CLEANED}) c USING (customer_id) WHERE risk_rank <= 100"""

_COHORT = f"""
    SELECT * FROM ({SCORED})
    WHERE score >= 0.5 AND contract IN ('Month-to-month', 'One year', 'Two year') AND tenure BETWEEN 0 AND 72"""

COHORT_KPIS = f"""
    SELECT count(*) AS customers, 100 * avg(score) AS mean_risk_pct, count(*) FILTER (score >= 0.8) AS n_critical,
           count(*) FILTER (contract = 'Month-to-month') AS n_month_to_month
    FROM ({_COHORT})"""

RISK_EXPLORER_LISTING = f"""
    SELECT row_number() OVER (ORDER BY score DESC, customer_id)::INTEGER AS place, customer_id, score, segment,
           contract, tenure, monthly_charges, tech_support, online_security, {REASONS}
    FROM ({_COHORT}) QUALIFY place <= 100"""

CUSTOMER_LOOKUP = f"""
    SELECT request_id, r.customer_id, c.customer_id IS NOT NULL AS found, score, segment, contract, tenure,
           monthly_charges
    FROM lookup_requests r
    LEFT JOIN ({CLEANED}) c ON c.customer_id = r.customer_id
    LEFT JOIN ({CURRENT_SCORES}) s ON s.customer_id = c.customer_id"""
