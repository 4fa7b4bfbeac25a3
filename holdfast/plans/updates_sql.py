"""DuckDB SQL batch equivalents of the final results of :mod:`holdfast.plans.updates`."""

from holdfast.plans.inputs_sql import (
    CLEANED,
    CURRENT_SCORES,
    ISSUED_SCORES,
    LATEST_RECORDS,
    clean_table_sql,
    segment_sql,
    tree_margins_sql,
)

MERGE_SUBSCRIBER_FEED = f"""
    SELECT *, NULL::BIGINT AS update_id, NULL::TIMESTAMPTZ AS changed_at
    FROM subscribers ANTI JOIN subscriber_feed USING (customer_id)
    UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM ({LATEST_RECORDS})"""

RESCORE_CHANGED_CUSTOMERS = f"""
    SELECT customer_id, update_id, earlier.score AS old_score, later.score AS new_score,
           {segment_sql("old_score")} AS old_segment, {segment_sql("new_score")} AS new_segment,
           CASE WHEN old_score IS NULL THEN 'new' WHEN old_segment = new_segment THEN 'same'
                WHEN new_score > old_score THEN 'riskier' ELSE 'safer' END AS movement
    FROM ({tree_margins_sql(clean_table_sql(f"({LATEST_RECORDS})"), "customer_id, update_id")}) later
    LEFT JOIN ({tree_margins_sql(CLEANED, "customer_id")}) earlier USING (customer_id)"""

_DISTINCT_RECORDS = clean_table_sql(
    "(SELECT DISTINCT * FROM subscriber_feed WHERE customer_id IS NOT NULL)"
)

STREAM_SCORE_FEED = f"""
    SELECT update_id, customer_id, changed_at, score, (score >= 0.5)::INTEGER AS flagged,
           {segment_sql("score")} AS segment
    FROM ({tree_margins_sql(_DISTINCT_RECORDS, "update_id, customer_id, changed_at")})"""

STREAM_CURRENT_RISK = CURRENT_SCORES

STREAM_WEEKLY_SEGMENTS = f"""
    SELECT model_name, week_start, {segment_sql("score")} AS segment, count(*) AS n_scores, avg(score) AS mean_score,
           count(*) FILTER (logged_at > scored_at + INTERVAL 1 HOUR) AS n_late
    FROM ({ISSUED_SCORES}) GROUP BY ALL"""

STREAM_CRITICAL_ALERTS = f"""
    SELECT score_id, customer_id, scored_at, score,
           lag(score) OVER (PARTITION BY customer_id ORDER BY scored_at, score_id) AS previous_score
    FROM ({ISSUED_SCORES}) WHERE customer_id IS NOT NULL
    QUALIFY score >= 0.8 AND coalesce(previous_score, 0) < 0.8"""
