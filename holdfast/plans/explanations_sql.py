"""DuckDB SQL equivalents of stored-model scoring and linear Shapley values in :mod:`holdfast.plans.explanations`."""

from holdfast.plans.inputs_sql import CLEANED, segment_sql, tree_margins_sql
from holdfast.schema import INPUTS, NUMERIC_INPUTS

SCORE_STORED_MODEL = f"""
    SELECT *, (score > 0.5)::INTEGER AS predicted, {segment_sql("score")} AS segment
    FROM ({tree_margins_sql(CLEANED, "customer_id")})"""

_FEATURE_VALUES = " UNION ALL ".join(
    (
        f"SELECT customer_id, '{name}' AS feature, true AS is_number, {name}::DOUBLE AS number, NULL AS text FROM c"
        if name in NUMERIC_INPUTS
        else f"SELECT customer_id, '{name}' AS feature, false AS is_number, NULL AS number, {name} AS text FROM c"
    )
    for name in INPUTS
)

SHAPLEY_LINEAR = f"""
    WITH c AS MATERIALIZED ({CLEANED}),
    terms AS MATERIALIZED (
        SELECT customer_id, feature, term_id, weight, if(is_number, number, if(text = category, 1, 0)) AS amount,
               coalesce(avg(amount) OVER (PARTITION BY term_id), 0) AS mean
        FROM ({_FEATURE_VALUES}) LEFT JOIN stored_weights USING (feature))
    SELECT customer_id, feature, coalesce(sum(weight * (amount - mean)), 0) AS phi,
           (SELECT coalesce(sum(weight), 0) FROM stored_weights WHERE feature = 'intercept')
           + (SELECT coalesce(sum(weight * mean), 0) FROM (SELECT DISTINCT term_id, weight, mean FROM terms))
           AS base_value
    FROM terms GROUP BY customer_id, feature"""
