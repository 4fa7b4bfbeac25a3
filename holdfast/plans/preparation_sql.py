"""DuckDB SQL equivalents of the :mod:`holdfast.plans.preparation` results that do not depend on random sampling."""

from holdfast.plans.customers_sql import ENGINEER_FEATURES, with_derived_features
from holdfast.plans.inputs_sql import CLEANED, clean_table_sql
from holdfast.schema import FEATURES, TEXT_FEATURES

_CATEGORIES = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, coalesce({name}, 'nan') AS category, count(*) AS customers FROM fitted GROUP BY ALL"
    for name in TEXT_FEATURES
)

CATEGORY_CODES = f"""
    WITH fitted AS MATERIALIZED ({ENGINEER_FEATURES})
    SELECT feature, category, (rank() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS code, customers
    FROM ({_CATEGORIES})"""


def _encode_features_sql(source_sql: str, passthrough_cols: str) -> str:
    fit_exprs, transform_exprs = [], []
    for name in FEATURES:
        if name in TEXT_FEATURES:
            fit_exprs.append(
                f"{name}: list_sort(list(DISTINCT coalesce({name}, 'nan')))"
            )
            code_expr = f"coalesce(list_position(fit.{name}, coalesce({name}, 'nan')) - 1, len(fit.{name}))"
            transform_exprs.append(f"{code_expr}::INTEGER AS {name}")
        else:
            fit_exprs.append(
                f"{name}: [avg({name}), if(min({name}) = max({name}), 1, stddev_pop({name}))]"
            )
            transform_exprs.append(
                f"({name} - fit.{name}[1]) / fit.{name}[2] AS {name}"
            )
    return f"""
        SELECT {passthrough_cols}, {", ".join(transform_exprs)}
        FROM (SELECT *, (SELECT {{{", ".join(fit_exprs)}}} FROM ({ENGINEER_FEATURES})) AS fit FROM ({source_sql}))"""


FEATURE_MATRIX = _encode_features_sql(ENGINEER_FEATURES, "customer_id, churn")

ENCODE_NEW_RECORDS = _encode_features_sql(
    with_derived_features(clean_table_sql("(SELECT DISTINCT * FROM subscriber_feed)")),
    "update_id, customer_id",
)

CLASS_WEIGHTS = f"""
    SELECT customer_id, churn, if(churn = 1, (n - own) / own, 1) AS ratio_weight, n / (2 * own) AS balanced_weight
    FROM (SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY churn) AS own FROM ({CLEANED}))"""

PREPARE_SPLITS = """
    WITH quotas AS (
        SELECT count(*) AS n, count(*) FILTER (churn = 'Yes') AS p,
               floor(0.7::DOUBLE * n)::BIGINT AS t, (2 * p * t + n) // nullif(2 * n, 0) AS pt,
               (n - t) // 2 AS v, (2 * (p - pt) * v + n - t) // nullif(2 * (n - t), 0) AS pv
        FROM subscribers),
    splits AS (
        SELECT n, unnest(['train', 'val', 'test']) AS split_name, unnest([t, v, n - t - v]) AS n_rows,
               unnest([pt, pv, p - pt - pv]) AS churners
        FROM quotas)
    SELECT split_name, n_rows, 100 * n_rows / n AS share_pct, churners, n_rows - churners AS stayers,
           100 * churners / n_rows AS churn_rate_pct, var_pop(churn_rate_pct) OVER () AS rate_variance,
           if(rate_variance < 0.5, 'Good', 'Check stratification') AS quality
    FROM splits WHERE n_rows > 0"""
