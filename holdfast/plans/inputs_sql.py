"""Shared DuckDB fragments for the reference SQL that the named queries are tested against."""

from holdfast.schema import NUMERIC_INPUTS, TEXT_INPUTS


def segment_sql(score: str) -> str:
    return f"""CASE WHEN {score} < 0.2 THEN 'Safe' WHEN {score} < 0.5 THEN 'Monitor'
                    WHEN {score} < 0.8 THEN 'At Risk' WHEN {score} <= 1 THEN 'Critical' END"""


def parse_double_sql(string_expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({string_expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                      AND isfinite(TRY_CAST({string_expr} AS DOUBLE)) THEN TRY_CAST({string_expr} AS DOUBLE) END"""


def clean_table_sql(table: str) -> str:
    monthly_charges_expr = (
        "CASE WHEN isfinite(monthly_charges) THEN monthly_charges END"
    )
    return f"""
        SELECT * REPLACE ({monthly_charges_expr} AS monthly_charges,
                          coalesce({parse_double_sql("total_charges")}, {monthly_charges_expr}) AS total_charges,
                          if(churn = 'Yes', 1, 0) AS churn)
        FROM {table}"""


def tree_margins_sql(cleaned_sql: str, key: str) -> str:
    """Build SQL that computes each cleaned record's ``margin`` and ``score`` by traversing all stored trees."""
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN r.{name}::DOUBLE" for name in NUMERIC_INPUTS
    )
    categorical_cases = " ".join(f"WHEN '{name}' THEN r.{name}" for name in TEXT_INPUTS)
    return f"""
        WITH RECURSIVE
        records AS MATERIALIZED (SELECT row_number() OVER () AS record_no, * FROM ({cleaned_sql})),
        nodes AS MATERIALIZED (
            SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true)
            FROM stored_trees),
        walk AS (
            SELECT record_no, unnest((SELECT list(tree_id) FROM stored_trees)) AS tree_id, 0 AS node_no FROM records
            UNION ALL
            SELECT record_no, tree_id,
                   if(CASE feature {numeric_cases} END < threshold OR CASE feature {categorical_cases} END = category, yes_child, no_child)
            FROM walk JOIN nodes USING (tree_id, node_no) JOIN records r USING (record_no)
            WHERE feature IS NOT NULL),
        sums AS (
            SELECT record_no, sum(leaf_value) AS total
            FROM walk JOIN nodes USING (tree_id, node_no) WHERE feature IS NULL GROUP BY ALL)
        SELECT {key}, coalesce(total, 0) AS margin, 1 / (1 + exp(-margin)) AS score
        FROM records LEFT JOIN sums USING (record_no)"""


CLEANED = clean_table_sql("subscribers")

HOLDOUT = (
    "SELECT * FROM holdout_scores WHERE score BETWEEN 0 AND 1 AND churned IN (0, 1)"
)

ISSUED_SCORES = """
    SELECT DISTINCT *, date_trunc('week', make_timestamp(epoch_us(scored_at)))::DATE AS week_start
    FROM score_log WHERE score BETWEEN 0 AND 1"""

CURRENT_SCORES = f"""
    SELECT customer_id, score_id, model_name, score, scored_at, {segment_sql("score")} AS segment
    FROM score_log WHERE score BETWEEN 0 AND 1 AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) = 1"""

SCORED = f"SELECT c.*, score, segment FROM ({CLEANED}) c JOIN ({CURRENT_SCORES}) USING (customer_id)"

LATEST_RECORDS = """
    SELECT * FROM subscriber_feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1"""

SEGMENTS = "SELECT * FROM (VALUES ('Safe', 4), ('Monitor', 3), ('At Risk', 2), ('Critical', 1)) t(segment, priority)"

REASONS = """
    CASE WHEN contract = 'Month-to-month' THEN 'Contract: Month-to-month'
         WHEN tech_support = 'No' THEN 'No Tech Support' ELSE 'Low tenure' END AS reason_1,
    if(online_security = 'No', 'No Online Security', 'High Monthly Charges') AS reason_2"""

TENURE_GROUP = """
    CASE WHEN tenure BETWEEN 0 AND 12 THEN '0-12' WHEN tenure BETWEEN 13 AND 24 THEN '13-24'
         WHEN tenure BETWEEN 25 AND 48 THEN '25-48' WHEN tenure BETWEEN 49 AND 72 THEN '49-72'
         WHEN tenure > 72 THEN '72+' END"""
