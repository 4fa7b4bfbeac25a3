"""DuckDB SQL equivalents of the queries in :mod:`holdfast.plans.customers`."""

from holdfast.plans.inputs_sql import CLEANED, TENURE_GROUP, parse_double_sql
from holdfast.schema import SUBSCRIBER_COLUMNS, SUBSCRIBER_TYPES

_FILES = r"""
    SELECT *, string_split_regex(regexp_replace(coalesce(body, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM export_files"""


def _split_fields_sql(line: str) -> str:
    return rf"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1),
        lambda f: if(f LIKE '"%', replace(regexp_replace(f, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), f))"""


def _cast_field_sql(name: str) -> str:
    string_expr = f"nullif(fields[list_position(names, '{name}')], '')"
    int_expr = f"if(regexp_full_match({string_expr}, ' *[+-]?[0-9]+ *'), TRY_CAST({string_expr} AS INTEGER), NULL)"
    return {
        "string": string_expr,
        "int": int_expr,
        "double": parse_double_sql(string_expr),
    }[SUBSCRIBER_TYPES[name]]


_FILES_WITH_HEADERS = f"SELECT *, if(lines[1] = '', [], {_split_fields_sql('lines[1]')}) AS names FROM ({_FILES})"

_VALIDATED_LINES = f"""
    SELECT *, {_split_fields_sql("line")} AS fields,
           CASE WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*")?([^",][^,]*)?,)*') THEN 'unclosed_quote'
                WHEN len(fields) != len(names) THEN 'wrong_field_count'
                WHEN {_cast_field_sql("customer_id")} IS NULL THEN 'no_customer_id' END AS reason
    FROM (SELECT file_id, file_name, names, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
          FROM ({_FILES_WITH_HEADERS}))
    WHERE line_no > 1 AND line != ''"""

INGEST_EXPORTS = f"""
    SELECT file_id, line_no, {", ".join(f"{_cast_field_sql(name)} AS {name}" for name in SUBSCRIBER_COLUMNS)}
    FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"""

REJECTED_EXPORT_LINES = f"""
    SELECT file_id, file_name, line_no, reason, line FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"""

VALIDATE_EXPORTS = f"""
    SELECT file_id, len(list_filter(lines[2:], lambda line: line != '')) AS n_rows,
           expected_rows IS NULL OR n_rows = expected_rows AS row_count_ok,
           coalesce(array_to_string(missing, ','), '') AS missing_columns,
           coalesce(array_to_string(extra, ','), '') AS extra_columns,
           list_contains(names, 'churn') AS has_label, list_contains(names, 'customer_id') AS has_id,
           row_count_ok AND len(missing) = 0 AND len(extra) = 0 AS is_valid
    FROM (SELECT *, list_sort(list_filter(expected, lambda name: NOT list_contains(names, name))) AS missing,
                 list_sort(list_distinct(list_filter(names, lambda name: NOT list_contains(expected, name)))) AS extra
          FROM (SELECT *, {list(SUBSCRIBER_COLUMNS)} AS expected FROM ({_FILES_WITH_HEADERS})))"""

CLEAN_SUBSCRIBERS = CLEANED

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{dtype}' AS type_name, count(*) AS n_rows,
               count(*) FILTER ({name} IS NULL OR {f"isnan({name})" if dtype == "double" else "false"}) AS n_missing
        FROM subscribers"""
    for ordinal, (name, dtype) in enumerate(SUBSCRIBER_TYPES.items(), start=1)
)

LABEL_DISTRIBUTION = """
    SELECT churn AS label_value, count(*) AS customers,
           (SELECT avg(if(churn = 'Yes', 1, 0)) FROM subscribers) AS churn_rate
    FROM subscribers WHERE churn IS NOT NULL GROUP BY churn"""

_NULL_COUNT = " + ".join(f"count(*) - count({name})" for name in SUBSCRIBER_COLUMNS)

CLEANING_REPORT = f"""
    SELECT count(*) AS rows_before, (SELECT count(*) FROM ({CLEANED})) AS rows_after,
           {_NULL_COUNT} + count(*) FILTER (isnan(monthly_charges)) AS missing_before,
           (SELECT {_NULL_COUNT} FROM ({CLEANED})) AS missing_after,
           count(*) FILTER (total_charges = ' ') AS blank_totals,
           count(*) - count({parse_double_sql("total_charges")}) AS filled_totals,
           count(*) FILTER (churn = 'Yes') AS churners, count(*) - churners AS stayers,
           churners / nullif(count(*), 0) AS churn_rate
    FROM subscribers"""


def with_derived_features(cleaned_sql: str) -> str:
    """Build SQL that adds derived features to cleaned records, using the median charge from ``subscribers``."""
    return f"""
        SELECT *, {TENURE_GROUP} AS tenure_group,
               if(tenure <= 6, 1, 0) AS is_new_customer,
               monthly_charges / nullif(total_charges + 1, 0) AS monthly_to_total_ratio,
               total_charges / nullif(tenure::BIGINT + 1, 0) AS avg_monthly_charge,
               if(avg_monthly_charge > 0, monthly_charges / avg_monthly_charge, 1) AS charge_consistency,
               if(monthly_charges > (SELECT median(monthly_charges) FROM ({CLEANED})), 1, 0) AS high_monthly_charge,
               (len(list_filter([phone_service, multiple_lines, online_security, online_backup, device_protection,
                                 tech_support, streaming_tv, streaming_movies], lambda service: service = 'Yes'))
                + (internet_service IS DISTINCT FROM 'No')::INTEGER)::INTEGER AS service_count,
               if('Yes' IN (online_security, tech_support), 1, 0) AS has_premium_support,
               if('Yes' IN (streaming_tv, streaming_movies), 1, 0) AS has_streaming,
               coalesce(list_position(['One year', 'Two year'], contract), 0) AS contract_value,
               if(payment_method ILIKE '%automatic%', 1, 0) AS auto_payment,
               if('Yes' IN (partner, dependents), 1, 0) AS has_family,
               if(senior_citizen = 1 AND partner = 'No' AND dependents = 'No', 1, 0) AS is_senior_alone
        FROM ({cleaned_sql})"""


ENGINEER_FEATURES = with_derived_features(CLEANED)

CHURN_BY_DIMENSION = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, coalesce({name}, '(missing)') AS category, count(*) AS customers,
               count(*) FILTER (churn = 'Yes') AS churners, 100 * churners / customers AS churn_rate_pct
        FROM (SELECT *, {TENURE_GROUP} AS tenure_group FROM subscribers) GROUP BY category"""
    for name in (
        "contract",
        "tech_support",
        "internet_service",
        "payment_method",
        "tenure_group",
    )
)
