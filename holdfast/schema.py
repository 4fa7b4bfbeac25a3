"""Column names and declared schemas of the library's input tables."""

KEY = "customer_id"
LABEL = "churn"
SPLIT = "split_name"

SUBSCRIBER_TYPES = {
    KEY: "string",
    "gender": "string",
    "senior_citizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    "online_security": "string",
    "online_backup": "string",
    "device_protection": "string",
    "tech_support": "string",
    "streaming_tv": "string",
    "streaming_movies": "string",
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "string",
    LABEL: "string",
}
SUBSCRIBER_COLUMNS = tuple(SUBSCRIBER_TYPES)

INPUTS = tuple(name for name in SUBSCRIBER_COLUMNS if name not in (KEY, LABEL))
NUMERIC_INPUTS = ("senior_citizen", "tenure", "monthly_charges", "total_charges")
TEXT_INPUTS = tuple(name for name in INPUTS if name not in NUMERIC_INPUTS)

DERIVED_FEATURES = (
    "tenure_group",
    "is_new_customer",
    "monthly_to_total_ratio",
    "avg_monthly_charge",
    "charge_consistency",
    "high_monthly_charge",
    "service_count",
    "has_premium_support",
    "has_streaming",
    "contract_value",
    "auto_payment",
    "has_family",
    "is_senior_alone",
)
FEATURES = INPUTS + DERIVED_FEATURES
TEXT_FEATURES = (*TEXT_INPUTS, "tenure_group")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)

MONTH_TO_MONTH, ONE_YEAR, TWO_YEAR = CONTRACTS = (
    "Month-to-month",
    "One year",
    "Two year",
)

SUBSCRIBER_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in SUBSCRIBER_TYPES.items()
)
FEED_SCHEMA = f"update_id bigint, changed_at timestamp, received_at timestamp, {SUBSCRIBER_SCHEMA}"
SCORE_LOG_SCHEMA = "score_id bigint, customer_id string, model_name string, score double, scored_at timestamp, logged_at timestamp"
EXPORT_SCHEMA = "file_id bigint, file_name string, received_at timestamp, expected_rows bigint, body string"
