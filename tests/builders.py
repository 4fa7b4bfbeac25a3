"""Test data builders. All customers, files and scores are synthetic."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.models.trees import Node
from holdfast.schema import SUBSCRIBER_SCHEMA

BASE_TIMESTAMP = datetime(2025, 1, 6, tzinfo=UTC)
POINT_SCHEMA = "row_id string, churn int, features array<double>"
HOLDOUT_SCHEMA = "customer_id string, model_name string, split_name string, churned int, score double"

_DEFAULT_CUSTOMER = {
    "gender": "Female",
    "senior_citizen": 0,
    "partner": "No",
    "dependents": "No",
    "tenure": 12,
    "phone_service": "Yes",
    "multiple_lines": "No",
    "internet_service": "Fiber optic",
    "online_security": "No",
    "online_backup": "No",
    "device_protection": "No",
    "tech_support": "No",
    "streaming_tv": "No",
    "streaming_movies": "No",
    "contract": "Month-to-month",
    "paperless_billing": "Yes",
    "payment_method": "Electronic check",
    "monthly_charges": 70.0,
    "total_charges": "840.0",
    "churn": "No",
}


def make_customer(customer_id, **changes):
    return {"customer_id": customer_id, **_DEFAULT_CUSTOMER, **changes}


def at(hours):
    return BASE_TIMESTAMP + timedelta(hours=hours)


def make_feed_record(update_id, customer_id, hours, **changes):
    metadata = {
        "update_id": update_id,
        "changed_at": at(hours),
        "received_at": at(hours),
    }
    return metadata | make_customer(customer_id, **changes)


def make_score_log_record(score_id, customer_id, score, hours, delay=0, model="a"):
    return (score_id, customer_id, model, score, at(hours), at(hours + delay))


def make_leaf_node(value, cover):
    return Node(None, None, None, None, None, value, cover)


def make_arrow_table(records, schema):
    """Build an Arrow table from dicts or tuples using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(spark, records, schema=SUBSCRIBER_SCHEMA):
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_parquet(path, records, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, schema), path)


def points(spark, features, labels):
    rows = [
        (f"p{i:05}", int(label), row.tolist())
        for i, (row, label) in enumerate(zip(features, labels))
    ]
    return make_df(spark, rows, POINT_SCHEMA)


def make_scored_df(spark, **models):
    """Build a DataFrame of validation scores from ``model=(scores, labels)`` arguments."""
    rows = [
        (f"c{i:05}", model, "val", int(label), float(score))
        for model, (scores, labels) in models.items()
        for i, (score, label) in enumerate(zip(scores, labels))
    ]
    return make_df(spark, rows, HOLDOUT_SCHEMA)


def collect_by_key(df, key="customer_id"):
    return {row[key]: row for row in df.collect()}


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
