"""A file-based model registry that tracks the numbered versions of a named model and their stages."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from holdfast.sources.folders import (
    latest_version_folder,
    new_version,
    read_json,
    safe_subfolder,
    version_folder,
    parse_version_number,
    versions,
    write_json,
)

STAGING, PRODUCTION, ARCHIVED = STAGES = ("Staging", "Production", "Archived")
DEFAULT_MODEL_NAME = "churn_model"
