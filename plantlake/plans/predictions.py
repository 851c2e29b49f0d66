"""Model predictions for examples not seen during training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlake.lake import Lake
from plantlake.learning.asset_matching import match_references
from plantlake.learning.notification_priority import predict_priorities
from plantlake.learning.operation_hours import predict_hours


def learned_asset_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely asset for each mistyped reference, with a confidence score."""
    return match_references(Lake(spark, data_dir).sandbox()).rows


def learned_notification_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each notification's priority from its text and type."""
    return predict_priorities(Lake(spark, data_dir).sandbox()).rows


def learned_operation_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the actual hours for each planned operation."""
    return predict_hours(Lake(spark, data_dir).sandbox()).rows
