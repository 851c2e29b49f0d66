"""Time-based split of examples into training and inference sets."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column

TRAIN_BEFORE = datetime(2024, 5, 1, tzinfo=UTC)


def is_training(label: Column, timestamp_ms: Column, train_before: datetime) -> Column:
    """Flag labelled examples older than the cutoff. Later labels are held out for evaluation."""
    return label.isNotNull() & (timestamp_ms < round(train_before.timestamp() * 1000))
