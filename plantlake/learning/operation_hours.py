"""Predict the ratio of actual to planned hours for an operation.

The log ratio is modelled with ridge regression. The features are the description tokens, the trade
prefix of the work center name, and the log of the planned hours.
"""

from __future__ import annotations

import sys
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    concat,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    regexp_extract,
    when,
)

from plantlake import mappings
from plantlake.functions.text import ascii_upper, or_empty, tokens
from plantlake.lake import Lake
from plantlake.learning.split import TRAIN_BEFORE, is_training
from plantlake.sinks.runs import JobResult, JobRun
from plantlake.sources.operations import read_operations
from plantlake.staging import stage
from plantlake.tables import RawTable

# Feature hashing maps every term to one of this many buckets, so rare terms are never dropped.
_NUM_TERM_FEATURES = 1 << 16
_RIDGE_PENALTY = 0.01


def predict_hours(
    lake: Lake,
    source: RawTable = mappings.WORKORDERS,
    train_before: datetime = TRAIN_BEFORE,
) -> JobResult:
    """Predict the hours of operations that are unconfirmed or were written after ``train_before``.

    The metrics report the mean absolute error of the model and the plan on held-out confirmations.
    """
    with JobRun(lake, "operation-hours") as run:
        examples, counts = stage(
            _build_examples(read_operations(lake, source), train_before),
            training=count_if("training"),
        )
        planned = col("planned_hours")
        confirmed = col("confirmed_hours")
        inference_df, predicted = examples.filter("NOT training"), planned
        if counts["training"]:
            inference_df = (
                _build_pipeline()
                .fit(examples.filter("training"))
                .transform(inference_df)
            )
            predicted = planned * exp("prediction")

        predicted = _clamp_positive_finite(predicted).alias("predicted_hours")
        predictions, metrics = stage(
            inference_df.select("external_id", planned, confirmed, predicted),
            held_back_labels=count(confirmed),
            model_error_hours=avg(F.abs(confirmed - col("predicted_hours"))),
            plan_error_hours=avg(F.abs(confirmed - planned)),
        )
        row_count = metrics.pop("rows")
        run.count(**metrics)
        message = "Off by {model_error_hours:.2f} h, where plans are by {plan_error_hours:.2f} h."
        return run.finish(predictions, row_count, message.format(**run.metrics))


def _build_pipeline() -> Pipeline:
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="present",
        numFeatures=_NUM_TERM_FEATURES,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=["present", "log_planned"], outputCol="features"
    )
    ridge = LinearRegression(solver="l-bfgs", regParam=_RIDGE_PENALTY, tol=1e-4)
    return Pipeline(stages=[hashing_tf, assembler, ridge])


def _clamp_positive_finite(hours: Column) -> Column:
    return least(greatest(hours, lit(sys.float_info.min)), lit(sys.float_info.max))


def _build_examples(operations: DataFrame, train_before: datetime) -> DataFrame:
    planned = col("planned_hours")
    confirmed = when(col("confirmed_hours") > 0, col("confirmed_hours"))
    trade = regexp_extract(ascii_upper(or_empty("work_center")), r"\p{L}+", 0)
    words = tokens(ascii_upper(or_empty("description")))
    updated_at = col("source_version.last_updated_time")
    return operations.filter(planned > 0).select(
        "external_id",
        planned,
        confirmed.alias("confirmed_hours"),
        is_training(confirmed, updated_at, train_before).alias("training"),
        array_append(words, concat(lit("trade:"), trade)).alias("terms"),
        log(_clamp_positive_finite(planned)).alias("log_planned"),
        (
            log(_clamp_positive_finite(confirmed))
            - log(_clamp_positive_finite(planned))
        ).alias("label"),
    )
