"""Predict a notification's priority from its text and type with a naive Bayes classifier."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    struct,
    when,
)

from plantlake import mappings
from plantlake.functions.text import ascii_upper, or_empty, tokens
from plantlake.lake import Lake
from plantlake.learning.split import TRAIN_BEFORE, is_training
from plantlake.operators.columns import with_string_fields
from plantlake.operators.joins import lookup_join
from plantlake.sinks.runs import JobResult, JobRun
from plantlake.sources.raw import read_current
from plantlake.staging import stage
from plantlake.tables import RawTable

# Valid priorities, most urgent first, and the fallback when there is no training data.
PRIORITIES = ("1", "2", "3", "4")
DEFAULT_PRIORITY = 3


def predict_priorities(
    lake: Lake,
    source: RawTable = mappings.NOTIFICATIONS,
    train_before: datetime = TRAIN_BEFORE,
) -> JobResult:
    """Predict priorities for notifications that are unlabelled or newer than ``train_before``.

    The metrics compare ``held_back_accuracy`` with a majority-class baseline.
    """
    with JobRun(lake, "notification-priority") as run:
        actual = col("known_priority")
        train_flag = col("training")
        examples, counts = stage(
            _build_examples(read_current(lake, source), train_before),
            **{
                label: count_if(train_flag & (actual == int(label)))
                for label in PRIORITIES
            },
        )
        labels = [int(label) for label in PRIORITIES if counts[label]]
        majority_class = max(
            labels, key=lambda label: counts[str(label)], default=DEFAULT_PRIORITY
        )

        classified = _predict_naive_bayes(
            examples, {label: counts[str(label)] for label in labels}
        )
        predicted = coalesce("likeliest", lit(majority_class)).alias(
            "predicted_priority"
        )
        inference_df = examples.filter(~train_flag).join(classified, "row_key", "left")
        predictions, metrics = stage(
            inference_df.select("row_key", "known_priority", predicted),
            held_back_labels=count(actual),
            held_back_accuracy=avg((actual == col("predicted_priority")).cast("int")),
            baseline_accuracy=avg((actual == majority_class).cast("int")),
        )
        row_count = metrics.pop("rows")
        run.count(**metrics)
        message = "Right on {held_back_accuracy:.1%} of {held_back_labels} held-back priorities."
        return run.finish(predictions, row_count, message.format(**run.metrics))


def _predict_naive_bayes(
    examples: DataFrame, class_counts: Mapping[int, int]
) -> DataFrame:
    """Predict the ``likeliest`` priority for each non-training ``row_key`` with a known term.

    ``class_counts`` holds the number of training examples per priority. The model is a DataFrame
    with one row per term, so there is no limit on vocabulary size.
    """
    if len(class_counts) < 2:
        return examples.selectExpr("row_key", "known_priority AS likeliest").limit(0)
    terms = examples.withColumn("term", explode(array_distinct("terms")))
    count_cols = {label: f"uses_{label}" for label in class_counts}
    aggs = (
        count_if(col("known_priority") == label).alias(count_cols[label])
        for label in class_counts
    )
    vocab, totals = stage(
        terms.filter("training").groupBy("term").agg(*aggs),
        **{name: F.sum(name) for name in count_cols.values()},
    )

    def score_class(label: int) -> Column:
        likelihood = (col(count_cols[label]) + 1) / (
            totals[count_cols[label]] + totals["rows"]
        )
        log_score = math.log(class_counts[label]) + F.sum(log(likelihood))
        return struct(log_score.alias("score"), lit(label).alias("label"))

    grouped = lookup_join(terms.filter("NOT training"), vocab, "term", "inner").groupBy(
        "row_key"
    )
    return grouped.agg(
        greatest(*map(score_class, class_counts))["label"].alias("likeliest")
    )


def _build_examples(notifications: DataFrame, train_before: datetime) -> DataFrame:
    df = with_string_fields(
        notifications,
        text="NotificationText",
        kind="NotificationType",
        priority="MaintPriority",
    )
    label = when(col("priority").isin(*PRIORITIES), col("priority").try_cast("int"))
    bigrams = expr(
        "transform(words, (word, at) -> concat(word, ' ', get(words, at + 1)))"
    )
    type_term = concat(lit("type:"), ascii_upper(or_empty("kind")))
    return (
        df.dropna(subset="text")
        .withColumn("words", tokens(ascii_upper(col("text"))))
        .select(
            "row_key",
            label.alias("known_priority"),
            is_training(label, col("last_updated_time"), train_before).alias(
                "training"
            ),
            concat("words", array_compact(bigrams), array(type_term)).alias("terms"),
        )
    )
