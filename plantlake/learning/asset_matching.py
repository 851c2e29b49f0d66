"""Fuzzy-match mistyped references to assets, using manual links as training data.

Each matching rule proposes a candidate asset for a reference: same alphanumeric characters, same
serial number, one word added or missing, or an edit distance of one. The model is each rule's
precision on the manual links, adjusted for the number of names it matched. Candidates for the same
asset are combined with a noisy-OR. Every rule is an equi-join against a lookup table with unique
keys, which avoids pairwise name comparisons.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    get,
    greatest,
    least,
    lit,
    ltrim,
    product,
    regexp_extract_all,
    size,
    struct,
    upper,
    when,
)

from plantlake import mappings
from plantlake.functions.text import blank_to_null
from plantlake.lake import Lake
from plantlake.learning.split import TRAIN_BEFORE, is_training
from plantlake.operators.joins import lookup_join
from plantlake.operators.latest import get_latest_per_key
from plantlake.operators.linking import asset_sort_key, build_name_lookup
from plantlake.operators.spelling import find_one_edit_matches
from plantlake.sinks.runs import JobResult, JobRun
from plantlake.staging import stage, run_concurrently
from plantlake.tables import ASSETS, CLEAN_EVENTS

# Prior precision of a rule that matches exactly one name, and the prior's weight as a pseudocount.
_PRIOR_PRECISION = 0.5
_PRIOR_WEIGHT = 2.0
_MAX_PRECISION = 0.999


def match_references(
    lake: Lake,
    reference_entry: str = mappings.LOG_ASSET_REF_FIELD,
    train_before: datetime = TRAIN_BEFORE,
) -> JobResult:
    """Predict an asset, with a ``score``, for each event whose reference matches no asset name.

    Trains on events linked manually before ``train_before``. Later linked events are scored along
    with the unlinked ones and used to compute ``held_back_accuracy``.
    """
    with JobRun(lake, "asset-matching") as run:
        assets = lake.read(ASSETS)
        unmatched = _build_examples(
            lake.read(CLEAN_EVENTS), assets, reference_entry, train_before
        )
        examples, lookup = run_concurrently(
            lake.spark,
            lambda: stage(unmatched).rows,
            lambda: stage(build_name_lookup(assets)).rows,
        )
        candidates = stage(
            propose_matches(examples.select("asset_ref").distinct(), lookup)
        ).rows
        best_matches = predict(candidates, fit(candidates, examples.filter("training")))

        correct = when(
            col("label").isNotNull(), col("label").eqNullSafe(col("asset_name"))
        )
        predictions, metrics = stage(
            lookup_join(examples.filter("NOT training"), best_matches, "asset_ref"),
            held_back_labels=count("label"),
            held_back_accuracy=avg(correct.cast("int")),
        )
        row_count = metrics.pop("rows")
        run.count(**metrics)
        result_df = predictions.selectExpr(
            "event_id", "asset_ref", "asset_id AS predicted_asset_id", "score"
        )
        message = (
            "Right on {held_back_accuracy:.1%} of {held_back_labels} held-back links."
        )
        return run.finish(result_df, row_count, message.format(**run.metrics))


def propose_matches(references: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the latest matching asset and match count (``rivals``) per reference and rule."""
    name_keys = _build_join_keys(lookup, "asset_name", for_names=True)
    ref_keys = _build_join_keys(references, "asset_ref", for_names=False)
    join_keys = ["rule", "key"]
    matched = lookup_join(
        name_keys, ref_keys.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    latest = get_latest_per_key(
        matched, join_keys, asset_sort_key(), rivals=count(lit(1))
    )
    key_matches = lookup_join(ref_keys, latest, join_keys, "inner")

    normalized_names = build_name_lookup(
        lookup.withColumn("asset_name", _concat_and_strip_zeros(_words("asset_name")))
    )
    normalized_names = stage(normalized_names).rows
    normalized_refs = references.withColumn(
        "text", _concat_and_strip_zeros(_words("asset_ref"))
    )
    unmatched = normalized_refs.select("text").subtract(
        normalized_names.select("asset_name")
    )
    near_matches = find_one_edit_matches(unmatched, normalized_names).drop("asset_name")
    near_matches = lookup_join(
        near_matches, lookup.select("asset_id", "asset_name"), "asset_id"
    )
    edit_matches = lookup_join(
        normalized_refs, near_matches, "text", "inner"
    ).withColumns({"rule": lit("one_edit"), "rivals": col("candidates")})

    columns = ["asset_ref", "rule", "asset_id", "asset_name", "rivals"]
    return key_matches.select(*columns).union(edit_matches.select(*columns))


def fit(candidates: DataFrame, train_df: DataFrame) -> DataFrame:
    """Estimate the ``precision`` of each ``rule`` for an unambiguous match.

    A rule that matches n names is assumed to be correct with probability ``precision / n``.
    """
    labels = train_df.select("asset_ref", "label").distinct()
    successes = (
        count_if(col("asset_name") == col("label")) + _PRIOR_PRECISION * _PRIOR_WEIGHT
    )
    weighted_trials = F.sum(1 / col("rivals")) + _PRIOR_WEIGHT
    precision = least(successes / weighted_trials, lit(_MAX_PRECISION)).alias(
        "precision"
    )
    return (
        lookup_join(labels, candidates, "asset_ref", "inner")
        .groupBy("rule")
        .agg(precision)
    )


def predict(candidates: DataFrame, model: DataFrame) -> DataFrame:
    """Return the asset with the highest noisy-OR score across rules for each ``asset_ref``."""
    probability = coalesce("precision", lit(_PRIOR_PRECISION)) / col("rivals")
    scored = (
        lookup_join(candidates, model, "rule")
        .groupBy("asset_ref", "asset_id", "asset_name")
        .agg(F.round(1 - product(1 - probability), 6).alias("score"))
    )
    return get_latest_per_key(scored, ["asset_ref"], struct("score", "asset_id"))


def _build_examples(
    events: DataFrame, assets: DataFrame, ref_field: str, cutoff: datetime
) -> DataFrame:
    """Return events with unmatched references; ``label`` is the name of the sole linked asset."""
    event_refs = events.select(
        "event_id",
        "last_updated_time",
        blank_to_null(col("metadata")[ref_field]).alias("asset_ref"),
        when(size("asset_ids") == 1, get("asset_ids", 0)).alias("asset_id"),
    ).dropna(subset="asset_ref")
    asset_names = assets.selectExpr("asset_name AS asset_ref").distinct()
    unmatched = lookup_join(event_refs, asset_names, "asset_ref", "left_anti")
    labels = assets.selectExpr("asset_id", "asset_name AS label")
    train_flag = is_training(col("label"), col("last_updated_time"), cutoff).alias(
        "training"
    )
    labelled = lookup_join(unmatched, labels, "asset_id")
    return labelled.select("event_id", "asset_ref", "label", train_flag)


def _words(column: str) -> Column:
    return regexp_extract_all(upper(column), lit(r"[\p{L}\p{Nd}]+"), 0)


def _concat_and_strip_zeros(words: Column) -> Column:
    return ltrim(concat_ws("", words), lit("0"))


def _build_join_keys(df: DataFrame, column: str, for_names: bool) -> DataFrame:
    """Explode each asset name or reference into one join ``key`` per ``rule``."""
    words = col("_words")
    word_count = size("_words")
    full_key = _concat_and_strip_zeros(words)
    without_first = _concat_and_strip_zeros(F.slice(words, 2, word_count))
    without_last = _concat_and_strip_zeros(
        F.slice(words, 1, greatest(word_count - 1, lit(0)))
    )
    serial = _concat_and_strip_zeros(regexp_extract_all(column, lit(r"\d{4,}"), 0))
    # Each rule maps to (asset name key, reference key).
    rules = {
        "same_characters": (full_key, full_key),
        "same_serial": (serial, serial),
        "first_word_missing": (without_first, full_key),
        "last_word_missing": (without_last, full_key),
        "first_word_added": (full_key, without_first),
        "last_word_added": (full_key, without_last),
    }
    side = 0 if for_names else 1
    map_args = [arg for rule, pair in rules.items() for arg in (lit(rule), pair[side])]
    exploded = df.withColumn("_words", _words(column)).select(
        *df.columns, explode(create_map(*map_args)).alias("rule", "key")
    )
    return exploded.filter(col("key") != "")
