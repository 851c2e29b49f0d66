"""Fuzzy matching of texts to asset names at edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, lit, struct, xxhash64

from plantlake.operators.joins import lookup_join
from plantlake.operators.linking import asset_sort_key

_DELETE_CHAR_EXPR = "concat(left(text, position - 1), substr(text, position + 1))"


def find_one_edit_matches(texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count the asset names one insertion, deletion or substitution away from each ``text``.

    ``lookup`` comes from ``build_name_lookup``. ``texts`` must be distinct and have no exact match
    in it. Returns one row per matched text, with the number of ``candidates`` and the newest
    candidate's ``asset_id`` and ``asset_name``.

    Uses symmetric deletion: two strings are one edit apart if deleting the same position makes them
    equal, or deleting one character from either gives the other. In the latter case only the first
    character of a repeated run counts, so each pair matches exactly once. Name counts can therefore
    be pre-aggregated per deletion variant before the join, however many names are similar.

    Deletion variants always use a sort-merge join. Spark estimates one row per text rather than one
    per character, and would otherwise collect them all on the driver to broadcast them.
    """
    names = lookup.select(
        col("asset_name").alias("text"),
        struct(asset_sort_key().alias("age"), "asset_id", "asset_name").alias("asset"),
    )
    text_variants = _hash_deletion_variants(
        _filter_by_similar_length(texts, names)
    ).hint("merge")
    name_variants = _hash_deletion_variants(
        _filter_by_similar_length(names.select("text"), texts)
    )
    # Most name variants have no match, so shuffle them without the variant string and asset.
    matched = name_variants.join(
        text_variants.select("rest_hash"), "rest_hash", "left_semi"
    ).hint("merge")
    name_counts = (
        _with_deletion_variant(matched.join(names, "text"))
        .groupBy("rest", "position", "starts_run")
        .agg(count(lit(1)).alias("names"), F.max("asset").alias("asset"))
        .withColumnsRenamed(
            {"position": "name_position", "starts_run": "name_starts_run"}
        )
    )
    position = col("position")
    name_position = col("name_position")
    is_one_edit = (
        (position == name_position)
        | ((position == 0) & col("name_starts_run"))
        | ((name_position == 0) & col("starts_run"))
    )
    return (
        lookup_join(_with_deletion_variant(text_variants), name_counts, "rest", "inner")
        .filter(is_one_edit)
        .groupBy("text")
        .agg(F.sum("names").alias("candidates"), F.max("asset").alias("asset"))
        .select("text", "candidates", "asset.asset_id", "asset.asset_name")
    )


def _filter_by_similar_length(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Drop texts whose length rules out any match, since long texts are the most expensive."""
    lengths = other_df.select(length("text").alias("length")).distinct()
    valid_lengths = lengths.selectExpr(
        "explode(sequence(length - 1, length + 1)) AS length"
    )
    return lookup_join(
        df.withColumn("length", length("text")), valid_lengths, "length", "left_semi"
    )


def _hash_deletion_variants(df: DataFrame) -> DataFrame:
    """Hash every single-character deletion of each text; ``position`` 0 is the unchanged text."""
    positions = df.selectExpr("text", "explode(sequence(0, length)) AS position")
    return positions.withColumn("rest_hash", xxhash64(expr(_DELETE_CHAR_EXPR)))


def _with_deletion_variant(deletions: DataFrame) -> DataFrame:
    """Add the variant (``rest``) and whether the deleted character starts a run (``starts_run``)."""
    return deletions.selectExpr(
        "*",
        f"{_DELETE_CHAR_EXPR} AS rest",
        "position = 1 OR substr(text, position, 1) != substr(text, position - 1, 1) AS starts_run",
    )
