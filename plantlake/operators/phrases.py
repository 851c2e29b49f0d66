"""Match many phrases against many texts using an equi-join.

A *phrase* is a sequence of tokens joined by single spaces, so delimiters between tokens in the
text are ignored and partial tokens never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    explode_outer,
    lit,
    nullif,
    posexplode_outer,
    size,
    split,
)

from plantlake.functions.text import tokens
from plantlake.operators.joins import lookup_join


def normalize_phrase(text: Column) -> Column:
    """Join a text's tokens with single spaces, returning null if it has no tokens."""
    return nullif(array_join(tokens(text), " "), lit(""))


def count_phrases(
    df: DataFrame, key: Sequence[str], text_col: str, phrases_df: DataFrame
) -> DataFrame:
    """Count occurrences per ``key`` and matched ``phrase`` as ``hits``, including overlaps.

    Texts are split into n-grams only for the token counts that occur among the phrases.
    """
    search_phrases_df = phrases_df.select("phrase").dropna()
    lengths = search_phrases_df.select(collect_set(size(split("phrase", " ")))).scalar()
    start = col("_start") + 1
    length = col("_length")
    ngrams_df = (
        df.select(
            *key, tokens(col(text_col)).alias("_tokens"), lengths.alias("_lengths")
        )
        .select("*", posexplode_outer("_tokens").alias("_start", "_token"))
        .withColumn("_length", explode_outer("_lengths"))
        .filter(start + length - 1 <= size("_tokens"))
        .select(*key, concat_ws(" ", F.slice("_tokens", start, length)).alias("phrase"))
    )
    matches_df = lookup_join(
        ngrams_df, search_phrases_df.distinct(), "phrase", "left_semi"
    )
    return matches_df.groupBy(*key, "phrase").agg(count(lit(1)).alias("hits"))
