"""Queries that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, char_length, coalesce, col, crc32, lit

from plantlake.llm.capture_index import index_captures
from plantlake.llm.decontamination import flag_contaminated
from plantlake.llm.html_extraction import extract_main_text
from plantlake.llm.language_model import score_documents
from plantlake.llm.near_dedup import cluster_near_duplicates
from plantlake.llm.packing import chunk_documents, pack_chunks
from plantlake.llm.quality_classifier import train_classifier
from plantlake.llm.quality_rules import score_quality
from plantlake.llm.substring_dedup import repeated_passages
from plantlake.llm.warc import write_archives
from plantlake.staging import create_staging_dir

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2

# DuckDB SQL for the columns of `query_language_model_scores` that do not depend on the smoothing.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen) AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

# DuckDB SQL for the first five columns of `query_archived_captures`.
ARCHIVED_PAYLOADS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           CASE WHEN payload_bytes >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def query_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def query_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basic text statistics and quality rule results for each document."""
    return score_quality(read_table(spark, data_dir, "documents")).verdicts.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
        array_join("objections", ",").alias("objections"),
    )


def query_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(2, of=7)
    )
    return scores.withColumnRenamed("unigram_score", "base_score")


def query_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", char_length("text").cast("long"))


def query_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it leaks."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def query_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report the removed spans."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def query_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels and predict each document's probability of being good."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    score = col("probabilities")[1]
    return (
        train_classifier(docs, labels.filter(~held_out))
        .predict(docs)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
        )
    )


def query_packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document chunk in the packed training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack documents, replacing token ids with a checksum to avoid shuffling them.

    The tokenizer is loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = chunk_documents(docs, tokenizer_path, END_ID)
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def query_archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a staging directory, then read them back and index them."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), create_staging_dir(spark)
    )
    return index_captures(archives).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp", "rank"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the id's CRC32 modulo ``of`` equals ``fold``. Null ids are in every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(True))
