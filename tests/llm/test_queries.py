import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plantlake.llm import queries


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.01")


def read(tables_dir, table_name):
    return pq.read_table(f"{tables_dir}/{table_name}.parquet")


def test_unigram_baseline_matches_sql_and_model_outperforms_it_on_held_out_text(
    spark, tables
):
    documents = read(tables, "documents")
    held_out_mask = [
        zlib.crc32(b"%d" % doc_id) % 7 == 2
        for doc_id in documents["doc_id"].to_pylist()
    ]
    conn = duckdb.connect()
    conn.register(
        "documents", documents.append_column("held_out", pa.array(held_out_mask))
    )
    expected = sorted(conn.sql(queries.UNIGRAM_SCORES_SQL).fetchall())
    actual = sorted(queries.query_language_model_scores(spark, tables).collect())

    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected]
    )
    beats_baseline = [row.score > row.base_score for row in actual if row.held_out]
    assert sum(beats_baseline) > 0.8 * len(beats_baseline)


def test_archived_payloads_match_reference_sql(spark, tables):
    conn = duckdb.connect()
    conn.register("pages", read(tables, "pages"))
    actual = sorted(
        row[:5] for row in queries.query_archived_captures(spark, tables).collect()
    )
    assert actual == sorted(conn.sql(queries.ARCHIVED_PAYLOADS_SQL).fetchall())


def test_rules_and_classifier_match_held_out_labels(spark, tables):
    labels = {
        row["doc_id"]: row["quality"] for row in read(tables, "labels").to_pylist()
    }
    rules_df = (
        queries.query_quality_scores(spark, tables)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    classifier_df = (
        queries.query_classifier_scores(spark, tables)
        .filter("held_out")
        .select("doc_id", "predicted")
    )
    for predictions in (rules_df.collect(), classifier_df.collect()):
        is_correct = [
            prediction == labels[doc_id]
            for doc_id, prediction in predictions
            if doc_id in labels
        ]
        assert len(is_correct) > 100 and sum(is_correct) >= 0.97 * len(is_correct)


def test_flags_all_documents_containing_benchmark_items(spark, tables):
    benchmark_items = read(tables, "benchmark")["text"].to_pylist()
    documents = read(tables, "documents").to_pylist()
    expected_ids = {
        row["doc_id"]
        for row in documents
        if any(item in row["text"] for item in benchmark_items)
    }
    flagged = (
        queries.query_contamination(spark, tables).filter("contaminated").collect()
    )
    assert (
        expected_ids
        and expected_ids <= {row.doc_id for row in flagged}
        and len(flagged) <= 1.2 * len(expected_ids)
    )


def test_main_text_excludes_markup_and_footer(spark, tables):
    actual = queries.query_main_texts(spark, tables).collect()
    assert len(actual) == len(read(tables, "pages"))
    for row in actual:
        assert (
            row.n_chars == len(row.text) > 0
            and "</" not in row.text
            and "·" not in row.text
        )
