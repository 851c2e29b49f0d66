import pytest

import corpus_pipeline
from tests.llm.corpus import TextGenerator, table, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
text_generator = TextGenerator(1, vocabulary=50_000)
FIRST = text_generator.prose(30)
PASSAGE = text_generator.prose(8)
OWN = text_generator.prose(20)
ITEM = text_generator.prose(2)
TEXTS = {
    1: f"{FIRST} {PASSAGE}",
    2: f"{FIRST} {PASSAGE} Done.",
    3: f"{OWN} {PASSAGE}",
    4: f"{text_generator.prose(9)} {ITEM}",
    5: " | ".join(text_generator.prose(9).split()),
    6: None,
    7: "",
    8: text_generator.prose(2000),
    None: text_generator.prose(9),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in TEXTS.items()
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows * 2, DOCUMENTS_SCHEMA), "row", "kept", "class_id", "cut"
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_packed_output_reflects_all_filter_stages(spark, folder):
    chunks = corpus_pipeline.run(spark, folder).collect()
    expected_docs_df = table(spark, [(1, TEXTS[1]), (3, OWN), (8, TEXTS[8])])
    assert sorted(chunks) == sorted(
        corpus_pipeline.packing(spark, expected_docs_df, folder).collect()
    )


@pytest.mark.parametrize(
    ("name", "remaining"),
    [
        ("quality_rules", [1, 2, 3, 4, 8] * 2),
        ("near_dedup", [1, 3, 4, 5, 6, 8]),
        ("substring_dedup", [*TEXTS] * 2),
        ("decontamination", [1, 2, 3, 5, 6, 7, 8, None] * 2),
    ],
)
def test_each_filter_handles_raw_input_and_preserves_schema(
    spark, folder, name, remaining
):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert sorted(str(row.doc_id) for row in rows) == sorted(map(str, remaining))
    assert all(row.n_chars == len(row.text) for row in rows if row.text)


def test_each_stage_returns_no_rows_for_empty_input(spark, folder):
    docs_df = table(spark, [], DOCUMENTS_SCHEMA)
    for _, run_stage in corpus_pipeline.STAGES:
        assert run_stage(spark, docs_df, folder).collect() == []
