import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from plantlake.llm.arrays import sizes_to_bounds, mix64
from plantlake.llm.compact_windows import (
    Windows,
    build_compact_windows,
    interval_join,
    token_priorities,
    find_wide_nodes,
)
from plantlake.llm.substring_dedup import (
    SubstringDedupSettings,
    cut_repeated_passages,
    repeated_passages,
)
from tests.llm.corpus import (
    TextGenerator,
    make_shingles,
    table,
    add_conflicting_columns,
    split_words,
)

TEXTS = st.lists(st.lists(st.integers(1, 12), max_size=40), min_size=1, max_size=4)


def to_token_arrays(texts):
    return mix64(np.array(sum(texts, []), np.uint64)), sizes_to_bounds(
        [len(text) for text in texts]
    )


@given(TEXTS, st.integers(1, 9))
@search(deadline=None)
def test_wide_nodes_match_cartesian_tree(texts, span):
    tokens, bounds = to_token_arrays(texts)
    (priorities,) = token_priorities(tokens, bounds, 1)

    def traverse_in_order(left, right):
        if right - left < span:
            return []
        root = left + priorities[left:right].argmin()
        return [
            *traverse_in_order(left, root),
            (left, root, right),
            *traverse_in_order(root + 1, right),
        ]

    expected = sum(map(traverse_in_order, bounds[:-1], bounds[1:]), [])
    assert (
        list(zip(*find_wide_nodes(priorities, bounds, span), strict=True)) == expected
    )


@given(TEXTS, st.integers(1, 9))
@search(deadline=None)
def test_each_subsequence_maps_to_one_window_with_matching_minhash(texts, span):
    tokens, bounds = to_token_arrays(texts)
    expected = [
        (hash_index, start, tokens[start + priorities[start : start + span].argmin()])
        for hash_index, priorities in enumerate(token_priorities(tokens, bounds, 3))
        for left, right in zip(bounds, bounds[1:], strict=False)
        for start in range(left, right - span + 1)
    ]
    assert expected == [
        (hash_index, start, tokens[min_pos])
        for hash_index, first, min_pos, last in zip(
            *build_compact_windows(tokens, bounds, span, 3), strict=True
        )
        for start in range(first, last + 1)
    ]


def test_interval_join_requires_minimum_hash_matches_at_same_start():
    hash_index, first, last = np.array(
        [(0, 0, 4), (0, 9, 9), (1, 3, 8), (2, 4, 5), (2, 10, 12)]
    ).T
    joined = interval_join(Windows(hash_index, first, first, last), lanes=3, enough=2)
    assert joined.tolist() == [[0, 2, -1], [0, 2, 3], [-1, 2, 3]]


def removed_words(row):
    return {
        span.first_word + offset for span in row.spans for offset in range(span.n_words)
    }


@pytest.mark.parametrize("block_bytes", [SubstringDedupSettings.block_bytes, 4000])
def test_exact_duplicate_removal_matches_brute_force(spark, block_bytes):
    generator = TextGenerator(1, vocabulary=100_000)
    passages = [generator.words(size) for size in (30, 49, 50, 51, 70, 200, 60)]

    def generate_document():
        sampled = generator.random.sample(passages, generator.random.randint(0, 2))
        return " ".join(
            f"{generator.words(12)}\n{passage}" for passage in sampled
        ) or generator.words(90)

    rows = list(enumerate(generate_document() for _ in range(60)))
    expected, seen = {}, set()
    for doc_id, text in rows:
        shingles = make_shingles(text, 50)
        duplicate_starts = [
            start for start, shingle in enumerate(shingles) if shingle in seen
        ]
        expected[doc_id] = {
            start + offset for start in duplicate_starts for offset in range(50)
        }
        seen.update(shingles)

    actual = repeated_passages(
        table(spark, rows), SubstringDedupSettings(block_bytes=block_bytes)
    ).collect()
    assert {row.doc_id: removed_words(row) for row in actual} == expected
    for row in actual:
        words, removed_positions = (
            split_words(rows[row.doc_id][1]),
            expected[row.doc_id],
        )
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert row.removed_words == len(removed_positions)
        assert all(span.source_id < row.doc_id for span in row.spans)


def test_removes_near_duplicates_and_keeps_passages_below_threshold(spark):
    generator = TextGenerator(2, vocabulary=100_000)
    words = generator.words(80).split()
    variants = {
        1: words,
        2: [*words[:40], "other", *words[41:]],
        3: [*words[:40], "inserted", *words[40:]],
        4: [*words[:40], *words[41:]],
        5: [word.upper() for word in words],
        6: ["other" if pos % 12 == 6 else word for pos, word in enumerate(words)],
    }
    rows = [
        (doc_id, " ".join([generator.words(20), *variant, generator.words(20)]))
        for doc_id, variant in variants.items()
    ]
    actual = {
        row.doc_id: row.spans for row in repeated_passages(table(spark, rows)).collect()
    }
    assert actual == {
        **{doc_id: [(20, len(variants[doc_id]), 1)] for doc_id in (2, 3, 4, 5)},
        **{1: [], 6: []},
    }


def test_detects_duplicate_passage_made_of_common_phrases(spark):
    generator = TextGenerator(3, vocabulary=100_000)
    words = generator.words(70).split()
    phrases = [" ".join(words[start : start + 5]) for start in range(66)] * 4
    texts = [
        f"{generator.words(46)} {phrase} {generator.words(46)}" for phrase in phrases
    ]
    texts += [
        " ".join([generator.words(30), *words, generator.words(30)]) for _ in range(2)
    ]
    modified_rows = (
        repeated_passages(table(spark, enumerate(texts)))
        .filter("removed_words > 0")
        .collect()
    )
    assert [(row.doc_id, row.spans) for row in modified_rows] == [
        (265, [(30, 70, 264)])
    ]


def test_earlier_partial_match_does_not_mask_later_duplicates(spark):
    generator, texts = TextGenerator(7, vocabulary=100_000), []
    for prefix_length in [*range(45, 50)] * 4:
        words = generator.words(51).split()
        texts += [
            f"{generator.words(20)} {' '.join(words[:prefix_length])}",
            *[" ".join(words)] * 2,
        ]
    modified_rows = (
        repeated_passages(table(spark, enumerate(texts)))
        .filter("removed_words > 0")
        .collect()
    )
    assert {row.doc_id: row.spans for row in modified_rows} == {
        doc_id: [(0, 51, doc_id - 1)] for doc_id in range(2, len(texts), 3)
    }


def find_removals_brute_force(texts):
    """Return the word positions to remove per document, assuming no text repeats a shingle."""
    shingles = [make_shingles(text, 5) for text in texts]
    shingle_sets = list(map(set, shingles))
    removed_positions = {doc_id: set() for doc_id in range(len(texts))}
    for doc_id, query in enumerate(shingles):
        sources = [
            shingles[i]
            for i in range(doc_id)
            if len(shingle_sets[i] & shingle_sets[doc_id]) >= 41
        ]
        for start in range(len(query) - 45):
            run, endpoints = set(query[start : start + 46]), {
                query[start],
                query[start + 45],
            }
            if any(
                len(run.intersection(source[pos : pos + 46])) >= 41
                and endpoints.issubset(source[max(pos - 46, 0) : pos + 92])
                for source in sources
                for pos in range(len(source) - 45)
            ):
                removed_positions[doc_id].update(range(start, start + 50))
    return removed_positions


def test_removes_near_duplicates_despite_common_phrases_and_weaker_matches(spark):
    generator = TextGenerator(8, vocabulary=100_000)
    texts = []
    for edit_pos in range(14, 38, 2):
        words = generator.words(51).split()
        phrases = [" ".join(words[start : start + 5]) for start in range(47)]
        texts += [
            f"{generator.words(46)} {phrase} {generator.words(46)}"
            for phrase in phrases
        ]
        # Synthetic variants: three below the similarity threshold, the original, and a single edit.
        for replace_pos in (6, 7, 8):
            variant = words.copy()
            variant[replace_pos], variant[-replace_pos] = generator.words(2).split()
            texts.append(" ".join(variant))
        edit = [["other"], [], ["other", words[edit_pos]]][edit_pos % 3]
        texts += [
            " ".join(words),
            " ".join([*words[:edit_pos], *edit, *words[edit_pos + 1 :]]),
        ]
    expected = find_removals_brute_force(texts)
    assert sum(map(bool, expected.values())) == 12
    result_df = repeated_passages(
        table(spark, enumerate(texts)), SubstringDedupSettings(block_bytes=20_000)
    )
    assert {row.doc_id: removed_words(row) for row in result_df.collect()} == expected


def test_removes_periodic_duplicates_regardless_of_repeat_count_or_offset(spark):
    phrase = TextGenerator(6, vocabulary=100_000).words(30).split()
    texts = [phrase * 4, phrase * 40, (phrase * 9)[17:]]
    result_df = repeated_passages(
        table(spark, enumerate(map(" ".join, texts)))
    ).orderBy("doc_id")
    assert [row.removed_words for row in result_df.collect()] == [0, 1200, 253]


def test_handles_edge_cases_and_whitespace_around_removed_spans(spark):
    generator = TextGenerator(4, vocabulary=100_000)
    passage = generator.words(60)
    unshared_passage = generator.words(60)
    long_text = generator.words(60_000)
    repetitive_text = "ha " * 9000
    rows = [
        *[(-7, passage), (-7, passage), (None, passage), (1, None), (2, "")],
        *[
            (3, f" {passage}\nstays  here"),
            (4, f"stays {passage}\nhere\n"),
            (5, f"{unshared_passage} {unshared_passage}"),
        ],
        *[
            (6, long_text),
            (7, f"{long_text} end"),
            (8, repetitive_text),
            (9, repetitive_text),
        ],
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows), "row", "cut", "quotes", "spans"
    )
    deduped_df = cut_repeated_passages(docs_df)
    modified_texts = {3: "stays  here", 4: "stays\nhere\n", 7: "end"}
    expected = [
        (doc_id, modified_texts.get(doc_id, text))
        for doc_id, text in rows
        if doc_id != 9
    ]
    assert deduped_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_passages(spark):
    assert repeated_passages(table(spark, [])).collect() == []


@pytest.mark.parametrize("operator", [repeated_passages, cut_repeated_passages])
def test_shuffles_document_text_once(spark, settings, tmp_path, capsys, operator):
    text = TextGenerator(5).words(60)
    docs_df = table(
        spark,
        [(1, text, "a"), (2, text, "b")],
        "doc_id long, text string, source string",
    )
    docs_df.write.parquet(str(tmp_path / "corpus"))
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark_conf):
        result_df = operator(spark.read.parquet(str(tmp_path / "corpus")))
        result_df.collect()
        result_df.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("/corpus") == 1
