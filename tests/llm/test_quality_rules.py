import random
from collections import Counter

import pytest

from plantlake.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from plantlake.llm.quality_rules import (
    drop_low_quality,
    score_quality,
    compute_text_statistics,
)
from tests.llm.corpus import TextGenerator, table, add_conflicting_columns, split_words


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é𝄞",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(200)]
    texts += [
        None,
        "a a a",
        "a a a a",
        "x\n\n \nx\n \nx ",
        TextGenerator(1, 60).words(100_000),
    ]
    docs_df = add_conflicting_columns(
        table(spark, enumerate(texts)), "words", "n_words", "hashes"
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = compute_text_statistics(docs_df).select("doc_id", *stat_columns).collect()
    assert {row[0]: row[1:] for row in actual} == dict(
        enumerate(map(plain_counts, texts))
    )


def test_text_statistics_plan_has_no_python_udf_or_shuffle(spark, capsys):
    compute_text_statistics(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(2)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def simulate_votes(true_label):
        votes = (
            true_label if rng.random() < accuracy else GOOD - true_label
            for accuracy in accuracies
        )
        return tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)

    pattern_counts = Counter(
        simulate_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(30_000)
    )
    model = fit_label_model(pattern_counts, [True] * 5)
    assert [model.accuracy(rule) for rule in range(5)] == pytest.approx(
        accuracies, abs=0.03
    )
    assert model.shares[GOOD] == pytest.approx(0.7, abs=0.03)
    # One high-accuracy rule outweighs two low-accuracy rules.
    assert model.posterior((GOOD, ABSTAIN, ABSTAIN, BAD, BAD)) > 0.5


def generate_low_quality_texts(generator):
    words = generator.prose(9).split()
    return [
        " ".join(word + "###" for word in words),
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(str(generator.random.randrange(10**6)) for _ in words),
    ]


@pytest.mark.parametrize("batches_of_junk", [0, 1, 40])
def test_rejects_only_low_quality_text_regardless_of_class_balance(
    spark, batches_of_junk
):
    generator = TextGenerator(3)
    repeated_line = generator.prose(1)
    text_with_duplicate_lines = "\n".join(
        line
        for _ in range(4)
        for line in (" ".join(generator.prose(9).split()), repeated_line)
    )
    good_texts = [
        text_with_duplicate_lines,
        *(generator.prose(7 + size) for size in range(60)),
    ]
    bad_texts = [
        text
        for _ in range(batches_of_junk)
        for text in generate_low_quality_texts(generator)
    ]
    results = (
        score_quality(table(spark, enumerate(good_texts + bad_texts)))
        .verdicts.orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [True] * len(good_texts) + [False] * len(
        bad_texts
    )
    assert not any(row.base_failed for row in results)
    assert results[0].objections == ["duplicate_lines"]


def test_base_check_fails_below_50_words_or_above_50_percent_repetition(spark):
    words = TextGenerator(4, 100_000).prose(20).split()
    texts = [
        words[:49],
        words[:50],
        words[:75] + words[:25],
        words[:74] + words[:26],
        [],
    ]
    docs_df = table(spark, enumerate([*map(" ".join, texts), None]))
    results = score_quality(docs_df).verdicts.orderBy("doc_id").collect()
    assert [row.base_failed for row in results] == [
        True,
        False,
        False,
        True,
        True,
        True,
    ]
    assert not any(row.kept for row in results if row.base_failed)


def test_filters_rows_individually_and_preserves_columns(spark):
    prose = TextGenerator(5).prose(10)
    base_df = table(
        spark, [(1, prose), (1, prose), (1, "short"), (2, None), (None, prose)]
    )
    docs_df = add_conflicting_columns(base_df, "kept", "text_hash", "row")
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [row[:2] for row in filtered_df.collect()] == [(1, prose)] * 2
    assert drop_low_quality(table(spark, [])).collect() == []
