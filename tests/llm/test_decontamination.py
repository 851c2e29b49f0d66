import pytest

from plantlake.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    find_matches,
    flag_contaminated,
)
from plantlake.llm.templates import format_template
from tests.llm.corpus import (
    TextGenerator,
    make_shingles,
    table,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
# A synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the lake and {1} walks {3} {4} to the hill. "
    "How many {4} more does {5} walk than {1}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Mary", 12, 7, "miles", "Tom")


def test_numbers_names_and_units_become_typed_placeholders():
    assert format_template(
        "If Émile pays $1,200.50 for “three” 5kg-bags, what’s 10%?"
    ) == (
        "if <name> pays <unit> <number> for <number> <number> <unit> bags what s <number> <unit>"
    )


def test_flags_reparameterised_question_only_if_substitution_is_one_to_one(spark):
    variants = {
        "verbatim": ORIGINAL_QUESTION,
        "restyled": ORIGINAL_QUESTION.upper().replace(" ", " ,\n"),
        "lower": ORIGINAL_QUESTION.lower(),
        "renamed": QUESTION_TEMPLATE.format("Ana", "Li", 3.5, "two", "km", "Ana"),
        "split": QUESTION_TEMPLATE.format("Ana", "Li", 3, 2, "km", "Bo"),
        "merged": QUESTION_TEMPLATE.format("Ana", "Ana", 3, 2, "km", "Ana"),
        "fragment": " ".join(ORIGINAL_QUESTION.split()[:9]),
        "table": " ".join(["Tom 12 miles Mary 7 miles"] * 9),
    }
    variants["second try"] = f"{variants['split']} {variants['renamed']}"
    generator = TextGenerator(1)
    texts = [
        f"{generator.prose(3)} {variant} {generator.prose(3)}"
        for variant in variants.values()
    ]
    flags_df = flag_contaminated(
        table(spark, enumerate(texts)),
        table(spark, [(9, ORIGINAL_QUESTION)], BENCHMARK_SCHEMA),
    )
    actual = dict(
        zip(
            variants,
            (row[1:] for row in flags_df.orderBy("doc_id").collect()),
            strict=True,
        )
    )
    assert actual == {
        **dict.fromkeys(variants, (False, [], False)),
        **dict.fromkeys(["verbatim", "restyled", "lower"], (True, [9], False)),
        **dict.fromkeys(["renamed", "second try"], (True, [9], True)),
    }


def test_flags_reparameterised_mostly_numeric_questions(spark):
    # Synthetic benchmark questions.
    items = [
        "What is 12 + 7 * 3 - 5?",
        "What is the mean of 4, 8, 15, 16, 23, 42, 7 and 9?",
        "Compute 1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 + 9 + 10",
        "11 + 12 + 13 + 14",
    ]
    expected = {
        "so: What is 20 + 6 * 2 - 9? we ask": [0],
        "What is the mean of 1, 2, 3, 5, 80, 13, 21 and 34?": [1],
        "Compute 9 + 8 + 7 + 6 + 5 + 4 + 3 + 2 + 1 + 0": [2],
        "just 11 + 12 + 13 + 14": [3],
        "What is 20 + 20 * 2 - 9?": [],
        "What is the mean of 1, 2, 3, 5, 80, 13, 1 and 2?": [],
        "Compute 9 + 8 + 7 + 6 + 5 + 4 + 3 + 2 + 1": [],
        "31 32 33 34 35 36 37 38 39 40 41 and 42": [],
    }
    docs_df = table(spark, enumerate(expected))
    benchmark_df = table(spark, enumerate(items), BENCHMARK_SCHEMA)
    flags = flag_contaminated(docs_df, benchmark_df).orderBy("doc_id").collect()
    assert dict(zip(expected, (row.item_ids for row in flags), strict=True)) == expected
    assert [row.doc_id for row in flags if row.reparameterised] == [0, 1, 2]


@pytest.mark.parametrize("part_bytes", [DecontaminationSettings.part_bytes, 1500])
def test_find_matches_agrees_with_brute_force(spark, part_bytes):
    generator = TextGenerator(2, vocabulary=100_000)
    items = [generator.words(size) for size in range(8, 48, 2)]

    def sample_excerpt():
        words = generator.random.choice(items).split()
        return " ".join(
            words[generator.random.randrange(4) :][: generator.random.randint(5, 25)]
        )

    texts = [
        f"{sample_excerpt()} {generator.words(30)} {sample_excerpt()}"
        for _ in range(60)
    ]
    texts = [text for text in texts if len(set(text.split())) == len(text.split())]
    expected = {}
    for doc_id, text in enumerate(texts):
        doc_shingles = set(make_shingles(text, 8))
        for item_id, item in enumerate(items):
            starts = [
                pos
                for pos, shingle in enumerate(make_shingles(item, 8))
                if shingle in doc_shingles
            ]
            if matched_tokens := len(
                {start + offset for start in starts for offset in range(8)}
            ):
                expected[doc_id, item_id] = matched_tokens, matched_tokens >= min(
                    13, 0.8 * len(item.split())
                )

    docs_df = table(spark, enumerate(texts))
    benchmark_df = table(spark, enumerate(items), BENCHMARK_SCHEMA)
    matches = find_matches(
        docs_df, benchmark_df, DecontaminationSettings(part_bytes=part_bytes)
    ).collect()
    assert {
        (r.doc_id, r.item_id): (r.matched_tokens, r.is_leak) for r in matches
    } == expected
    assert {is_leak for _, is_leak in expected.values()} == {True, False}


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    long_text = TextGenerator(3).words(200_000)
    short_item = "name the largest ocean"
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, None),
        (3, ""),
        (4, "yes or no"),
        (None, short_item),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "yes or no"),
        (3, "yes or no"),
        (4, long_text),
        (None, "fine"),
    ]
    contaminated_rows = [
        (3, ORIGINAL_QUESTION),
        (5, f"{long_text} {ORIGINAL_QUESTION}"),
        (None, ORIGINAL_QUESTION),
        (6, f"Now {short_item}."),
    ]
    docs_df = add_conflicting_columns(
        table(spark, clean_rows + contaminated_rows),
        "item_id",
        "key",
        "row",
        "text_hash",
    )
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)

    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in decontaminated_df.collect()), key=str) == sorted(
        clean_rows, key=str
    )
    assert flag_contaminated(docs_df, benchmark_df).filter(
        "contaminated"
    ).count() == len(contaminated_rows)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(
        clean_rows + contaminated_rows
    )
    assert flag_contaminated(docs_df.limit(0), benchmark_df).collect() == []
