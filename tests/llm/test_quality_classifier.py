from dataclasses import replace

import numpy as np
import pytest

from plantlake.llm.quality_classifier import TrainingSettings, train_classifier
from tests.llm.corpus import TextGenerator, table, add_conflicting_columns

LABELS_SCHEMA = "doc_id long, label int"
SMALL_TRAINING_CONFIG = TrainingSettings(classes=3, buckets=1 << 14, updates=4000)


def generate_examples(seed, count):
    """Generate (doc_id, text, label) rows from a seed-specific vocabulary.

    Labels are 0 for plain prose, 1 for words with a marker suffix and 2 for repeated words.
    """
    generator = TextGenerator(seed)
    transforms = (str, lambda word: word + "zzq", lambda word: " ".join([word] * 6))
    return [
        (
            doc_id,
            " ".join(map(transforms[doc_id % 3], generator.prose(4).split())),
            doc_id % 3,
        )
        for doc_id in range(count)
    ]


def train_on_rows(spark, rows, config=SMALL_TRAINING_CONFIG, partitions=3):
    docs_df = table(spark, [row[:2] for row in rows], partitions=partitions)
    return train_classifier(
        docs_df, table(spark, [row[::2] for row in rows], LABELS_SCHEMA), config
    )


def test_subword_features_generalize_to_unseen_words(spark):
    model = train_on_rows(spark, generate_examples(1, 90))
    test_rows = generate_examples(2, 150)
    predictions = dict(
        model.predict(table(spark, [row[:2] for row in test_rows])).collect()
    )
    assert (
        np.mean(
            [np.argmax(predictions[doc_id]) == label for doc_id, _, label in test_rows]
        )
        >= 0.98
    )
    assert [sum(row) for row in predictions.values()] == pytest.approx([1] * 150)


def test_training_is_independent_of_row_order_partitioning_and_duplicates(spark):
    rows = generate_examples(3, 40)
    config = replace(SMALL_TRAINING_CONFIG, updates=200, max_examples=25)
    baseline = train_on_rows(spark, rows, config, partitions=1)
    retrained = train_on_rows(spark, [*rows[::-1], *rows[:9]], config, partitions=5)
    assert (baseline.embeddings == retrained.embeddings).all() and (
        baseline.weights == retrained.weights
    ).all()


@pytest.mark.parametrize("bound", [{"max_examples": 0}, {"max_bytes": 10}])
def test_training_respects_sample_limits(spark, bound):
    assert not train_on_rows(
        spark, generate_examples(4, 9), replace(SMALL_TRAINING_CONFIG, **bound)
    ).weights.any()


def test_training_ignores_invalid_labels(spark):
    docs_df = table(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    labels_df = table(
        spark, [(1, None), (2, 0), (2, 1), (3, 7), (4, 1), (None, 1)], LABELS_SCHEMA
    )
    model = train_classifier(
        docs_df, labels_df, replace(SMALL_TRAINING_CONFIG, classes=2)
    )
    assert [row.probabilities for row in model.predict(docs_df).collect()] == [
        [0.5, 0.5]
    ] * 4


def test_edge_case_predictions_depend_only_on_full_text(spark):
    rows = generate_examples(5, 60)
    model = train_on_rows(spark, [*rows, (100, None, 0), (101, "", 0)])
    mixed_class_text = " ".join([rows[0][1]] * 40 + [rows[1][1]] * 2000)
    docs_df = table(
        spark,
        [(1, None), (2, ""), (3, mixed_class_text), (4, "𝄞"), (4, "𝄞"), (None, "𝄞")],
    )
    predictions = model.predict(
        add_conflicting_columns(docs_df, "label", "probabilities")
    ).collect()
    scores = dict(predictions)
    assert len(predictions) == 6 and np.isfinite(list(scores.values())).all()
    assert scores[1] == pytest.approx(scores[2]) and scores[4] == pytest.approx(
        scores[None]
    )
    assert np.argmax(scores[3]) == 1
    assert model.predict(docs_df.limit(0)).collect() == []
