import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from plantlake.llm.automaton import Smoothing
from plantlake.llm.language_model import score_documents
from tests.llm.corpus import TextGenerator, table, add_conflicting_columns, split_words

END, PADDING = " end", " padding"


def tokenize_text(text):
    return [
        *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        END,
    ]


class ReferenceModel:
    """Reference n-gram model that applies the smoothing formula directly to in-memory counts."""

    def __init__(self, texts, order):
        self.order = order
        self.ngrams = Counter()
        self.histories = Counter()
        for ngram in (ngram for text in texts for ngram in self.ngrams_of(text)):
            self.ngrams.update(ngram[offset:] for offset in range(order))
            self.histories.update(ngram[offset:-1] for offset in range(order))
        self.vocabulary = [ngram[0] for ngram in self.ngrams if len(ngram) == 1]

    def ngrams_of(self, text):
        padded = [PADDING] * (self.order - 1) + tokenize_text(text)
        return list(
            zip(*(padded[offset:] for offset in range(self.order)), strict=False)
        )

    def probability(self, ngram):
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.ngrams[ngram] + 1) / (history_count + len(self.vocabulary) + 1)
        prior = Smoothing().prior(history_count)
        return (self.ngrams[ngram] + prior * self.probability(ngram[1:])) / (
            history_count + prior
        )

    def score(self, text, order):
        return sum(
            math.log10(self.probability(ngram[-order:]))
            for ngram in self.ngrams_of(text)
        )


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10**6), (3, 10**6), (4, 3000)])
def test_automaton_scores_match_reference_model(spark, order, block_bytes):
    generator = TextGenerator(1, vocabulary=12)
    texts = [
        generator.words(size) for size in [1, 2, 127, 128, 129, 20_000, *range(3, 40)]
    ]
    texts += [None, "", "Unseen ÉTÉ été", "UNSEEN words here", texts[9], texts[9]]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[8])]
    docs_df = add_conflicting_columns(
        table(spark, rows), "score", "held_out", "block", "tokens"
    )
    actual = score_documents(
        docs_df, col("doc_id") % 3 == 0, order, block_bytes=block_bytes
    ).collect()

    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id and doc_id % 3], order
    )
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        text = dict(rows)[row.doc_id]
        assert row.held_out == (not row.doc_id or row.doc_id % 3 == 0)
        assert row.n_tokens == len(tokenize_text(text))
        assert row.n_known == sum(
            (token,) in model.ngrams for token in tokenize_text(text)
        )
        assert row.train_tokens == model.histories[()]
        assert row.unigram_score == pytest.approx(model.score(text, 1))
        assert row.score == pytest.approx(model.score(text, order))


def test_reference_probabilities_sum_to_one_for_each_history():
    model = ReferenceModel(["a b a c", "a b b", "", "c a b"], 3)
    for history in [
        (PADDING, PADDING),
        (PADDING, "a"),
        ("a", "b"),
        ("c", "c"),
        ("x", "y"),
    ]:
        words = [*model.vocabulary, "unknown"]
        assert sum(
            model.probability((*history, word)) for word in words
        ) == pytest.approx(1)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    generator = TextGenerator(2, vocabulary=200)
    phrases = [generator.words(6) for _ in range(30)]
    texts = [" ".join(generator.random.choices(phrases, k=10)) for _ in range(50)]
    shuffled_text = " ".join(generator.random.sample(texts[0].split(), 60))
    scores_df = score_documents(
        table(spark, enumerate([shuffled_text, *texts])), col("doc_id") < 2
    )
    shuffled, original = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert shuffled.unigram_score == pytest.approx(original.unigram_score)
    assert original.score > original.unigram_score > shuffled.score
    assert 10 * original.perplexity < shuffled.perplexity


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(table(spark, [(1, "a b")]), held_out=True).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
    assert score_documents(table(spark, [])).collect() == []
