"""Small synthetic corpora and pure Python reference implementations for testing the operators."""

import random
import re
from collections import Counter

from plantlake.staging import create_literal_df

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvñ" for vowel in "aeioué"]


class TextGenerator:
    """Generates random words, sentences and edited variants of a text."""

    def __init__(self, seed=0, vocabulary=5000):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(_SYLLABLES, k=self.random.randint(2, 4)))
            for _ in range(vocabulary)
        ]

    def words(self, count):
        return " ".join(self.random.choices(self.vocabulary, k=count))

    def prose(self, num_sentences):
        sentences = (
            self.words(self.random.randint(8, 16)).capitalize()
            for _ in range(num_sentences)
        )
        return "".join(
            f"{sentence}.{self.random.choice('   ' + chr(10))}"
            for sentence in sentences
        ).strip()

    def edited(self, text, num_edits):
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.words(1) + "x"
        return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text, shingle_size=5):
    words = split_words((text or "").lower())
    return list(zip(*(words[offset:] for offset in range(shingle_size)), strict=False))


def weighted_jaccard(left, right):
    left, right = Counter(left), Counter(right)
    return (left & right).total() / max((left | right).total(), 1)


def table(spark, rows, schema="doc_id long, text string", partitions=3):
    return create_literal_df(spark, list(rows), schema).repartition(partitions)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator creates."""
    return df.selectExpr("*", *(f"map('clash', 1) AS {name}" for name in names))
