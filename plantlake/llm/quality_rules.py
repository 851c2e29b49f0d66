"""Score document quality with heuristic rules whose votes are weighted by a label model.

Each rule votes good or bad, or abstains. The label model estimates each rule's reliability from
their agreement, and documents are filtered on the posterior probability, so a good document can
fail one rule and still be kept. All per-document logic uses Spark SQL expressions, and the only
shuffle in scoring is the aggregation of vote pattern counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    char_length,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from plantlake.functions.payload import evaluate_once
from plantlake.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from plantlake.llm.words import select_texts
from plantlake.staging import stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Letters with at most a leading capital, optionally hyphenated, quoted or followed by punctuation.
_PLAIN_WORD_PATTERN = (
    r"""["'(\[«„“‘¿¡]?\p{L}[\p{Ll}\p{Lo}\p{M}]*+(?:['’-]\p{L}++)*+"""
    r"""["')\]»“”’]?[.,;:!?]?["')»“”]?"""
)
# Skips plain words, with a fast path for the common a-z case, and captures the next non-plain word.
_NEXT_NON_PLAIN_WORD_PATTERN = (
    rf"\G(?:\s*+(?:[a-z]++|{_PLAIN_WORD_PATTERN})(?!\S))*+\s*+(\S++)"
)
_SENTENCE_END_PATTERN = r"""[.!?](?<=[\p{Ll}\p{Lo}\p{N}"')»”].)["')»“”]?(?!\S)"""
_TERMINAL_PUNCTUATION_PATTERN = r"""[.!?…。"'»“”)]\s*+$"""


class Rule(NamedTuple):
    """SQL predicates on ``compute_text_statistics`` columns. The rule abstains if neither holds."""

    name: str
    bad: str
    good: str | None = None


RULES = (
    Rule(
        "plain_words",
        "n_plain_words < 0.6 * n_words",
        "n_plain_words >= 0.85 * n_words",
    ),
    Rule(
        "sentences",
        "n_words > 200 * (n_sentences + 0.5)",
        "n_sentences > 0 AND n_words BETWEEN 4 * n_sentences AND 60 * n_sentences",
    ),
    Rule(
        "line_ends",
        "n_finished_lines < 0.12 * n_lines",
        "n_finished_lines > 0.7 * n_lines",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters < 0.7 * word_chars"),
    Rule("wordless_words", "n_letterless_words > 0.2 * n_words"),
    Rule("capitals", "n_capitals > 0.4 * n_letters"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("duplicate_lines", "n_dup_lines > 1 AND n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", "n_repeat_words > 20 + 0.3 * n_words"),
    Rule("variety", "n_distinct_words < least(0.3 * n_words, 3 * sqrt(n_words))"),
)


class QualityResult(NamedTuple):
    """Per-document quality results and the fitted label model."""

    verdicts: DataFrame
    model: LabelModel


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> QualityResult:
    """Compute text statistics, ``base_failed``, ``kept`` and ``quality`` for each row.

    ``quality`` is the posterior probability of being good, and ``objections`` lists the rules that
    voted bad. Texts that are too short or too repetitive give the rules too little signal, so they
    are flagged ``base_failed`` and never kept. This includes empty and null texts. Duplicate rows
    and rows with a null id are scored and counted like any other.
    """
    statistics = stage(compute_text_statistics(docs)).rows
    votes = [
        when(expr(rule.bad), BAD)
        .when(expr(rule.good or "false"), GOOD)
        .otherwise(ABSTAIN)
        for rule in rules
    ]
    patterns = statistics.groupBy(array(*votes)).count().collect()
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in patterns},
        [bool(rule.good) for rule in rules],
    )

    log_odds = lit(model.prior_log_odds)
    for index, (rule, vote) in enumerate(zip(rules, votes, strict=True)):
        possible_votes = (BAD, ABSTAIN, GOOD) if rule.good else (BAD, ABSTAIN)
        log_odds += lit([model.evidence(index, value) for value in possible_votes])[
            vote
        ]
    quality = 1 / (1 + exp(-log_odds))
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    failed_rules = [when(expr(rule.bad), rule.name) for rule in rules]
    scored = statistics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= min_probability),
            "quality": quality,
            "objections": array_compact(array(*failed_rules)),
        }
    )
    return QualityResult(scored, model)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass ``score_quality``, with all columns. Null ids are dropped."""
    passing_keys = (
        score_quality(docs, rules).verdicts.filter("kept").select("doc_id", "text_hash")
    )
    rows = select_texts(docs, struct("*").alias("row")).withColumn(
        "text_hash", xxhash64("text")
    )
    return rows.join(passing_keys, ["doc_id", "text_hash"], "left_semi").select("row.*")


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and counts computed over each full ``text``.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those in ``#*$%&|<>``. Blank
    lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_matching(strings: Column, pattern: str) -> Column:
        return size(F.filter(strings, lambda string: string.rlike(pattern)))

    def count_rare_chars(pattern: str) -> Column:
        return regexp_count("rare_chars", lit(pattern))

    word_chars = char_length(concat_ws("", words))
    counts = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": count_rare_chars(r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(col("hashes")),
        "n_lines": size(lines),
        "n_finished_lines": count_matching(lines, _TERMINAL_PUNCTUATION_PATTERN),
        "n_sentences": regexp_count(text, lit(_SENTENCE_END_PATTERN)),
        "n_plain_words": size(words) - size("odd_words"),
        "n_letterless_words": size("odd_words")
        - count_matching(col("odd_words"), r"\p{L}"),
        "n_distinct_words": size(array_distinct("hashes")),
        "n_letters": word_chars - count_rare_chars(r"[^a-z\s\p{L}\p{M}]"),
        "n_capitals": count_rare_chars(r"\p{Lu}"),
    }
    tokenized = select_texts(docs).withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    features = tokenized.withColumns(
        {
            "hashes": transform(words, lambda word: xxhash64(word)),
            "odd_words": regexp_extract_all(text, lit(_NEXT_NON_PLAIN_WORD_PATTERN), 1),
            # Strip a-z and spaces so symbol, capital and non-letter counts scan a shorter string.
            "rare_chars": regexp_replace(text, "[a-z ]++", ""),
        }
    )
    return features.select(
        "doc_id",
        xxhash64(text).alias("text_hash"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _count_repeated_trigram_words(hashes: Column) -> Column:
    """Count words covered by repeated trigrams, sorting to find duplicates in O(n log n)."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                get(sorted_trigrams, index + offset)["triple"] for offset in (-1, 1)
            )
            return (entry["triple"] == before) | (entry["triple"] == after)

        positions = transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda x: sequence(x["at"], x["at"] + 2),
        )
        return size(array_distinct(flatten(positions)))

    def count_repeated_words(trigrams: Column) -> Column:
        indexed = transform(
            trigrams, lambda trigram, i: struct(trigram.alias("triple"), i.alias("at"))
        )
        has_repeats = size(array_distinct(trigrams)) < size(trigrams)
        return when(
            has_repeats, evaluate_once(sort_array(indexed), count_covered_words)
        ).otherwise(0)

    end_hashes = F.slice(hashes, 3, size(hashes))
    trigrams = transform(
        end_hashes, lambda last, i: xxhash64(hashes[i], hashes[i + 1], last)
    )
    return evaluate_once(trigrams, count_repeated_words)
