"""Score documents with an n-gram model trained on the corpus itself.

The model keeps every n-gram, so it grows with the corpus and is never collected on one node. Each
block of documents emits its local counts and receives the global counts of the same n-grams. These
cover all states and arcs of the backoff automaton that its texts can reach. One order is counted
at a time, so scratch space only holds the shuffle data of a single order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from plantlake.llm.arrays import GOLDEN_RATIO_64, mix64, dense_rank
from plantlake.llm.automaton import BackoffAutomaton, Smoothing
from plantlake.llm.tally import (
    Columns,
    pack_columns,
    pack_table,
    read_answers,
    sum_counts,
    tally,
    unpack,
    unpack_table,
)
from plantlake.llm.words import Words, iter_text_blocks, select_texts
from plantlake.staging import stage, stage_result

# The end-of-sequence (EOS) token has hash 0, so it has id 0 in every block's sorted vocabulary.
_EOS_TOKEN = 0
_BLOCKS_SCHEMA = "doc_ids array<long>, held_out array<boolean>, words binary, tokens binary, trained long"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double"
)


def score_documents(
    docs: DataFrame,
    held_out: Column | bool = False,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Score every row with a model trained on the rows that are not ``held_out``.

    Reads ``doc_id`` and ``text``. A text is tokenised into its words, with A-Z lowercased, plus one
    EOS token. An empty or null text has only the EOS token. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10 probabilities
    ``unigram_score`` and ``score``, and ``perplexity``. The unigram model uses add-one smoothing,
    with one extra entry for all out-of-vocabulary words.

    Duplicate rows and rows with a null id are each counted and scored. A null ``held_out`` is
    treated as true. Without training rows every score is 0. Words and n-grams are identified by
    64-bit hashes. ``block_bytes`` only affects task size.
    """
    if order < 1:
        raise ValueError("An n-gram model has an order of at least 1.")
    texts = select_texts(docs, coalesce(lit(held_out), lit(True)).alias("held_out"))
    scores = stage_result(
        docs.sparkSession, lambda: _score_texts(texts, order, smoothing, block_bytes)
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _score_texts(
    texts: DataFrame, order: int, smoothing: Smoothing, block_bytes: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_encode_block, iter_text_blocks(batches, block_bytes))

    encoded = texts.mapInArrow(encode_batches, _BLOCKS_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    blocks, metrics = stage(encoded, tokens=F.sum("trained"))

    staged_counts = []
    for length in range(1, order + 1):
        global_counts = tally(
            blocks, metrics["rows"], sum_counts, table_of=partial(_count_ngrams, length)
        )
        staged_counts.append(
            stage(global_counts.withColumn("length", lit(length)), seen=F.sum("n_keys"))
        )
    counts = staged_counts[0].rows
    for higher_order in staged_counts[1:]:
        counts = counts.union(higher_order.rows)
    train_tokens = metrics["tokens"]
    vocab_size = staged_counts[0].measures["seen"]

    def score_group(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, order, smoothing, train_tokens, vocab_size)

    return (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )


def _encode_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a block as one row holding its vocabulary, training counts and token ids."""
    words = Words(pc.ascii_lower(block["text"]))
    hashes = np.insert(words.hashes(), words.bounds[1:], _EOS_TOKEN)
    unique_idx, tokens = dense_rank(hashes)
    train_mask = np.repeat(
        ~block["held_out"].to_numpy(False), np.diff(words.bounds) + 1
    )
    counts = np.bincount(tokens[train_mask], minlength=len(unique_idx))
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
            "held_out": pa.ListArray.from_arrays([0, len(block)], block["held_out"]),
            "words": [pack_table(hashes[unique_idx], counts)],
            "tokens": [pack_columns(tokens)],
            "trained": [counts.sum()],
        }
    )


class _EncodedBlock:
    """An encoded block: its ``tokens``, and the ``starts`` and ``sizes`` of its texts."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self._hashes = unpack_table(row["words"][0].as_py())[0]
        (self.tokens,) = unpack(row["tokens"][0].as_py())
        self.doc_ids = row["doc_ids"][0].values
        self.held_out = row["held_out"][0].values
        bounds = np.append(0, np.flatnonzero(self.tokens == _EOS_TOKEN) + 1)
        self.starts = bounds[:-1]
        self.sizes = np.diff(bounds)

    def before(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token within each text, with ``fill_value`` at its start."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams that end at each token, for n = 2, 3 and so on."""
        ngram_hashes = word_hashes = self._hashes[self.tokens]
        while True:
            ngram_hashes = mix64(
                self.before(ngram_hashes, 1) * GOLDEN_RATIO_64 + word_hashes
            )
            yield ngram_hashes


def _count_ngrams(length: int, row: pa.RecordBatch) -> Columns:
    """Return a block's n-grams and training counts (0 for n-grams only in held-out texts)."""
    if length == 1:
        return unpack_table(row["words"][0].as_py())
    block = _EncodedBlock(row)
    ngram_hashes = next(islice(block.ngrams(), length - 2, None))
    unique_hashes, counts = np.unique(ngram_hashes, return_counts=True)
    held_out = np.repeat(block.held_out.to_numpy(False), block.sizes)
    held_out_hashes, held_out_counts = np.unique(
        ngram_hashes[held_out], return_counts=True
    )
    counts[np.searchsorted(unique_hashes, held_out_hashes)] -= held_out_counts
    return unique_hashes, counts


def _score_block(
    row: pa.Table,
    global_counts: pa.Table,
    order: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    def get_counts(length: int) -> np.ndarray:
        return read_answers(
            global_counts.filter(pc.equal(global_counts["length"], length))
        )[0]

    block = _EncodedBlock(row)
    word_counts = get_counts(1)
    unigram_probs = (word_counts + 1) / (train_tokens + vocab_size + 1)
    automaton = BackoffAutomaton(word_counts, unigram_probs, _EOS_TOKEN, smoothing)
    lower_order_ids = block.tokens
    for length, ngram_hashes in zip(range(2, order + 1), block.ngrams(), strict=False):
        unique_idx, ngram_ids = dense_rank(ngram_hashes)
        history = block.before(lower_order_ids, -1)[unique_idx]
        automaton.extend(
            history,
            block.tokens[unique_idx],
            lower_order_ids[unique_idx],
            get_counts(length),
        )
        lower_order_ids = ngram_ids

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.held_out,
            "n_tokens": block.sizes,
            "n_known": np.add.reduceat(
                np.sign(word_counts)[block.tokens], block.starts
            ),
            "train_tokens": np.full(len(block.sizes), train_tokens),
            "unigram_score": np.add.reduceat(
                np.log10(unigram_probs)[block.tokens], block.starts
            ),
            "score": np.add.reduceat(
                automaton.log_probabilities(block.tokens), block.starts
            ),
        }
    )
