"""A fastText-style text classifier using supervised subword embeddings (Joulin et al., 2017).

Every word, word bigram and character n-gram is hashed to a learned embedding. A document is the
mean of its embeddings, and a softmax layer maps that to class probabilities. Mean pooling cannot
detect repetition, so each word also adds a feature for the distance to its previous occurrence.

Training uses stochastic gradient descent on a bounded sample. For inference, the embeddings are
premultiplied by the output weights and broadcast as a fixed-size table with one logit per bucket
and class, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, when, xxhash64

from plantlake.llm.arrays import sizes_to_bounds, members, mix64
from plantlake.llm.words import Words, iter_text_blocks, select_texts, hash_windows
from plantlake.staging import create_literal_df

# Every text includes this feature, so the mean is defined even for empty texts.
_EOS_BUCKET = 0
# AdaGrad settings for the embeddings: the learning rate multiplier and the initial value of the
# squared-gradient accumulator.
_VECTOR_RATE, _INITIAL_SQUARES = 2.0, 0.01


@dataclass(frozen=True)
class TrainingSettings:
    """Model and training hyperparameters.

    The training sample is capped at ``max_examples`` labelled documents and ``max_bytes`` of total
    text. Documents are sampled by id hash and never truncated. ``updates`` is the number of
    single-document SGD steps.
    """

    classes: int = 2
    buckets: int = 1 << 19
    dimensions: int = 16
    char_ngrams: tuple[int, ...] = (2, 3, 4)
    learning_rate: float = 1.0
    updates: int = 20_000
    max_examples: int = 10_000
    max_bytes: int = 24 << 20
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model: one embedding per hash bucket, and the output layer's weights and biases."""

    char_ngrams: tuple[int, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the class ``probabilities`` predicted from each row's ``text``.

        Empty and null texts get the same well-defined result. Duplicate rows and null ids are
        preserved.
        """
        logits = docs.sparkSession.sparkContext.broadcast(
            (self.embeddings @ self.weights).T.copy()
        )
        char_ngrams = self.char_ngrams
        biases = self.biases

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, 2 << 20):
                features = _Features(block["text"], char_ngrams, logits.value.shape[1])
                scores = _softmax(features.means(logits.value) + biases)
                probabilities = pa.ListArray.from_arrays(
                    np.arange(len(block) + 1) * len(biases), scores.ravel()
                )
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], "probabilities": probabilities}
                )

        return select_texts(docs).mapInArrow(
            score_batches, "doc_id long, probabilities array<double>"
        )


def train_classifier(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> SubwordClassifier:
    """Train a classifier on ``text``, using the zero-based ``label`` per ``doc_id`` in ``labels``.

    Null, out-of-range, conflicting and unmatched labels are ignored, and rows are deduplicated.
    With no training examples, the model predicts a uniform distribution. The result does not
    depend on the order or partitioning of the input.
    """
    sample = _sample_examples(docs, labels, settings)
    examples = [
        example
        for block in iter_text_blocks(sample.to_batches())
        for example in _Features(
            block["text"], settings.char_ngrams, settings.buckets
        ).counts()
    ]
    return _train_sgd(examples, sample["label"].to_numpy(), settings)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> pa.Table:
    """Sample labelled documents, shuffling only ids and sizes, then fetch the sampled texts."""
    label, texts = col("label"), select_texts(docs)
    valid_labels = (
        labels.filter(label.between(0, settings.classes - 1))
        .groupBy("doc_id")
        .agg(
            when(F.min(label) == F.max(label), F.min(label).cast("int")).alias("label")
        )
        .dropna()
    )
    sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")).alias("size"))
    candidates = valid_labels.join(sizes, "doc_id").orderBy(
        xxhash64("doc_id", lit(settings.seed))
    )
    sampled_rows = []
    remaining_bytes = settings.max_bytes
    for row in candidates.limit(settings.max_examples).collect():
        if row.size <= remaining_bytes:
            sampled_rows.append((row.doc_id, row.label))
            remaining_bytes -= row.size
    sampled_labels = create_literal_df(
        docs.sparkSession, sampled_rows, "doc_id long, label int"
    )
    examples = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    return examples.agg(F.max("text").alias("text")).toArrow().sort_by("doc_id")


class _Features:
    """Hashed features for a block of texts. Subword features are computed once per distinct word.

    Each feature group is a pair of bucket ids and the offsets of each word or text into them.
    """

    def __init__(
        self, texts: pa.Array, char_ngrams: tuple[int, ...], buckets: int
    ) -> None:
        words = Words(texts)
        encoded = words.strings().dictionary_encode()
        vocab = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        self._bounds = words.bounds
        self._texts = members(np.diff(words.bounds))[0]

        # Pad words with spaces so that prefixes and suffixes differ from interior n-grams.
        padded = pc.binary_join_element_wise("", vocab, "", " ")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[
            0
        ].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
        char_bounds = sizes_to_bounds(pc.utf8_length(padded).to_numpy())
        hashes = Words(vocab).hashes()
        word_features = [(hashes, np.arange(len(vocab) + 1))]
        word_features += [
            hash_windows(code_points, char_bounds, width) for width in char_ngrams
        ]
        text_features = [
            hash_windows(mix64(hashes)[self._words], words.bounds, 2),
            (mix64(self._recency() + 1), words.bounds),
        ]
        self._of_words, self._of_texts = (
            [
                (((hashed >> 32) * buckets >> 32).astype(np.int32), bounds)
                for hashed, bounds in groups
            ]
            for groups in (word_features, text_features)
        )

    def _recency(self) -> np.ndarray:
        """Return the bit length of each word's distance to its previous use in the text, or 0."""
        positions = np.sort(
            self._words.astype(np.int64) << 32 | np.arange(len(self._words))
        )
        gaps = np.diff(positions)
        positions = positions & 0xFFFFFFFF
        previous, current = positions[:-1], positions[1:]
        is_repeat = (gaps == current - previous) & (
            self._texts[previous] == self._texts[current]
        )
        bit_lengths = np.zeros(len(positions), np.uint64)
        bit_lengths[current[is_repeat]] = np.frexp(gaps[is_repeat])[1]
        return bit_lengths

    def means(self, tables: np.ndarray) -> np.ndarray:
        """Mean-pool each lookup table's entries over each text's features."""

        def sum_features(groups: list, table: np.ndarray | None) -> np.ndarray:
            if table is None:
                return sum(np.diff(bounds) for _, bounds in groups)
            cumsums = (
                (np.cumsum(table[ids], dtype=float), bounds) for ids, bounds in groups
            )
            return sum(
                np.diff(np.append(0, cumsum)[bounds]) for cumsum, bounds in cumsums
            )

        def sum_per_text(table: np.ndarray | None) -> np.ndarray:
            word_sums = sum_features(self._of_words, table)[self._words]
            text_sums = sum_features(self._of_texts, table)
            return text_sums + np.bincount(self._texts, word_sums, len(text_sums))

        totals = (
            np.column_stack([sum_per_text(table) for table in tables])
            + tables[:, _EOS_BUCKET]
        )
        return totals / (sum_per_text(None) + 1)[:, None]

    def counts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct bucket ids and their counts for each text."""
        for i, (start, stop) in enumerate(pairwise(self._bounds)):
            word_ids = self._words[start:stop]
            parts = [np.array([_EOS_BUCKET], np.int32)]
            parts += [
                bucket_ids[bounds[i] : bounds[i + 1]]
                for bucket_ids, bounds in self._of_texts
            ]
            for bucket_ids, bounds in self._of_words:
                word_indices, offsets = members(bounds[word_ids + 1] - bounds[word_ids])
                parts.append(bucket_ids[bounds[word_ids][word_indices] + offsets])
            buckets, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield buckets, counts.astype(np.min_scalar_type(counts.max()))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    settings: TrainingSettings,
) -> SubwordClassifier:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero.

    Embeddings use AdaGrad, since a rare word contributes too little to the mean to be learned at a
    rate that suits common words.
    """
    rng = np.random.default_rng(settings.seed)
    dimensions = settings.dimensions
    embeddings = (
        2 * rng.random((settings.buckets, dimensions), np.float32) - 1
    ) / dimensions
    weights = np.zeros((dimensions, settings.classes), np.float32)
    biases = np.zeros(settings.classes, np.float32)
    sq_grad_sums = np.full(settings.buckets, _INITIAL_SQUARES, np.float32)
    # View each embedding as one opaque value so it can be written back with a single copy.
    row_view = embeddings.view(f"V{embeddings.strides[0]}").ravel()

    for step in range(settings.updates if examples else 0):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        index = order[step % len(examples)]
        buckets, counts = examples[index]
        freqs = counts.astype(np.float32) / int(counts.sum())
        vectors = embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        error = _softmax(hidden @ weights + biases)
        error[labels[index]] -= 1
        grad = weights @ error
        lr = settings.learning_rate * (1 - step / settings.updates)
        sq_grad_sums[buckets] = updated_sums = sq_grad_sums[buckets] + freqs**2 * (
            grad @ grad
        )
        vectors -= np.outer(freqs / np.sqrt(updated_sums), _VECTOR_RATE * lr * grad)
        row_view[buckets] = vectors.view(row_view.dtype).ravel()
        weights -= np.outer(hidden, lr * error)
        biases -= lr * error / dimensions
    return SubwordClassifier(settings.char_ngrams, embeddings, weights, biases)
