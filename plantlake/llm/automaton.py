"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a word history, and each n-gram seen in training is an arc labelled with its last
word. If a state has no arc for a word, the automaton backs off along the failure arc, dropping the
oldest word of the history, and retries. The root (the empty history) has an arc for every word.

Weights use hierarchical Dirichlet smoothing (MacKay and Peto, 1995)::

    P(w | h) = (c(hw) + a(h) P(w | shorter h)) / (c(h) + a(h))

The prior ``a(h)`` grows as a power of ``c(h)``, like the number of distinct words following a
history. The backoff weight is ``a(h) / (c(h) + a(h))``, so each state's probabilities sum to one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROOT_STATE = 0
# Long inputs are split into segments of this many tokens, and scoring is vectorized across them.
_SEGMENT_LENGTH = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters. A history seen ``c`` times has prior ``strength * c ** growth``."""

    strength: float = 4.0
    growth: float = 0.75

    def prior(self, count: np.ndarray) -> np.ndarray:
        """Return the pseudocount assigned to the lower-order distribution."""
        return self.strength * np.maximum(count, 1) ** self.growth


class BackoffAutomaton:
    """Backoff model over word IDs ``0, 1, ...``, built up from unigrams one order at a time.

    Each document starts with an all-padding history, whose count is the number of training
    documents. Consuming the end-of-sequence token ``eos_id`` returns to this start state.
    """

    def __init__(
        self,
        counts: np.ndarray,
        probabilities: np.ndarray,
        eos_id: int,
        smoothing: Smoothing,
    ) -> None:
        self._words = len(counts)
        self._end = eos_id
        self._smoothing = smoothing
        self._texts = counts[eos_id]
        self._failure = np.array([ROOT_STATE])
        self._failure_weight = np.array([0.0])
        self._arcs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._start = ROOT_STATE
        # The current highest-order n-grams are not states, so their arcs target their suffixes.
        self._counts = counts
        self._probabilities = probabilities
        self._labels = self._seen = np.arange(len(counts))
        self._suffixes = np.full(len(counts), ROOT_STATE)

    def extend(
        self,
        history: np.ndarray,
        word: np.ndarray,
        suffix: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Add n-grams of the next order, turning those of the previous order into states.

        ``history`` and ``suffix`` index into the previous order and identify each n-gram without
        its last and first word, respectively. A history of -1 is the all-padding history.
        """
        states = len(self._failure) + np.arange(len(self._counts) + 1)
        self._arcs.append(self._longest_arcs(states[:-1]))
        history_counts = np.append(self._counts, self._texts)
        prior = self._smoothing.prior(history_counts)
        total = history_counts + prior
        self._failure = np.concatenate([self._failure, self._suffixes, [self._start]])
        self._failure_weight = np.append(self._failure_weight, np.log10(prior / total))
        self._start = states[-1]

        pseudocounts = prior[history] * self._probabilities[suffix]
        self._counts, self._probabilities = (
            counts,
            (counts + pseudocounts) / total[history],
        )
        self._labels, self._suffixes = (
            states[history] * self._words + word,
            states[suffix],
        )
        self._seen = np.flatnonzero(counts)

    def _longest_arcs(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        observed = self._seen[np.argsort(self._labels[self._seen])]
        return (
            self._labels[observed],
            np.log10(self._probabilities[observed]),
            targets[observed],
        )

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in concatenated, EOS-terminated documents.

        The context length is fixed, so warming up each segment on that many preceding tokens puts
        it in the same state as a single sequential pass would.
        """
        arcs = [*self._arcs, self._longest_arcs(self._suffixes)]
        labels, weights, targets = map(np.concatenate, zip(*arcs, strict=True))
        targets[labels % self._words == self._end] = self._start

        context_len = len(self._arcs)
        padded = np.pad(
            tokens,
            (context_len, -len(tokens) % _SEGMENT_LENGTH),
            constant_values=self._end,
        )
        segment_starts = np.arange(0, len(tokens), _SEGMENT_LENGTH)
        state = np.full(len(segment_starts), ROOT_STATE)
        scores = np.zeros((context_len + _SEGMENT_LENGTH, len(segment_starts)))
        for step, score in enumerate(scores):
            word = padded[segment_starts + step]
            pending = np.arange(len(segment_starts))
            while len(pending):
                lookup_keys = state[pending] * self._words + word[pending]
                arc = np.minimum(np.searchsorted(labels, lookup_keys), len(labels) - 1)
                has_arc = labels[arc] == lookup_keys
                matched = pending[has_arc]
                arc = arc[has_arc]
                pending = pending[~has_arc]
                score[matched] += weights[arc]
                state[matched] = targets[arc]
                score[pending] += self._failure_weight[state[pending]]
                state[pending] = self._failure[state[pending]]
        return scores[context_len:].T.ravel()[: len(tokens)]
