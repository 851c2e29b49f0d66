"""An unsupervised label model for rules that vote or abstain (Dawid and Skene, 1979).

Each document has a latent class, good or bad. Given that class, rules vote independently, each
with its own probabilities. Documents with the same votes are interchangeable, so
expectation-maximisation (EM) only needs the count of each vote pattern: at most ``3 ** rules``
counts, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

BAD, ABSTAIN, GOOD = 0, 1, 2

# Prior probabilities that a rule votes bad, abstains or votes good on a document of each class.
# The prior prevents label switching, and keeps a corpus that has only good documents from being
# split in two.
_PRIOR_VOTES = {GOOD: (0.02, 0.28, 0.70), BAD: (0.45, 0.45, 0.10)}
# Prior strength per class, as a pseudo-count: this fraction of the corpus plus a few documents.
_PRIOR_SHARE, _PRIOR_DOCUMENTS = 0.02, 5


@dataclass(frozen=True)
class LabelModel:
    """Class proportions (``shares``) and vote probabilities (``rates[class][rule][vote]``)."""

    shares: Mapping[int, float]
    rates: Mapping[int, Sequence[Sequence[float]]]

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds of good versus bad."""
        return math.log(self.shares[GOOD] / self.shares[BAD])

    def evidence(self, rule: int, vote: int) -> float:
        """Return the log-likelihood ratio that a vote adds to the log odds."""
        return math.log(self.rates[GOOD][rule][vote] / self.rates[BAD][rule][vote])

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document with these votes is good."""
        log_odds = self.prior_log_odds + sum(
            self.evidence(*rule_vote) for rule_vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds))

    def accuracy(self, rule: int) -> float:
        """Return the probability that the rule is correct when it does not abstain."""
        correct, incorrect = (
            sum(
                self.shares[label] * self.rates[label][rule][vote]
                for label, vote in cases
            )
            for cases in (((GOOD, GOOD), (BAD, BAD)), ((GOOD, BAD), (BAD, GOOD)))
        )
        return correct / (correct + incorrect)


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    can_vote_good: Sequence[bool],
    tolerance: float = 1e-7,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit the model with EM, given the document count of each vote pattern.

    ``can_vote_good`` indicates for each rule whether it ever votes good.
    """
    prior_strength = _PRIOR_DOCUMENTS + _PRIOR_SHARE * sum(pattern_counts.values())

    def get_prior_counts(label: int, votes_good: bool) -> list[float]:
        bad, abstain, good = (prior_strength * rate for rate in _PRIOR_VOTES[label])
        return [bad, abstain, good] if votes_good else [bad, abstain + good, 0.0]

    def run_m_step(posteriors: Mapping[tuple[int, ...], float]) -> LabelModel:
        totals, rates = {}, {}
        for label in (GOOD, BAD):
            vote_counts = [
                get_prior_counts(label, votes_good) for votes_good in can_vote_good
            ]
            for votes, p_good in posteriors.items():
                weight = pattern_counts[votes] * (
                    p_good if label == GOOD else 1 - p_good
                )
                for counts, vote in zip(vote_counts, votes, strict=True):
                    counts[vote] += weight
            totals[label] = sum(vote_counts[0])
            rates[label] = [
                [count / totals[label] for count in counts] for counts in vote_counts
            ]
        return LabelModel(
            {label: totals[label] / sum(totals.values()) for label in totals}, rates
        )

    model, posteriors = run_m_step({}), dict.fromkeys(sorted(pattern_counts), -1.0)
    for _ in range(max_iterations):
        previous, posteriors = posteriors, {
            votes: model.posterior(votes) for votes in posteriors
        }
        model = run_m_step(posteriors)
        if all(
            abs(posteriors[votes] - previous[votes]) < tolerance for votes in posteriors
        ):
            break
    return model
