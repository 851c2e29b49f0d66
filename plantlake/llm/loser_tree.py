"""K-way merge of sorted runs using a loser tree (Knuth, volume 3, section 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge ascending runs into one ascending stream, breaking ties by run order.

    Each internal node stores the loser of its comparison, so the item that replaces a winner is
    only compared along the path from its leaf to the root, once per level.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def read_next_entry(run_idx: int) -> tuple:
        """Return the entry for the run's next item, or a sentinel that sorts last if exhausted."""
        for item in iterators[run_idx]:
            return False, item, run_idx
        return True, run_idx, run_idx

    winners = [None] * num_runs + [
        read_next_entry(run_idx) for run_idx in range(num_runs)
    ]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if num_runs else (True,)
    while not winner[0]:
        _, item, run_idx = winner
        yield item
        winner = read_next_entry(run_idx)
        node = (num_runs + run_idx) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
