"""Match each run of shingles to a similar earlier run, if any, using prefix filtering.

If a match may be missing ``k`` of a run's shingles, it must contain one of any ``k + 1`` of them.
Each query run therefore uses its ``k + 1`` rarest shingles, its *probes*, as lookup keys. It is
compared with each earlier source passage containing the probe until one matches or none are left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate
from operator import or_

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from plantlake.llm.arrays import sizes_to_bounds, find_run_bounds, rolling_sums

_RUN_BATCH_SIZE = 1 << 15
_ASKED_AT_ONCE = 1 << 13

# Document id, start position, and the shingles from that position packed as 32-bit integers.
Passage = tuple[int, int, bytes]


def select_probes(
    rarity: np.ndarray, starts: np.ndarray, span: int, min_overlap: int
) -> np.ndarray:
    """Return each probe's rarity rank, and the first and last of the nearby ``starts`` using it.

    ``rarity`` ranks the shingles, rarest first. It is -1 for shingles not in any earlier document.
    """
    results = [np.empty((3, 0), np.int64)]
    num_probes = min(span - min_overlap + 1, span)
    for offset in range(0, len(starts), _RUN_BATCH_SIZE):
        batch_starts = starts[offset : offset + _RUN_BATCH_SIZE]
        rarest = np.sort(sliding_window_view(rarity, span)[batch_starts])[
            :, :num_probes
        ]
        pairs = (rarest * len(rarity) + batch_starts[:, None])[rarest >= 0]
        probe, start = np.divmod(np.unique(pairs), len(rarity))
        # Split long ranges to bound the memory used by each comparison.
        bounds = find_run_bounds(
            probe, np.cumsum(np.diff(start, prepend=0) >= span), start // (16 * span)
        )
        results.append(
            np.stack([probe[bounds[:-1]], start[bounds[:-1]], start[bounds[1:] - 1]])
        )
    return np.concatenate(results, axis=1)


def find_tile_candidates(
    rows: Iterable[tuple[bool, Passage]], span: int, min_overlap: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Match query passages against preceding sources, yielding ``doc_id`` and each candidate match.

    Each row flags its passage as a source (true) or a query (false). Queries are processed in
    batches of bounded size, so the sources are only indexed by the shingles of one batch.
    """
    sources, queries, batch_size = [], [], 0

    def match_batch() -> Iterator[tuple[int, int, int, int, int]]:
        index = PassageIndex(
            sources, _tokens(query for query, _ in queries), span, min_overlap
        )
        for query, num_preceding in queries:
            for candidate in index.trace(query[1], _tokens([query]), num_preceding):
                yield query[0], *candidate

    for is_source, passage in rows:
        if is_source:
            sources.append(passage)
        elif sources:
            queries.append((passage, len(sources)))
            batch_size += len(passage[2]) // 4
            if batch_size >= _ASKED_AT_ONCE:
                yield from match_batch()
                queries, batch_size = [], 0
    if queries:
        yield from match_batch()


def _tokens(passages: Iterable[Passage]) -> np.ndarray:
    return np.frombuffer(b"".join([packed for _, _, packed in passages]), "<u4")


class PassageIndex:
    """Inverted index of passages sharing a probe, keyed by query shingle, with bitset postings."""

    def __init__(
        self,
        passages: list[Passage],
        query_shingles: np.ndarray,
        span: int,
        min_overlap: int,
    ) -> None:
        self._passages = passages
        self._span = span
        self._needed = min_overlap
        self._asked = np.sort(query_shingles)
        self._asked = self._asked[np.append(True, self._asked[1:] != self._asked[:-1])]
        tokens = _tokens(passages)
        sizes = [len(packed) // 4 for _, _, packed in passages]
        # Prefilter on the low 16 bits to skip the binary search for most shingles not in any query.
        prefilter = np.zeros(1 << 16, bool)
        prefilter[self._asked.astype(np.uint16)] = True
        hits = np.flatnonzero(prefilter.take(tokens.astype(np.uint16)))
        tokens = tokens[hits]
        passage_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[hits]
        rank = self._asked.searchsorted(tokens)
        flat_idx = (rank * len(sizes) + passage_idx)[
            self._asked.take(rank, mode="clip") == tokens
        ]
        self._counts = np.zeros(
            (len(self._asked), len(sizes)), np.min_scalar_type(max(sizes))
        )
        np.add.at(self._counts.ravel(), flat_idx, self._counts.dtype.type(1))
        self._holding = _to_bitsets(self._counts > 0)
        self._holding_often: dict[tuple[int, int], int] = {}

    def trace(
        self, position: int, tokens: np.ndarray, num_preceding: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``first``, ``last``, ``source_id`` and ``shift`` for query runs that have a match.

        Only the first ``num_preceding`` passages are searched.
        """
        span = self._span
        query = tokens.tolist()
        preceding_mask = (1 << num_preceding) - 1
        ranks = self._asked.searchsorted(tokens).tolist()
        postings = [self._holding[rank] for rank in ranks]
        endpoints = enumerate(zip(postings, postings[span - 1 :], strict=False))
        untried = {
            start: common
            for start, (first, last) in endpoints
            if (common := first & last & preceding_mask)
        }
        unmatched, is_pruned = dict(untried), False
        while untried:
            candidates = reduce(or_, untried.values())
            earliest = candidates & -candidates
            source_id, source_position, packed = self._passages[
                earliest.bit_length() - 1
            ]
            cum_hits = [
                0,
                *accumulate([sources & earliest > 0 for sources in postings]),
            ]
            candidate_starts = [
                start
                for start, sources in unmatched.items()
                if sources & earliest
                and cum_hits[start + span] - cum_hits[start] >= self._needed
            ]
            for starts, shift in self._alignments(
                query, np.frombuffer(packed, "<u4"), candidate_starts
            ):
                for start in starts:
                    del untried[start], unmatched[start]
                doc_shift = source_position + shift - position
                yield position + starts[0], position + starts[-1], source_id, doc_shift
            for start, sources in list(untried.items()):
                if (sources := sources & ~earliest) and not is_pruned:
                    sources = self._ample(sources, ranks[start : start + span])
                if sources:
                    untried[start] = sources
                else:
                    del untried[start]
            is_pruned = True

    def _ample(self, candidates: int, ranks: list[int]) -> int:
        """Keep candidates containing enough of a run's shingles anywhere, counting repeats."""
        missing_at_most = [candidates] * (self._span - self._needed + 1)
        seen = {}
        for rank in ranks:
            occurrences = seen[rank] = seen.get(rank, 0) + 1
            sources = (
                self._holding[rank]
                if occurrences == 1
                else self._holding_at_least(rank, occurrences)
            )
            if candidates & ~sources:
                for count in range(len(missing_at_most) - 1, 0, -1):
                    missing_at_most[count] &= sources | missing_at_most[count - 1]
                missing_at_most[0] &= sources
                if not (candidates := missing_at_most[-1]):
                    break
        return candidates

    def _holding_at_least(self, rank: int, min_count: int) -> int:
        if (rank, min_count) not in self._holding_often:
            (self._holding_often[rank, min_count],) = _to_bitsets(
                self._counts[rank, None] >= min_count
            )
        return self._holding_often[rank, min_count]

    def _alignments(
        self, query: list[int], source: np.ndarray, starts: list[int]
    ) -> Iterator[tuple[list[int], int]]:
        """Yield the starts of query runs that match any source run, grouped by shift.

        Most runs are resolved by a shift that aligns the first or last shingle of one of them, so
        those shifts are tried first.
        """
        if not starts:
            return
        span, source_list = self._span, source.tolist()
        for anchor in (0, span - 1):
            shift = source_list.index(query[starts[0] + anchor]) - starts[0] - anchor
            if matches := self._similar(query, source_list, starts, shift):
                yield matches, shift
                if not (starts := sorted(set(starts).difference(matches))):
                    return
        yield from self._at_any_shift(
            np.array(query, source.dtype), source, np.array(starts)
        )

    def _similar(
        self, query: list[int], source: list[int], starts: list[int], shift: int
    ) -> list[int]:
        """Return the starts of query runs that match the source run at ``start + shift``."""
        span = self._span
        candidate_starts = set(starts)
        matches = []
        first = max(starts[0], -shift)
        last = min(starts[-1], len(source) - span - shift)
        surplus, num_missing = defaultdict(int), 0
        for end in range(first, last + span):
            start = end - span + 1
            # Slide both windows: add the shingles at the end and remove those before the start.
            updates = [(query[end], source[end + shift])]
            if start > first:
                updates.append((source[start - 1 + shift], query[start - 1]))
            for added, removed in updates:
                if added != removed:
                    num_missing += (surplus[added] >= 0) - (surplus[removed] > 0)
                    surplus[added] += 1
                    surplus[removed] -= 1
            if (
                start >= first
                and start in candidate_starts
                and span - num_missing >= self._needed
            ):
                nearby = source[max(start + shift - span, 0) : start + shift + 2 * span]
                if (
                    query[start] == source[start + shift] or query[start] in nearby
                ) and (query[end] == source[end + shift] or query[end] in nearby):
                    matches.append(start)
        return matches

    def _at_any_shift(
        self, query: np.ndarray, source: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[list[int], int]]:
        """Compare the query runs at ``starts`` with all source runs, and group matches by shift.

        A run's *bag* holds its count of each distinct query shingle. Two bags are only compared if
        enough of the query run's shingles occur at least once in the source run.
        """
        span = self._span
        is_unmatched = np.ones(len(query), bool)
        unique_shingles, rank = np.unique(query, return_inverse=True)
        source_one_hot = source[:, None] == unique_shingles
        source_starts = np.flatnonzero(
            rolling_sums(source_one_hot.any(axis=1), span) >= self._needed
        )
        if not len(source_starts):
            return
        query_cumsum = _seen(query[:, None] == unique_shingles)
        source_cumsum = _seen(source_one_hot)
        dtype = np.min_scalar_type(span)
        query_bags = (query_cumsum[starts + span] - query_cumsum[starts]).astype(dtype)
        source_bags = (
            source_cumsum[source_starts + span] - source_cumsum[source_starts]
        ).astype(dtype)
        low = np.maximum(source_starts - span, 0)
        high = np.minimum(source_starts + 2 * span, len(source))
        nearby = (source_cumsum[high] > source_cumsum[low]).T
        max_overlap = (
            query_bags.astype(np.float32) @ (source_bags > 0).astype(np.float32).T
        )
        ends_nearby = nearby[rank[starts]] & nearby[rank[starts + span - 1]]
        row, column = np.nonzero(ends_nearby & (max_overlap >= self._needed))
        is_match = (
            np.minimum(query_bags[row], source_bags[column]).sum(axis=1) >= self._needed
        )
        start = starts[row]
        shift = source_starts[column] - starts[row]
        weight = max_overlap[row, column]
        while is_match.any():
            shift_weights = np.bincount(shift + len(query), weight)
            valid_shifts = np.sort(shift[is_match])
            best_shift = int(
                valid_shifts[shift_weights[valid_shifts + len(query)].argmax()]
            )
            matches = start[is_match & (shift == best_shift)]
            yield matches.tolist(), best_shift
            is_unmatched[matches] = False
            remaining = is_unmatched[start]
            start = start[remaining]
            shift = shift[remaining]
            weight = weight[remaining]
            is_match = is_match[remaining]


def _to_bitsets(flags: np.ndarray) -> list[int]:
    """Pack each row of a boolean matrix into an integer bitset."""
    packed = np.packbits(flags, axis=1, bitorder="little")
    rows = packed.view(f"V{packed.shape[1]}").ravel().tolist()
    return [int.from_bytes(row, "little") for row in rows]


def _seen(flags: np.ndarray) -> np.ndarray:
    """Return the column-wise prefix sums of ``flags``, with a leading row of zeros."""
    prefix_sums = np.zeros((len(flags) + 1, flags.shape[1]), np.int32)
    np.cumsum(flags, axis=0, dtype=np.int32, out=prefix_sums[1:])
    return prefix_sums


def compute_run_overlaps(
    query: np.ndarray, source: np.ndarray, span: int
) -> np.ndarray:
    """Return the multiset overlap of each pair of aligned runs in two texts of equal length.

    A shingle's surplus (query count minus source count) changes when it enters or leaves a run. It
    ends at zero, so one cumulative sum over all changes, sorted by shingle and position, tracks
    every shingle's surplus.
    """
    mismatches = np.flatnonzero(query != source)
    positions = np.concatenate(
        [mismatches, mismatches, mismatches + span, mismatches + span]
    )
    order = np.lexsort(
        (positions, np.concatenate([query[mismatches], source[mismatches]] * 2))
    )
    surplus = np.maximum(
        sizes_to_bounds(np.repeat([1, -1, -1, 1], len(mismatches))[order]), 0
    )
    deltas = np.bincount(positions[order], np.diff(surplus), len(query)).astype(
        np.int64
    )
    return span - np.cumsum(deltas)[span - 1 : len(query)]
