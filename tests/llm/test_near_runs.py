from collections import Counter
from unittest.mock import patch

import numpy as np
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from plantlake.llm import near_runs
from plantlake.llm.near_runs import (
    PassageIndex,
    compute_run_overlaps,
    find_tile_candidates,
)

# Use few distinct shingles so runs contain duplicates. Two differ only in their high bits.
SHINGLES = st.sampled_from([0, 7, 7 + 2**16, 2**32 - 1])


def count_overlap(left, right):
    return (Counter(left) & Counter(right)).total()


def tile(rows):
    return [
        (is_source, (doc_id, 0, np.array(tokens, "<u4").tobytes()))
        for doc_id, (is_source, tokens) in enumerate(rows)
    ]


@given(
    st.lists(st.tuples(SHINGLES, SHINGLES), min_size=1, max_size=40), st.integers(1, 9)
)
@search(deadline=None)
def test_aligned_run_overlaps_count_duplicate_shingles(pairs, span):
    query, source = np.array(pairs, np.uint64).T
    assert compute_run_overlaps(query, source, span).tolist() == [
        count_overlap(query[pos : pos + span], source[pos : pos + span])
        for pos in range(len(pairs) - span + 1)
    ]


@given(
    st.lists(
        st.tuples(st.booleans(), st.lists(SHINGLES, min_size=6, max_size=22)),
        max_size=20,
    ),
    st.sampled_from([1, 30, 1000]),
)
@search(deadline=None)
def test_runs_match_earliest_similar_source_for_any_batch_size(rows, batch_size):
    def is_similar(query, start, source, pos):
        run = query[start : start + 6]
        endpoints_nearby = {run[0], run[-1]}.issubset(
            source[max(pos - 6, 0) : pos + 12]
        )
        return (
            0 <= pos <= len(source) - 6
            and endpoints_nearby
            and count_overlap(run, source[pos : pos + 6]) >= 5
        )

    expected, actual = {}, {}
    for doc_id, (is_source, query) in enumerate(rows):
        for start in [] if is_source else range(len(query) - 5):
            for source_id, (candidate_is_source, source) in enumerate(rows[:doc_id]):
                if candidate_is_source and any(
                    is_similar(query, start, source, pos) for pos in range(len(source))
                ):
                    expected.setdefault((doc_id, start), source_id)
    with patch.object(near_runs, "_ASKED_AT_ONCE", batch_size):
        for doc_id, first, last, source_id, shift in find_tile_candidates(
            tile(rows), 6, 5
        ):
            query, source = rows[doc_id][1], rows[source_id][1]
            starts = [
                pos
                for pos in range(first, last + 1)
                if is_similar(query, pos, source, pos + shift)
            ]
            assert (starts[0], starts[-1]) == (first, last)
            for start in starts:
                actual.setdefault((doc_id, start), source_id)
    assert actual == expected


def test_sources_with_too_few_phrase_repeats_are_not_aligned_individually():
    phrase = list(range(10))
    single_occurrence_rows = [
        (True, [*phrase, *range(100 * n, 100 * n + 60)]) for n in range(1, 301)
    ]
    rows = [*single_occurrence_rows, (True, phrase * 5), (False, phrase * 5)]
    align = PassageIndex._alignments
    with patch.object(
        PassageIndex, "_alignments", autospec=True, side_effect=align
    ) as spy:
        assert list(find_tile_candidates(tile(rows), 46, 41)) == [(301, 0, 4, 300, 0)]
    assert spy.call_count == 2
