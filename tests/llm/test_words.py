from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantlake.llm.arrays import mix64
from plantlake.llm.tally import (
    pack_columns,
    pack_table,
    read_answers,
    sum_counts,
    tally,
    unpack,
)
from plantlake.llm.words import Words, hash_shingles, iter_text_blocks
from tests.llm.corpus import make_shingles, table, split_words

TEXTS = st.lists(st.text("aAbé𝄞\x00  \t\n\x0b\x1c", max_size=60), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_words_split_on_ascii_whitespace_and_hashes_match_only_for_equal_words(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert np.diff(words.bounds).tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingles_do_not_cross_text_boundaries(texts, width):
    hashes, offsets = hash_shingles(pa.array(texts, pa.string()), width)
    expected = [shingle for text in texts for shingle in make_shingles(text, width)]
    assert np.diff(offsets).tolist() == [
        len(make_shingles(text, width)) for text in texts
    ]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


def test_block_boundaries_are_independent_of_batch_size():
    arrow_table = pa.table(
        {"text": ["x" * size for size in (10, 900, 0, 5000, 30, 400, 700, 1)]}
    )
    block_sizes = [
        [len(block) for block in iter_text_blocks(arrow_table.to_batches(n), 1000)]
        for n in (1, 3, 8)
    ]
    assert block_sizes == [[2, 2, 3, 1]] * 3


@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))))
@settings(deadline=None)
def test_packed_columns_round_trip(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert [
        column.tolist() for column in unpack(pack_columns(*columns))
    ] == columns.tolist()


@pytest.mark.parametrize("fan_in", [2, 100])
def test_tally_returns_global_key_totals_for_each_block(spark, fan_in):
    rng = np.random.default_rng(1)
    blocks = {}
    totals = Counter()
    for block_id, size in enumerate([80, 1, 0, 50, 80, 30, 80]):
        keys = np.unique(mix64(rng.integers(0, 150, size).astype(np.uint64)))
        blocks[block_id] = keys, rng.integers(0, 3, len(keys))
        totals.update(dict(zip(*blocks[block_id], strict=True)))
    rows = [(block_id, pack_table(*columns)) for block_id, columns in blocks.items()]
    results = tally(
        table(spark, rows, "block long, table binary"), 7, sum_counts, fan_in
    ).toArrow()

    assert results["n_keys"].to_numpy().sum() == len(+totals)
    for block_id, (keys, _) in blocks.items():
        block_totals = read_answers(
            results.filter(results["block"].to_numpy() == block_id)
        )
        assert [total for column in block_totals for total in column] == [
            totals[key] for key in keys
        ]
