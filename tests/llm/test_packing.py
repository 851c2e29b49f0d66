import os
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plantlake.llm.packing import (
    pack_best_fit,
    build_sequences,
    chunk_documents,
    pack_chunks,
)
from plantlake.llm.token_ids import Encoder
from tests.llm.corpus import TextGenerator, table, add_conflicting_columns


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(st.lists(st.integers(1, 50), max_size=60), st.sampled_from([50, 64, 100]))
@settings(deadline=None)
def test_segment_tree_best_fit_matches_linear_search(lengths, capacity):
    used_tokens = defaultdict(int)
    for length, sequence_id, offset in zip(
        lengths, *pack_best_fit(lengths, capacity), strict=True
    ):
        assert offset == max(
            (n for n in used_tokens.values() if n + length <= capacity), default=0
        )
        assert offset == used_tokens[sequence_id]
        used_tokens[sequence_id] += length


def test_rejects_chunk_longer_than_context_window():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_best_fit([9], 8)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_ids_match_full_text_tokenization(name):
    fragments = [*"aZÉßÿµİΣς中𝄞'.,!?<|>19 \t\n\x0b\x1c\x85  ́̌", " ", " ", "J"]
    fragments += ["'s", "'LL", "Word", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=size % 40)) for size in range(2000)]
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = Encoder(get_tokenizer_path(name))
    for _ in ("unseen", "cached"):
        ids, bounds = encoder.encode(pa.array(texts))
        actual = [ids[start:stop].tolist() for start, stop in pairwise(bounds)]
        assert actual == [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(("shard_tokens", "shards"), [(1 << 24, 1), (30_000, 4)])
def test_documents_round_trip_through_packed_sequences(spark, shard_tokens, shards):
    generator = TextGenerator(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = [generator.words(generator.random.randrange(70)) for _ in range(400)]
    texts += [None, "", "a " * 255, "a " * 256, generator.words(5000)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs_df = add_conflicting_columns(table(spark, rows), "length", "ids", "offset")
    packed_df = pack_chunks(
        chunk_documents(docs_df, get_tokenizer_path(), 2, 256), 256, shard_tokens
    )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    sequences = {
        row.sequence_id: row for row in build_sequences(packed_df, 7, 256).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 256])
            for start in range(0, len(ids), 256)
        )
    actual, used_tokens = Counter(), Counter()
    for chunk in chunks:
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, tuple(ids.tolist())] += 1
        assert chunk.offset == used_tokens[chunk.sequence_id]
        used_tokens[chunk.sequence_id] += chunk.length
    assert actual == expected
    for shard in range(shards):
        lengths = sorted(
            (c.length for c in chunks if c.sequence_id % shards == shard), reverse=True
        )
        sequence_lengths = [
            num_tokens
            for sequence_id, num_tokens in used_tokens.items()
            if sequence_id % shards == shard
        ]
        assert (
            sequence_lengths
            == np.bincount(pack_best_fit(lengths, 256)[0], lengths).tolist()
        )
    for sequence_id, num_tokens in used_tokens.items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[num_tokens:].tolist()
        assert padding == (
            [] if num_tokens.bit_count() == 1 else [7] * (256 - num_tokens)
        )


def test_packing_is_independent_of_partitioning_with_tied_lengths(spark):
    rows = [(doc_id, 0, 1 + doc_id % 7, "replaced", "carried") for doc_id in range(300)]
    schema = "doc_id long, start long, length long, offset string, shard string"
    single_partition_rows, multi_partition_rows = (
        sorted(pack_chunks(table(spark, rows, schema, partitions), 16, 9000).collect())
        for partitions in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows and {
        row.shard for row in single_partition_rows
    } == {"carried"}


def test_empty_input_returns_no_sequences(spark):
    packed_df = pack_chunks(chunk_documents(table(spark, []), get_tokenizer_path(), 2))
    assert packed_df.collect() == build_sequences(packed_df).collect() == []
