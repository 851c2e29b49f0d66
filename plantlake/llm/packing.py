"""Pack tokenised documents into training sequences by best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, into full windows and a remainder. The chunks are
hash-partitioned into shards of a few thousand sequences. Within each shard, chunks are assigned
longest first to the open sequence with the least remaining capacity that fits them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from plantlake.llm.arrays import members
from plantlake.llm.broadcasting import broadcast_with_code
from plantlake.llm.token_ids import Encoder
from plantlake.llm.words import iter_text_blocks, select_texts
from plantlake.staging import stage

_ID_BYTES = 4
# Added to each chunk's token count when sizing shards, which bounds the number of chunks per shard.
_CHUNK_TOKENS = 128
_PLACEMENT_SCHEMA = "sequence_id long, offset long, sequence_tokens long"


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = 4096
) -> DataFrame:
    """Tokenise ``text``, append ``eos_id`` and split it into chunks of up to ``window`` tokens.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers. An empty or null
    text yields only ``eos_id``. Every row is a document, even if its id is duplicated or null.
    """
    encoder = broadcast_with_code(docs.sparkSession, Encoder(tokenizer_path))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 4 << 20):
            ids, bounds = encoder.value.encode(block["text"])
            ids = np.insert(ids, bounds[1:], eos_id)
            sizes = np.diff(bounds) + 1
            text_idx, chunk_idx = members(-(-sizes // window))
            lengths = np.minimum(sizes[text_idx] - chunk_idx * window, window)
            offsets = np.append(0, np.cumsum(lengths * _ID_BYTES)).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(text_idx),
                    "start": chunk_idx * window,
                    "length": lengths,
                    "doc_tokens": sizes[text_idx],
                    "ids": pa.Array.from_buffers(pa.binary(), len(text_idx), buffers),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_texts(docs).mapInArrow(chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame, window: int = 4096, shard_tokens: int = 1 << 24
) -> DataFrame:
    """Assign chunks to sequences, adding ``sequence_id``, ``offset`` and total ``sequence_tokens``.

    Reads ``length`` and the tie-breakers ``doc_id`` and ``start``, and passes all other columns
    through; existing columns with the added names are replaced. Sequence ids are unique but not
    consecutive. The result does not depend on how the input is partitioned.
    """
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    chunks, metrics = stage(
        chunks.drop(*placement_schema.names), load=F.sum(col("length") + _CHUNK_TOKENS)
    )
    num_shards = max(math.ceil((metrics["load"] or 0) / shard_tokens), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "draw")),
        ]
        shard = shard.sort_by(sort_keys)
        lengths = shard["length"].to_numpy()
        sequence_ids, offsets = pack_best_fit(lengths.tolist(), window)
        return pa.table(
            {
                "piece": shard["piece"],
                "sequence_id": sequence_ids * num_shards + shard["shard"][0].as_py(),
                "offset": offsets,
                "sequence_tokens": np.bincount(sequence_ids, lengths).astype(np.int64)[
                    sequence_ids
                ],
            }
        )

    chunk_hash = xxhash64("doc_id", "start", "length")
    sharded_chunks = chunks.select(
        struct("*").alias("piece"),
        "length",
        "doc_id",
        chunk_hash.alias("draw"),
        pmod(chunk_hash, num_shards).alias("shard"),
    )
    packed_chunks = sharded_chunks.groupBy("shard").applyInArrow(
        pack_shard, StructType([sharded_chunks.schema["piece"], *placement_schema])
    )
    return packed_chunks.select("piece.*", *placement_schema.names)


def build_sequences(
    packed_chunks: DataFrame, pad_id: int = 0, window: int = 4096
) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``.

    A sequence is padded to the window, unless its length is a power of two.
    """
    chunk = struct("offset", "doc_id", "ids")
    sequences = packed_chunks.groupBy("sequence_id", "sequence_tokens").agg(
        sort_array(collect_list(chunk)).alias("pieces")
    )
    num_tokens = col("sequence_tokens")
    pad_length = (
        when(bit_count(num_tokens) == 1, 0).otherwise(window - num_tokens).cast("int")
    )
    pad_hex = repeat(lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        concat(ids, unhex(pad_hex)).alias("ids"),
        pad_length.alias("padding"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_best_fit(lengths: list[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in the given order, to the fullest sequence with enough capacity.

    Returns the sequence ids and offsets.
    """
    if lengths and not 0 < min(lengths) <= max(lengths) <= window:
        raise ValueError(f"Pieces must have 1 to {window} tokens.")
    open_sequences = _CapacitySegmentTree(window)
    num_sequences = 0
    sequence_ids, offsets = [], []
    for length in lengths:
        capacity = open_sequences.tightest(length)
        if capacity:
            sequence_id = open_sequences.take(capacity)
        else:
            sequence_id = num_sequences
            capacity = window
            num_sequences = num_sequences + 1
        sequence_ids.append(sequence_id)
        offsets.append(window - capacity)
        if capacity > length:
            open_sequences.put(capacity - length, sequence_id)
    return np.array(sequence_ids, np.int64), np.array(offsets, np.int64)


class _CapacitySegmentTree:
    """Segment tree of open sequences, with one leaf per remaining capacity.

    Each node stores the maximum remaining capacity of any sequence in its subtree, or 0 if empty.
    """

    def __init__(self, window: int) -> None:
        self._leaves = 1 << (window - 1).bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length``, or 0 if there is none."""
        if self._most[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        return node - self._leaves

    def take(self, capacity: int) -> int:
        sequence_id = self._sequences[capacity].pop()
        if not self._sequences[capacity]:
            self._set(capacity, 0)
        return sequence_id

    def put(self, capacity: int, sequence_id: int) -> None:
        self._sequences[capacity].append(sequence_id)
        self._set(capacity, capacity)

    def _set(self, leaf: int, value: int) -> None:
        node = self._leaves + leaf
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2
