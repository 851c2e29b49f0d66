"""Compute corpus-wide aggregates for the keys in each block of documents.

A corpus has about as many n-grams as words. Grouping them as Spark rows and joining the totals
back would shuffle several times the size of the text. Instead, each *block* of documents
pre-aggregates its keys and sends them as sorted, compressed arrays, one chunk per key range.
Results are returned in the same order, so they omit the keys.

A key appears once per block regardless of its frequency, and a task reads from at most about
``fan_in`` blocks. Beyond that, groups of blocks are merged in a tree aggregation, so task input
size stays bounded as the corpus grows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from plantlake.llm.arrays import sizes_to_bounds, dense_rank

Columns = Sequence[np.ndarray]
# Takes value columns, each row's group index and the number of groups; returns one row per group.
Reducer = Callable[[Columns, np.ndarray, int], Columns]

_RESULTS_SCHEMA = "scope long, block long, part long, values binary, n_keys long"


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns, one byte plane at a time."""
    uint64_columns = [column.astype("<u8") for column in columns]
    widths = [
        max((int(column.max(initial=0)).bit_length() + 7) // 8, 1)
        for column in uint64_columns
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * len(uint64_columns[0])
    )
    chunks = [bytes([len(widths), *widths])]
    for column, width in zip(uint64_columns, widths, strict=True):
        for position in range(width):
            chunks.append(stream.compress(column.view(np.uint8)[position::8].copy()))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress packed columns into signed 64-bit integer arrays."""
    widths = list(packed[1 : 1 + packed[0]])
    content = zstandard.decompress(packed[1 + len(widths) :])
    length = len(content) // sum(widths)
    planes = iter(np.frombuffer(content, np.uint8).reshape(sum(widths), length))
    columns = [np.zeros(length, "<i8") for _ in widths]
    for column, width in zip(columns, widths, strict=True):
        for position in range(width):
            column.view(np.uint8)[position::8] = next(planes)
    return columns


def pack_table(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Delta-encode ascending 64-bit hashes and compress them with their values."""
    return pack_columns(np.diff(keys, prepend=np.uint64(0)), *values)


def unpack_table(packed: bytes) -> list[np.ndarray]:
    """Decode a packed table into its keys followed by its value columns."""
    deltas, *values = unpack(packed)
    return [np.cumsum(deltas.view(np.uint64)), *values]


def sum_counts(values: Columns, group: np.ndarray, groups: int) -> Columns:
    """Sum a single count column per group."""
    totals = np.zeros(groups, np.int64)
    np.add.at(totals, group, values[0])
    return [totals]


def stored_table(row: pa.RecordBatch) -> Columns:
    """Decode the keys and values in a row's packed ``table`` column."""
    return unpack_table(row["table"][0].as_py())


def tally(
    blocks_df: DataFrame,
    n_blocks: int,
    reducer: Reducer,
    fan_in: int = 8192,
    table_of: Callable[[pa.RecordBatch], Columns] = stored_table,
) -> DataFrame:
    """Aggregate values by key across all blocks and return the results for each block's keys.

    ``blocks_df`` has ``n_blocks`` rows, each with a unique ``block``. ``table_of`` extracts a row's
    ascending, distinct keys and their values. The output can have several rows per ``block``;
    decode them with ``read_answers``. Its ``n_keys`` column sums to the number of distinct keys
    whose first value is non-zero.
    """
    scoped_df = blocks_df.withColumn("scope", lit(0).cast("long"))
    return _aggregate_tables(
        scoped_df, table_of, max(n_blocks, 1), 1, reducer, fan_in
    ).drop("scope")


def read_answers(answers: pa.Table) -> list[np.ndarray]:
    """Decode a block's aggregated value columns, in the order of its keys."""
    parts = map(unpack, answers.sort_by("part")["values"].to_pylist())
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def _aggregate_tables(
    tables_df: DataFrame,
    table_of: Callable,
    n_blocks: int,
    n_scopes: int,
    reducer: Reducer,
    fan_in: int,
) -> DataFrame:
    """Aggregate tables that each cover one of ``n_scopes`` equal-width key ranges."""
    n_partitions = n_scopes * min(n_blocks, fan_in)
    n_merge_groups = math.ceil(n_blocks / fan_in)

    def split_by_key_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                columns = table_of(batch[index : index + 1])
                row = {name: batch[name][index].as_py() for name in ("scope", "block")}
                partition_ids, starts = np.unique(
                    (columns[0] >> 32) * n_partitions >> 32, return_index=True
                )
                chunks = zip(
                    *(np.split(column, starts[1:]) for column in columns), strict=True
                )
                chunk_rows = [
                    {**row, "table": pack_table(*chunk), "part": partition_id}
                    for partition_id, chunk in zip(
                        partition_ids.tolist(), chunks, strict=False
                    )
                ]
                if chunk_rows:
                    yield pa.RecordBatch.from_pylist(chunk_rows)

    def aggregate_final(chunks: pa.Table) -> pa.Table:
        merged = _MergedPartition(chunks)
        values = reducer(merged.values, merged.ranks, len(merged.keys))
        return merged.answers(values, np.count_nonzero(values[0]))

    def aggregate_partial(chunks: pa.Table) -> pa.Table:
        merged = _MergedPartition(chunks)
        table = pack_table(
            merged.keys, *reducer(merged.values, merged.ranks, len(merged.keys))
        )
        return pa.table(
            {"scope": chunks["part"][:1], "block": chunks["team"][:1], "table": [table]}
        )

    def distribute_results(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        return _MergedPartition(chunks).answers(
            read_answers(answers), answers["n_keys"].to_numpy().sum()
        )

    chunks_df = tables_df.mapInArrow(
        split_by_key_range, "scope long, block long, table binary, part long"
    )
    groups = chunks_df.withColumn(
        "team", pmod(xxhash64("block"), n_merge_groups)
    ).groupBy("part", "team")
    if n_merge_groups == 1:
        return groups.applyInArrow(aggregate_final, _RESULTS_SCHEMA)
    partials_df = groups.applyInArrow(
        aggregate_partial, "scope long, block long, table binary"
    )
    results_df = _aggregate_tables(
        partials_df, stored_table, n_merge_groups, n_partitions, reducer, fan_in
    )
    return groups.cogroup(results_df.groupBy("scope", "block")).applyInArrow(
        distribute_results, _RESULTS_SCHEMA
    )


class _MergedPartition:
    """Merged chunks of one key range: distinct ``keys``, and all ``values`` with key ``ranks``."""

    def __init__(self, chunks: pa.Table) -> None:
        tables = [unpack_table(table.as_py()) for table in chunks["table"]]
        self._senders = chunks.select(["scope", "block", "part"])
        self._bounds = sizes_to_bounds([len(table[0]) for table in tables])
        keys, *self.values = (
            np.concatenate(column) for column in zip(*tables, strict=True)
        )
        distinct, self.ranks = dense_rank(keys)
        self.keys = keys[distinct]

    def answers(self, values: Columns, n_keys: int) -> pa.Table:
        ranks_by_chunk = (
            self.ranks[start:stop] for start, stop in pairwise(self._bounds)
        )
        packed = [
            pack_columns(*(column[ranks] for column in values))
            for ranks in ranks_by_chunk
        ]
        key_counts = np.zeros(len(packed), np.int64)
        key_counts[0] = n_keys
        return self._senders.append_column("values", [packed]).append_column(
            "n_keys", [key_counts]
        )
