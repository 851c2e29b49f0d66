"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Items and documents are converted to templates, and the template windows are hash-joined. Where an
item's windows align with a document, its *slots* (placeholder values) are checked: they must map
one-to-one to the document's values, so equal values stay equal and distinct values stay distinct.
This rejects text that only shares a question's structure. Windows are also joined verbatim, because
case changes break name detection and an exact copy needs no slot check.

A window of mostly placeholders would match any table of names and numbers, so it counts only where
its item is *anchored*: by another window, or by a full template match if the item has no anchor
window. An item with no literal tokens is detected only where one of its windows matches verbatim.

The benchmark is the build side of the join. It is broadcast in parts of bounded size, and the
documents are scanned once per part and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantlake.llm.arrays import members, find_run_bounds, rolling_sums
from plantlake.llm.broadcasting import broadcast_with_code
from plantlake.llm.templates import LITERAL, Tokens, tokenize
from plantlake.llm.words import iter_text_blocks, select_texts, hash_windows
from plantlake.staging import create_staging_dir, stage

_MATCHES_SCHEMA = (
    "doc_id long, text_hash long, item_id long, item_tokens long, matched_tokens long, "
    "verbatim_tokens long, changed_slots long, consistent boolean, is_leak boolean"
)
_PREFILTER_BITS = 24


@dataclass(frozen=True)
class DecontaminationSettings:
    """Thresholds for classifying a match as a benchmark leak.

    Matching windows must cover ``min_tokens`` of an item, or ``min_share`` of a shorter one. Items
    shorter than ``window`` must match in full, and those shorter than ``min_item_tokens`` are
    skipped as too generic. About ``part_bytes`` of benchmark text are broadcast at a time.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_item_tokens: int = 4
    part_bytes: int = 4 << 20


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the best alignment for each document row and benchmark item that share a window.

    Reads ``doc_id`` and ``text`` from ``docs``, and ``item_id`` and ``text`` from ``benchmark``. Of
    the ``item_tokens``, ``matched_tokens`` match the template and ``verbatim_tokens`` match
    verbatim. ``changed_slots`` counts the slots with different values, ``consistent`` is true if
    the slot mapping is one-to-one, and ``is_leak`` is the final classification. Empty and null
    texts match nothing, items are deduplicated, and null IDs are preserved. ``text_hash``
    distinguishes rows with the same ``doc_id``.
    """
    spark = docs.sparkSession
    items = select_texts(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    items, metrics = stage(
        items.toDF("item_id", "text"), size=F.sum(octet_length("text") + 8)
    )
    num_parts = max(math.ceil((metrics["size"] or 0) / settings.part_bytes), 1)
    texts_df = _select_hashed_texts(docs)
    staging_dir = create_staging_dir(spark)
    for part in range(num_parts):
        part_df = items.where(pmod(xxhash64("item_id", "text"), num_parts) == part)
        _append_matches(
            texts_df, _BenchmarkIndex(part_df.toArrow(), settings), staging_dir
        )
    return spark.read.schema(_MATCHES_SCHEMA).parquet(staging_dir)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the leaked ``item_ids``.

    ``reparameterised`` is true if a leaked item appears with different numbers, names or units.
    """
    leaks_df = (
        find_matches(docs, benchmark, settings)
        .where("is_leak")
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("changed_slots").alias("changed_slots"),
        )
    )
    keys_df = _select_hashed_texts(docs).select(
        struct("doc_id", "text_hash").alias("key")
    )
    return keys_df.join(leaks_df, "key", "left").select(
        "key.doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
        coalesce(col("changed_slots") > 0, lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows that leak a benchmark item, preserving all columns."""
    join_key = struct("doc_id", "text_hash").alias("key")
    leaks_df = find_matches(docs, benchmark, settings).where("is_leak").select(join_key)
    keyed_df = _select_hashed_texts(docs, struct("*").alias("row")).select(
        join_key, "row"
    )
    return keyed_df.join(leaks_df, "key", "left_anti").select("row.*")


def _select_hashed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return select_texts(docs, *extra_cols).withColumn("text_hash", xxhash64("text"))


def _append_matches(
    texts_df: DataFrame, index: _BenchmarkIndex, output_dir: str
) -> None:
    broadcast_index = broadcast_with_code(texts_df.sparkSession, index)
    schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            keys = block.select(["doc_id", "text_hash"]).to_pylist()
            matches = broadcast_index.value.matches(tokenize(block["text"]))
            yield pa.RecordBatch.from_pylist(
                [keys[row] | match for row, match in matches], schema
            )

    texts_df.mapInArrow(match_partition, _MATCHES_SCHEMA).write.parquet(
        output_dir, mode="append"
    )
    broadcast_index.destroy()


def _is_anchor_window(literal_counts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the windows with enough literal tokens to anchor an item on their own."""
    return 8 * literal_counts >= 3 * width


class _BenchmarkWindows:
    """Lookup table of verbatim or template benchmark windows of one width, sorted by hash."""

    def __init__(
        self, items: Tokens, width: int, verbatim: bool, item_mask: np.ndarray
    ) -> None:
        self.width, self.verbatim = width, verbatim
        hashes, bounds = self._hashes_of(items)
        item_idx, offset = members(np.diff(bounds))
        starts = items.bounds[item_idx] + offset
        window_mask = item_mask[item_idx]
        if not verbatim:
            literal_counts = rolling_sums(items.kind == LITERAL, width)[starts]
            # Index each item's window with the most literals to find full-template candidates.
            is_best = np.zeros(len(item_idx), bool)
            is_best[
                np.lexsort((-literal_counts, item_idx))[find_run_bounds(item_idx)[:-1]]
            ] = True
            window_mask &= _is_anchor_window(literal_counts, width) | is_best & (
                literal_counts > 0
            )
        order = np.argsort(hashes[window_mask])
        self._hashes = hashes[window_mask][order]
        self._starts = starts[window_mask][order]
        self._sieve = np.zeros(1 << _PREFILTER_BITS - 3, np.uint8)
        np.bitwise_or.at(self._sieve, *self._sieve_bits(self._hashes))

    def _hashes_of(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        hashes = tokens.value if self.verbatim else tokens.template
        return hash_windows(hashes, tokens.bounds, self.width)

    @staticmethod
    def _sieve_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 67 - _PREFILTER_BITS).view(np.int64), 1 << (
            hashes.astype(np.uint8) & 7
        )

    def probe(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start of each matching text window and its range of entries in this table."""
        hashes, bounds = self._hashes_of(tokens)
        byte_idx, bit_mask = self._sieve_bits(hashes)
        candidates = np.flatnonzero(self._sieve[byte_idx] & bit_mask)
        low, high = (
            self._hashes.searchsorted(hashes[candidates], side)
            for side in ("left", "right")
        )
        text_idx = np.searchsorted(bounds, candidates, "right") - 1
        found = high > low
        return (
            (candidates - bounds[text_idx] + tokens.bounds[text_idx])[found],
            low[found],
            high[found],
        )

    def pairs(
        self, starts: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Expand probe results into rows of (item start, text start, width, verbatim flag)."""
        window_idx, offset = members(high - low)
        constants = np.broadcast_to([self.width, self.verbatim], (len(window_idx), 2))
        return np.column_stack(
            [self._starts[low[window_idx] + offset], starts[window_idx], constants]
        )


class _BenchmarkIndex:
    """Index over one part of the benchmark, for matching against documents."""

    def __init__(self, items: pa.Table, settings: DecontaminationSettings) -> None:
        self._settings = settings
        self._ids = items["item_id"].to_pylist()
        self._items = tokenize(items["text"].combine_chunks())
        self._template, sizes = self._items.template, np.diff(self._items.bounds)
        widths = np.where(
            sizes >= settings.min_item_tokens, np.minimum(sizes, settings.window), 0
        )
        self._tables = [
            _BenchmarkWindows(self._items, width, verbatim, widths == width)
            for width in set(widths.tolist()) - {0}
            for verbatim in (True, False)
        ]

    def matches(self, tokens: Tokens) -> Iterator[tuple[int, dict]]:
        """Yield the text's row index and best match for each text and item that share a window."""
        probes = [table.probe(tokens) for table in self._tables]
        probe_bounds = [np.searchsorted(probe[0], tokens.bounds) for probe in probes]
        template = tokens.template
        for row in np.flatnonzero(sum(map(np.diff, probe_bounds))):
            pairs = [
                table.pairs(
                    *(column[bounds[row] : bounds[row + 1]] for column in probe)
                )
                for table, probe, bounds in zip(
                    self._tables, probes, probe_bounds, strict=True
                )
            ]
            best_matches, text_bounds = {}, tokens.bounds[row : row + 2]
            for item_idx, anchors in self._alignments(np.concatenate(pairs)):
                for alignment in self._extended(
                    item_idx, anchors, template, text_bounds
                ):
                    match = self._judge(item_idx, alignment, tokens)
                    candidates = best_matches.get(item_idx, match), match
                    best_matches[item_idx] = max(
                        candidates, key=itemgetter("is_leak", "matched_tokens")
                    )
            yield from ((row, match) for match in best_matches.values())

    def _alignments(self, pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group window pairs by item and by the item's approximate offset in the text."""
        item_idx = np.searchsorted(self._items.bounds, pairs[:, 0], "right") - 1
        shift = pairs[:, 1] - pairs[:, 0]
        order = np.lexsort((shift, item_idx))
        cluster_ids = np.cumsum(
            np.diff(shift[order], prepend=0) > self._settings.window
        )
        for start, stop in pairwise(find_run_bounds(item_idx[order], cluster_ids)):
            yield item_idx[order[start]], pairs[order[start:stop]]

    def _extended(
        self,
        item_idx: int,
        anchors: np.ndarray,
        template: np.ndarray,
        text_bounds: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the anchors alone, then with the placeholder-heavy windows at each nearby shift."""
        begin, end = self._items.bounds[item_idx : item_idx + 2]
        width = min(end - begin, self._settings.window)
        is_anchor = _is_anchor_window(
            rolling_sums(self._items.kind[begin:end] == LITERAL, width), width
        )

        def match_non_anchors(shift: int) -> np.ndarray:
            text_pos = np.arange(begin, end) + shift
            is_equal = self._template[begin:end] == template.take(text_pos, mode="clip")
            in_bounds = (text_pos >= text_bounds[0]) & (text_pos < text_bounds[1])
            starts = begin + np.flatnonzero(
                ~is_anchor & (rolling_sums(is_equal & in_bounds, width) == width)
            )
            constants = np.broadcast_to([width, False], (len(starts), 2))
            return np.column_stack([starts, starts + shift, constants])

        if not is_anchor.any():
            is_full_match = [
                len(match_non_anchors(shift)) == len(is_anchor)
                for shift in anchors[:, 1] - anchors[:, 0]
            ]
            anchors = anchors[(anchors[:, 3] == 1) | is_full_match]
        if not len(anchors):
            return
        yield anchors
        if not is_anchor.all():
            shifts = np.unique(anchors[:, 1] - anchors[:, 0])
            for delta in sorted(range(-width, width + 1), key=abs):
                extended = np.concatenate(
                    [anchors, *map(match_non_anchors, shifts + delta)]
                )
                if len(extended) > len(anchors):
                    yield extended

    def _judge(self, item_idx: int, pairs: np.ndarray, tokens: Tokens) -> dict:
        window_idx, offset = members(pairs[:, 2])
        item_pos = pairs[window_idx, 0] + offset
        text_pos = pairs[window_idx, 1] + offset
        num_verbatim = len(set(item_pos[pairs[window_idx, 3] == 1].tolist()))
        covered, first_idx = np.unique(item_pos, return_index=True)
        is_slot = self._items.kind[covered] != LITERAL
        item_values = self._items.value[covered[is_slot]]
        text_values = tokens.value[text_pos[first_idx[is_slot]]]
        slot_mapping = set(zip(item_values.tolist(), text_values.tolist(), strict=True))
        consistent = (
            len(slot_mapping)
            == len(set(item_values.tolist()))
            == len(set(text_values.tolist()))
        )

        item_size = int(self._items.bounds[item_idx + 1] - self._items.bounds[item_idx])
        threshold = min(self._settings.min_tokens, self._settings.min_share * item_size)
        return {
            "item_id": self._ids[item_idx],
            "item_tokens": item_size,
            "matched_tokens": len(covered),
            "verbatim_tokens": num_verbatim,
            "changed_slots": np.count_nonzero(item_values != text_values),
            "consistent": consistent,
            "is_leak": num_verbatim >= threshold
            or consistent
            and len(covered) >= threshold,
        }
