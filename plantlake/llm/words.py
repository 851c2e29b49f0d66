"""Vectorized word tokenization and shingle hashing for batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from plantlake.functions.text import or_empty
from plantlake.llm.arrays import GOLDEN_RATIO_64, sizes_to_bounds, members, mix64

# Added to each row's text size, so the block size also limits the number of rows per block.
_ROW_OVERHEAD_BYTES = 64
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null valid UTF-8, and any extra columns."""
    text = or_empty(make_valid_utf8(col("text").cast("string"))).alias("text")
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text, *extra_columns)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, each ending at the row whose ``text`` fills ``size`` bytes."""
    buffer, remaining_bytes = [], size
    for batch in batches:
        bounds = sizes_to_bounds(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(bounds, bounds[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch[start:stop])
            remaining_bytes -= bounds[stop] - bounds[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], size
    if buffer:
        yield pa.concat_batches(buffer)


class Words:
    """Texts split on ASCII whitespace. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        offsets = sizes_to_bounds(pc.binary_length(padded_texts).to_numpy())
        self._bytes = np.zeros(offsets[-1] + 8, np.uint8)
        content = self._bytes[:-8]
        content[:] = np.frombuffer(
            padded_texts.buffers()[2] or b"", np.uint8, offsets[-1]
        )
        self._in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self._starts = word_boundaries[::2].copy()
        self._lengths = word_boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, offsets)

    def strings(self) -> pa.Array:
        """Return all words as a flat Arrow string array."""
        offsets = sizes_to_bounds(self._lengths)
        word_bytes = self._bytes[:-8][self._in_word]
        return pa.StringArray.from_buffers(
            len(self._starts),
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(word_bytes),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        starts, lengths = self._starts, self._lengths
        hashes = mix64(
            chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        word_idx, chunk_idx = members((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        offsets = 8 * (chunk_idx + 1)
        tail_chunks = (
            chunks[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(tail_chunks + mix64(offsets.view(np.uint64))))
        return mix64(hashes)


def hash_windows(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's sliding windows of ``width`` hashes; return them with per-text bounds."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    is_valid = np.ones(len(hashes), bool)
    cross_boundary_starts = (bounds[1:, None] - np.arange(1, width)).ravel()
    is_valid[cross_boundary_starts[cross_boundary_starts >= 0]] = False
    return mix64(combined[is_valid[:num_windows]]), sizes_to_bounds(
        np.maximum(np.diff(bounds) - width + 1, 0)
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive hashes of all ``width``-word shingles, with per-text bounds."""
    words = Words(pc.utf8_lower(texts))
    return hash_windows(words.hashes(), words.bounds, width)
