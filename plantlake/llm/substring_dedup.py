"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Tokenize each text into word shingles and build a set of compact windows per hash function.
2. Find the *first occurrence* of each min-hash as a window centre in the corpus. Later windows
   are matched only to it, which avoids a pairwise blowup for passages in many documents.
3. Use an interval join to find subsequences that enough hash functions match to the same document.
4. A first occurrence may cover only part of a passage, so extract the ranges that share windows
   with other documents as *excerpts*, and match each run of shingles to the first equal run.
5. For a run with no exact match but enough shingles from earlier documents, search the earlier
   passages containing its rarest shingles for a similar one, regardless of first occurrences.
6. Fetch each candidate's source passage, verify it word for word and remove confirmed duplicates.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from plantlake.functions.payload import evaluate_once
from plantlake.llm.arrays import (
    members,
    mix64,
    dense_rank,
    find_run_bounds,
    rolling_sums,
)
from plantlake.llm.compact_windows import Windows, build_compact_windows, interval_join
from plantlake.llm.near_runs import (
    select_probes,
    compute_run_overlaps,
    find_tile_candidates,
)
from plantlake.llm.tally import (
    Columns,
    pack_columns,
    pack_table,
    read_answers,
    sum_counts,
    tally,
    unpack,
)
from plantlake.llm.words import hash_shingles, iter_text_blocks, select_texts
from plantlake.operators.joins import lookup_join
from plantlake.staging import stage, stage_result

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Subsequences starting from `first` to `last` may duplicate `source_id` at a word offset of `shift`.
_CANDIDATES_SCHEMA = "doc_id long, first long, last long, source_id long, shift long"
_CANDIDATE_COLUMNS = ["doc_id", "first", "last", "source_id", "shift"]
_REMOVALS_SCHEMA = (
    "text string, spans array<struct<first_word: long, n_words: long, source_id: long>>"
)
# Align snippet ranges to multiples of this many words so that similar requests are deduplicated.
_SOURCE_SNIPPET_STEP = 16
_NO_SOURCE = np.iinfo(np.int64).max
_NO_DOC_ID = np.iinfo(np.int64).min
_PROBED_PASSAGES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["probe", "tile", "doc_id"], pa.int64()),
        "holds": pa.bool_(),
        "position": pa.int64(),
        "tokens": pa.binary(),
    }
)
# A probe's indexed passages are hashed into tiles of about this size; queries go to every tile.
_INDEXED_PASSAGES_PER_TILE = 4096
_CANDIDATE_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Similarity thresholds and search parameters for substring deduplication.

    An exact duplicate collides under all ``hashes``. With the defaults, a single run of words at
    the threshold reaches ``min_collisions`` 99% of the time. ``block_bytes`` only affects task size.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 8
    min_collisions: int = 4
    block_bytes: int = 6 << 20

    @property
    def span(self) -> int:
        """Number of shingles in ``min_words`` words."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_overlap(self) -> int:
        """Number of shingles two runs of ``min_words`` words must share to meet the threshold."""
        return math.ceil(2 * self.span * self.threshold / (1 + self.threshold) - 1e-9)


def repeated_passages(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed_words`` and removed ``spans``.

    Reads ``doc_id`` and ``text``. A run of ``min_words`` words is removed if its shingles meet the
    threshold against a run of the same length in a document with a lower id, and its first and last
    shingles also occur there. Matching is case-insensitive. The first occurrence is kept, as are
    duplicates within one document. Each span has ``first_word`` (zero-based), ``n_words`` and the
    ``source_id`` of a document that its start matched.

    The remaining text keeps its spelling and whitespace, and null text stays null. Rows with the
    same id are not compared with each other, and rows with a null id pass through unchanged.
    """
    removals_df = _with_removals(docs.select("doc_id", "text"), settings)
    removed_words = aggregate(
        "cut.spans", lit(0).cast("long"), lambda acc, span: acc + span["n_words"]
    )
    return removals_df.select(
        "doc_id",
        _deduplicated_text().alias("text"),
        removed_words.alias("removed_words"),
        "cut.spans",
    )


def cut_repeated_passages(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove duplicate passages, keeping all columns and dropping documents that become empty."""
    removals_df = _with_removals(docs, settings).where(~col("cut.text").eqNullSafe(""))
    return removals_df.select(
        col("row").withField("text", _deduplicated_text()).alias("row")
    ).select("row.*")


def _deduplicated_text() -> Column:
    return coalesce("cut.text", "row.text")


def _with_removals(docs: DataFrame, settings: SubstringDedupSettings) -> DataFrame:
    """Return ``doc_id``, the input ``row`` and a ``cut`` struct whose text is null if unchanged."""
    texts_df = select_texts(docs).where(col("doc_id").isNotNull())
    candidates_df = stage_result(
        docs.sparkSession, lambda: _find_candidates(texts_df, settings)
    )
    # Snippet lookup and removal read identical rows by the same key, so they share one shuffle.
    keyed_df = docs.select(_key("doc_id"), struct("*").alias("row"))
    snippets_df = _fetch_source_snippets(candidates_df, keyed_df, settings).select(
        _key("doc_id"), "quote"
    )
    doc_snippets_df = snippets_df.groupBy("key").agg(
        collect_list("quote").alias("quotes")
    )
    schema = StructType.fromDDL(_REMOVALS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def verify_and_cut(text: pa.Array, snippets: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": text.fill_null(""), "quotes": snippets})
        removals = [
            removal
            for block in iter_text_blocks([batch])
            for removal in _compute_removals(block, settings)
        ]
        return pa.array(removals, arrow_type)

    candidate_text = when(col("quotes").isNotNull(), _row_text())
    # Mark the UDF as non-deterministic so that a downstream filter does not evaluate it again.
    removal = verify_and_cut.asNondeterministic()(candidate_text, "quotes")
    return keyed_df.join(doc_snippets_df, "key", "left").select(
        "key.doc_id", "row", removal.alias("cut")
    )


def _key(column: str) -> Column:
    """Wrap an id in a non-null join key so that joins add no null filter before the shuffle."""
    return struct(col(column).cast("long").alias("doc_id")).alias("key")


def _row_text() -> Column:
    """Read the row's text through a function to prevent nested column pruning before a shuffle."""
    return evaluate_once(
        col("row"), lambda row: make_valid_utf8(row["text"].cast("string"))
    )


def _find_candidates(
    texts_df: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    candidates_df = stage_result(
        texts_df.sparkSession, lambda: _find_window_candidates(texts_df, settings)
    )
    excerpts_df, n_blocks = _extract_excerpts(
        candidates_df.where(col("source_id").isNull()), texts_df, settings
    )
    build_table = partial(_build_run_table, settings=settings)
    runs = stage(
        tally(excerpts_df, n_blocks, _reduce_first_occurrence, table_of=build_table)
    ).rows
    exact_df = stage(
        _map_with_tallies(
            excerpts_df, [runs], _find_exact_candidates, _CANDIDATES_SCHEMA, settings
        )
    ).rows
    return (
        candidates_df.unionByName(exact_df)
        .unionByName(_find_near_candidates(excerpts_df, n_blocks, runs, settings))
        .where(col("source_id") < col("doc_id"))
        .groupBy("doc_id", "source_id", "shift")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _find_window_candidates(
    texts_df: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return candidates from windows' first occurrences, plus shared ranges with a null source."""

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, settings.block_bytes):
            if block_index := _index_block(block, settings):
                yield pa.RecordBatch.from_pylist([block_index])

    def match_block(block: pa.Table, results: pa.Table) -> pa.Table:
        return _find_block_candidates(
            block.to_pylist()[0], read_answers(results), settings
        )

    indexed_df = texts_df.mapInArrow(
        index_blocks, "texts binary, windows binary, table binary"
    )
    blocks_df, metrics = stage(
        indexed_df.withColumn("block", monotonically_increasing_id())
    )
    first_seen_df = stage(
        tally(
            blocks_df.select("block", "table"),
            metrics["rows"],
            _reduce_first_occurrence,
        )
    ).rows
    cogrouped = (
        blocks_df.drop("table").groupBy("block").cogroup(first_seen_df.groupBy("block"))
    )
    return cogrouped.applyInArrow(match_block, _CANDIDATES_SCHEMA)


def _reduce_first_occurrence(
    values: Columns, group: np.ndarray, groups: int
) -> Columns:
    """Return whether each key occurs in multiple documents, and its min ``(doc_id, position)``."""
    shared, doc_id, position = values
    first_id, first_position = np.full((2, groups), np.iinfo(np.int64).max)
    np.minimum.at(first_id, group, doc_id)
    is_first = doc_id == first_id[group]
    np.minimum.at(first_position, group[is_first], position[is_first])
    is_shared = np.zeros(groups, np.int64)
    is_shared[group[~is_first | (shared > 0)]] = 1
    return is_shared, first_id, first_position


def _index_block(
    block: pa.RecordBatch, settings: SubstringDedupSettings
) -> dict[str, bytes] | None:
    """Build a block's windows and a table of each min-hash's first occurrence."""
    tokens, bounds = hash_shingles(block["text"], settings.shingle_words)
    hash_idx, first, centre, last = build_compact_windows(
        tokens, bounds, settings.span, settings.hashes
    )
    if not len(hash_idx):
        return None
    keys = mix64(tokens[centre] + hash_idx.view(np.uint64))
    distinct, rank = dense_rank(keys)
    doc_ids = block["doc_id"].to_numpy()
    text_idx = np.searchsorted(bounds, centre, "right") - 1
    occurrences = np.zeros_like(text_idx), doc_ids[text_idx], centre - bounds[text_idx]
    deltas = np.diff(hash_idx * bounds[-1] + first, prepend=0)
    return {
        "texts": pack_columns(doc_ids, bounds[1:]),
        "windows": pack_columns(deltas, centre - first, last - first, rank),
        "table": pack_table(
            keys[distinct], *_reduce_first_occurrence(occurrences, rank, len(distinct))
        ),
    }


def _find_block_candidates(
    block: dict[str, bytes], first_seen: Columns, settings: SubstringDedupSettings
) -> pa.Table:
    """Return a block's candidates, plus null-source ranges that share enough min-hashes."""
    doc_ids, text_ends = unpack(block["texts"])
    deltas, centre_offset, last_offset, rank = unpack(block["windows"])
    shared_idx = np.flatnonzero(first_seen[0][rank])
    hash_idx, first = np.divmod(np.cumsum(deltas)[shared_idx], text_ends[-1])
    windows = Windows(
        hash_idx,
        first,
        first + centre_offset[shared_idx],
        first + last_offset[shared_idx],
    )
    source_id, source_centre = (column[rank[shared_idx]] for column in first_seen[1:])
    text_idx = np.searchsorted(text_ends, first, "right")
    doc_id = doc_ids[text_idx]
    text_start = np.append(0, text_ends)[text_idx]
    first, centre, last = (position - text_start for position in windows[1:])

    joined = interval_join(windows, settings.hashes, settings.min_collisions)
    present, sources = joined >= 0, source_id[joined]
    collisions = sum(
        present[:, [k]] & (sources[:, [k]] == sources) for k in range(settings.hashes)
    )
    is_match = np.zeros(len(first), bool)
    is_match[joined[present & (collisions >= settings.min_collisions)]] = True
    candidates = pa.table(
        [doc_id, first, last, source_id, source_centre - centre], _CANDIDATE_COLUMNS
    )
    candidates = candidates.filter(is_match & (source_id < doc_id))

    window_idx = joined.max(axis=1)
    begin = np.where(present, first[joined], 0).max(axis=1)
    end = np.where(present, last[joined], text_ends[-1]).min(axis=1)
    # Merge ranges whose snippets would overlap.
    range_ids = np.cumsum(
        begin - np.roll(end, 1) > 2 * settings.span + settings.min_words
    )
    range_starts = find_run_bounds(text_idx[window_idx], range_ids)[:-1]
    shared_ranges = pa.table(
        [
            doc_id[window_idx[range_starts]],
            np.minimum.reduceat(begin, range_starts),
            np.maximum.reduceat(end, range_starts),
        ],
        _CANDIDATE_COLUMNS[:3],
    )
    return pa.concat_tables(
        [_merge_candidate_ranges(candidates), shared_ranges], promote_options="default"
    )


def _merge_candidate_ranges(candidates: pa.Table) -> pa.Table:
    """Merge candidates that differ only in their range."""
    return (
        candidates.group_by(
            candidates.drop_columns(["first", "last"]).column_names, use_threads=False
        )
        .aggregate([("first", "min"), ("last", "max")])
        .rename_columns({"first_min": "first", "last_max": "last"})
    )


def _extract_excerpts(
    ranges_df: DataFrame, texts_df: DataFrame, settings: SubstringDedupSettings
) -> tuple[DataFrame, int]:
    """Return the words in and around the ranges as one row per block, and the block count."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use smaller blocks: excerpts have one key per word, about three times their window count.
        for block in iter_text_blocks(batches, math.ceil(settings.block_bytes / 3)):
            locations = pack_columns(
                block["source_id"].to_numpy(), block["start"].to_numpy()
            )
            yield pa.record_batch(
                {"places": [locations], "texts": [block["text"].to_pylist()]}
            )

    requests_df = ranges_df.withColumns({"source_id": col("doc_id"), "shift": lit(0)})
    keyed_df = texts_df.select(_key("doc_id"), struct("text").alias("row"))
    passages_df = _passages(_with_source_range(requests_df, settings), keyed_df)
    packed_df = passages_df.mapInArrow(
        pack_blocks, "places binary, texts array<string>"
    )
    blocks_df, metrics = stage(
        packed_df.withColumn("block", monotonically_increasing_id())
    )
    return blocks_df, metrics["rows"]


class _Excerpts:
    """A block's shingles, their positions, and the hashes of the runs that begin at ``starts``."""

    def __init__(
        self, row: pa.RecordBatch | pa.Table, settings: SubstringDedupSettings
    ) -> None:
        doc_ids, offsets = unpack(row["places"][0].as_py())
        self.block = row["block"][0].as_py()
        self.settings = settings
        self.tokens, self.bounds = hash_shingles(
            row["texts"][0].values, settings.shingle_words
        )
        self.text, local_position = members(np.diff(self.bounds))
        self.doc_id, self.position = (
            doc_ids[self.text],
            offsets[self.text] + local_position,
        )
        run_hashes, text_idx, start = _hash_run_bags(
            self.tokens, self.bounds, settings.span
        )
        self.runs, self.starts = mix64(run_hashes), self.bounds[text_idx] + start


def _map_with_tallies(
    excerpts_df: DataFrame,
    tallies: list[DataFrame],
    func: Callable[..., pa.Table],
    schema: StructType | str,
    settings: SubstringDedupSettings,
) -> DataFrame:
    """Apply ``func`` to each excerpt block and its results, skipping blocks missing from a tally."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    n_tallies = len(tallies)
    arrow_schema = to_arrow_schema(schema)

    def process_block(block: pa.Table, results: pa.Table) -> pa.Table:
        results_by_tally = [
            results.filter(pc.equal(results["tally"], index))
            for index in range(n_tallies)
        ]
        if not all(map(len, results_by_tally)):
            return arrow_schema.empty_table()
        return func(_Excerpts(block, settings), *map(read_answers, results_by_tally))

    tagged_dfs = (
        df.withColumn("tally", lit(index)) for index, df in enumerate(tallies)
    )
    results_df = reduce(DataFrame.unionByName, tagged_dfs)
    return (
        excerpts_df.groupBy("block")
        .cogroup(results_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _build_run_table(row: pa.RecordBatch, settings: SubstringDedupSettings) -> Columns:
    """Return an excerpt block's distinct run hashes and the first occurrence of each."""
    block = _Excerpts(row, settings)
    distinct, rank = dense_rank(block.runs)
    occurrences = (
        np.zeros_like(block.starts),
        block.doc_id[block.starts],
        block.position[block.starts],
    )
    return block.runs[distinct], *_reduce_first_occurrence(
        occurrences, rank, len(distinct)
    )


def _find_exact_candidates(block: _Excerpts, runs: Columns) -> pa.Table:
    """Match runs to their first occurrence, once per distinct run in each excerpt."""
    distinct, rank = dense_rank(block.runs)
    duplicate_idx = np.flatnonzero(runs[1][rank] < block.doc_id[block.starts])
    dedup_keys = (
        block.text[block.starts[duplicate_idx]] * len(distinct) + rank[duplicate_idx]
    )
    duplicate_idx = duplicate_idx[np.unique(dedup_keys, return_index=True)[1]]
    doc_id = block.doc_id[block.starts[duplicate_idx]]
    position = block.position[block.starts[duplicate_idx]]
    source_id, source_position = (column[rank[duplicate_idx]] for column in runs[1:])
    shift = source_position - position
    return _merge_candidate_ranges(
        pa.table([doc_id, position, position, source_id, shift], _CANDIDATE_COLUMNS)
    )


def _find_near_candidates(
    excerpts_df: DataFrame,
    n_blocks: int,
    runs: DataFrame,
    settings: SubstringDedupSettings,
) -> DataFrame:
    """Find near-duplicate candidates for excerpt runs that have no earlier exact match."""
    build_table = partial(_build_shingle_table, settings=settings)
    counts_df = stage(
        tally(excerpts_df, n_blocks, _reduce_count_and_min_doc_id, table_of=build_table)
    ).rows
    probes_df = _map_with_tallies(
        excerpts_df,
        [runs, counts_df],
        _build_probe_table,
        "block long, table binary",
        settings,
    )
    max_query_ids_df = stage(tally(probes_df, n_blocks, _reduce_max_doc_id)).rows
    tallies = [runs, counts_df, max_query_ids_df]
    passages_df = _map_with_tallies(
        excerpts_df,
        tallies,
        _build_probed_passages,
        from_arrow_schema(_PROBED_PASSAGES_SCHEMA),
        settings,
    )
    # Sort a document's queries before its indexed passages so that it only matches lower ids.
    sort_columns = "probe", "tile", "doc_id", "holds", "position"
    tiles_df = passages_df.repartition("probe", "tile").sortWithinPartitions(
        *sort_columns
    )
    return tiles_df.mapInArrow(
        partial(_compare_passages, settings=settings), _CANDIDATES_SCHEMA
    )


def _compare_passages(
    batches: Iterator[pa.RecordBatch], settings: SubstringDedupSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the candidates found within each tile of sorted passages."""

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            probe, tile, doc_id, is_indexed, position, tokens = (
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
            passages = zip(
                is_indexed, zip(doc_id, position, tokens, strict=True), strict=True
            )
            yield from zip(probe, tile, passages, strict=True)

    schema = pa.schema(dict.fromkeys(_CANDIDATE_COLUMNS, pa.int64()))
    candidates = (
        candidate
        for _, tile in groupby(iter_rows(), itemgetter(0, 1))
        for candidate in find_tile_candidates(
            map(itemgetter(2), tile), settings.span, settings.min_overlap
        )
    )
    while chunk := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)


def _reduce_count_and_min_doc_id(
    values: Columns, group: np.ndarray, groups: int
) -> Columns:
    """Return the total count and minimum ``doc_id`` per group."""
    first_id = np.full(groups, _NO_SOURCE)
    np.minimum.at(first_id, group, values[1])
    return *sum_counts(values, group, groups), first_id


def _reduce_max_doc_id(values: Columns, group: np.ndarray, groups: int) -> Columns:
    """Return the maximum ``doc_id`` per group."""
    last_id = np.full(groups, _NO_DOC_ID)
    np.maximum.at(last_id, group, values[0])
    return [last_id]


def _build_shingle_table(
    row: pa.RecordBatch, settings: SubstringDedupSettings
) -> Columns:
    """Return an excerpt block's distinct shingles with the count and minimum ``doc_id`` of each."""
    block = _Excerpts(row, settings)
    distinct, rank = dense_rank(block.tokens)
    values = np.ones_like(block.doc_id), block.doc_id
    return block.tokens[distinct], *_reduce_count_and_min_doc_id(
        values, rank, len(distinct)
    )


def _select_block_probes(
    block: _Excerpts, runs: Columns, counts: Columns, rank: np.ndarray
) -> Columns:
    """Return the ranks of a block's probes, each with the first and last start of its query runs."""
    span = block.settings.span
    min_overlap = block.settings.min_overlap
    starts = block.starts
    is_first = runs[1][dense_rank(block.runs)[1]] == block.doc_id[starts]
    seen_earlier = counts[1][rank] < block.doc_id
    endpoints_seen = seen_earlier[starts] & seen_earlier[starts + span - 1]
    frequency_order = np.argsort(counts[0], kind="stable")
    frequency_rank = np.empty_like(frequency_order)
    frequency_rank[frequency_order] = np.arange(len(frequency_rank))
    query_starts = starts[
        is_first
        & endpoints_seen
        & (rolling_sums(seen_earlier, span)[starts] >= min_overlap)
    ]
    probe, first, last = select_probes(
        np.where(seen_earlier, frequency_rank[rank], -1),
        query_starts,
        span,
        min_overlap,
    )
    return frequency_order[probe], first, last


def _build_probe_table(block: _Excerpts, runs: Columns, counts: Columns) -> pa.Table:
    """Return a block's non-unique shingles, each with the maximum ``doc_id`` that queries it."""
    distinct, rank = dense_rank(block.tokens)
    probe, first, _ = _select_block_probes(block, runs, counts, rank)
    (max_query_id,), is_repeated = (
        _reduce_max_doc_id([block.doc_id[first]], probe, len(distinct)),
        counts[0] > 1,
    )
    table = pack_table(block.tokens[distinct[is_repeated]], max_query_id[is_repeated])
    return pa.table({"block": [block.block], "table": [table]})


def _build_probed_passages(
    block: _Excerpts, runs: Columns, counts: Columns, askers: Columns
) -> pa.Table:
    """Return each probe's query passages and the passages to index for later documents."""
    span, (distinct, rank) = block.settings.span, dense_rank(block.tokens)
    keys = block.tokens[distinct].view(np.int64)
    n_tiles = -(-counts[0] // _INDEXED_PASSAGES_PER_TILE)
    # 32-bit hashes are enough to find candidates; verification uses all 64 bits.
    tokens32, rows = block.tokens.astype("<u4"), []
    for probe, first, last in zip(
        *_select_block_probes(block, runs, counts, rank), strict=True
    ):
        tokens = tokens32[first : last + span].tobytes()
        passage = block.doc_id[first], False, block.position[first], tokens
        rows += [(keys[probe], tile, *passage) for tile in range(n_tiles[probe])]

    max_query_id = np.full(len(distinct), _NO_DOC_ID)
    max_query_id[counts[0] > 1] = askers[0]
    hit_idx = np.flatnonzero(block.doc_id < max_query_id[rank])
    hit_idx = hit_idx[np.argsort(block.doc_id[hit_idx], kind="stable")]
    starts = np.maximum(hit_idx - 2 * span + 1, block.bounds[block.text[hit_idx]])
    stops = np.minimum(hit_idx + 2 * span, block.bounds[block.text[hit_idx] + 1])
    seen = set()
    for probe, start, stop in zip(rank[hit_idx].tolist(), starts, stops, strict=True):
        tokens = tokens32[start:stop].tobytes()
        if (probe, tokens) not in seen:
            seen.add((probe, tokens))
            passage = block.doc_id[start], True, block.position[start], tokens
            rows.append((keys[probe], zlib.crc32(tokens) % n_tiles[probe], *passage))
    columns = list(zip(*rows, strict=True))
    return (
        pa.table(columns, schema=_PROBED_PASSAGES_SCHEMA)
        if rows
        else _PROBED_PASSAGES_SCHEMA.empty_table()
    )


def _fetch_source_snippets(
    candidates_df: DataFrame, keyed_df: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Fetch each candidate's source snippet and the word offset it aligns to in the document."""
    requests_df = _with_source_range(candidates_df, settings)
    passages_df = _passages(requests_df, keyed_df)
    snippet = struct("source_id", (col("start") - col("shift")).alias("faces"), "text")
    joined_df = lookup_join(
        requests_df, passages_df, ["source_id", "start", "stop"], "inner"
    )
    return joined_df.select("doc_id", snippet.alias("quote"))


def _with_source_range(
    candidates_df: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Add the ``start`` and ``stop`` word offsets of each candidate's padded source range."""
    start = greatest(col("first") + col("shift") - settings.span, lit(0))
    stop = col("last") + col("shift") + settings.span + settings.min_words
    return candidates_df.withColumns(
        {
            "start": start - start % _SOURCE_SNIPPET_STEP,
            "stop": stop + pmod(-stop, _SOURCE_SNIPPET_STEP),
        }
    )


def _passages(requests_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Fetch the ``text`` for each distinct ``(source_id, start, stop)``."""
    ranges = collect_set(struct("start", "stop")).alias("ranges")
    ranges_df = (
        requests_df.groupBy("source_id").agg(ranges).select("*", _key("source_id"))
    )
    all_words = regexp_extract_all(_row_text(), lit(_WORD_PATTERN), 0)
    words = F.slice("words", col("start") + 1, col("stop") - col("start"))
    return (
        keyed_df.join(ranges_df, "key")
        .select("source_id", "ranges", all_words.alias("words"))
        .select("source_id", "words", inline("ranges"))
        .select("source_id", "start", "stop", concat_ws(" ", words).alias("text"))
    )


def _compute_removals(
    block: pa.RecordBatch, settings: SubstringDedupSettings
) -> list[dict]:
    snippets = block["quotes"].flatten()
    parent_rows = pc.list_parent_indices(block["quotes"]).to_numpy()
    doc_tokens, doc_bounds = hash_shingles(block["text"], settings.shingle_words)
    snippet_tokens, snippet_bounds = hash_shingles(
        snippets.field("text"), settings.shingle_words
    )
    source_ids, offsets = (
        snippets.field(name).to_pylist() for name in ("source_id", "faces")
    )

    matches_by_row = [[] for _ in range(len(block))]
    # Repetitive text has no unique alignment, so look up exact matches in all of its snippets.
    doc_hashes, rows, starts = _hash_run_bags(doc_tokens, doc_bounds, settings.span)
    snippet_hashes, snippet_idx, _ = _hash_run_bags(
        snippet_tokens, snippet_bounds, settings.span
    )
    keys = [
        doc_hashes + rows.view(np.uint64),
        snippet_hashes + parent_rows[snippet_idx].astype(np.uint64),
    ]
    distinct, rank = dense_rank(np.concatenate(keys))
    source = np.full(len(distinct), _NO_SOURCE)
    np.minimum.at(
        source, rank[len(doc_hashes) :], np.array(source_ids, np.int64)[snippet_idx]
    )
    source = source[rank[: len(doc_hashes)]]
    for first, stop in pairwise(find_run_bounds(rows, source)):
        if source[first] != _NO_SOURCE:
            exact_match = (
                starts[first],
                source[first],
                starts[stop - 1] + settings.min_words,
            )
            matches_by_row[rows[first]].append(tuple(map(int, exact_match)))

    for index, row in enumerate(parent_rows):
        doc_offset = max(offsets[index], 0)
        query = doc_tokens[doc_bounds[row] : doc_bounds[row + 1]][doc_offset:]
        snippet = snippet_tokens[snippet_bounds[index] : snippet_bounds[index + 1]]
        starts = doc_offset + _find_similar_starts(
            query, snippet[doc_offset - offsets[index] :], snippet, settings
        )
        run_bounds = find_run_bounds(starts - np.arange(len(starts)))
        for first, last in starts[
            np.column_stack([run_bounds[:-1], run_bounds[1:] - 1])
        ].tolist():
            matches_by_row[row].append(
                (first, source_ids[index], last + settings.min_words)
            )
    return [
        _remove_spans(text.as_py(), matches) if matches else {"text": None, "spans": []}
        for text, matches in zip(block["text"], matches_by_row, strict=True)
    ]


def _hash_run_bags(
    tokens: np.ndarray, bounds: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the multiset hash, text index and start offset of every run of ``span`` shingles."""
    text_idx, start = members(np.maximum(np.diff(bounds) - span + 1, 0))
    prefix_sums = np.append(np.uint64(0), np.cumsum(tokens))
    positions = bounds[text_idx] + start
    return prefix_sums[positions + span] - prefix_sums[positions], text_idx, start


def _find_similar_starts(
    query: np.ndarray,
    aligned_source: np.ndarray,
    snippet: np.ndarray,
    settings: SubstringDedupSettings,
) -> np.ndarray:
    """Return the start offsets of the query runs that are similar to their aligned source run."""
    length = min(len(query), len(aligned_source))
    span = settings.span
    min_overlap = settings.min_overlap
    if length < span:
        return np.empty(0, np.int64)
    query = query[:length]
    is_aligned_match = query == aligned_source[:length]
    sorted_snippet = np.sort(snippet)
    in_snippet = (
        sorted_snippet[
            np.minimum(np.searchsorted(sorted_snippet, query), len(sorted_snippet) - 1)
        ]
        == query
    )
    endpoints_in_snippet = in_snippet[: length - span + 1] & in_snippet[span - 1 :]
    is_similar = endpoints_in_snippet & (rolling_sums(in_snippet, span) >= min_overlap)
    # Aligned matches are a lower bound on the overlap, and matches anywhere are an upper bound.
    if (is_similar & (rolling_sums(is_aligned_match, span) < min_overlap)).any():
        is_similar &= (
            compute_run_overlaps(query, aligned_source[:length], span) >= min_overlap
        )
    return np.flatnonzero(is_similar)


def _remove_spans(text: str, matches: list[tuple[int, int, int]]) -> dict:
    """Remove possibly overlapping ``(first word, source id, exclusive stop word)`` ranges."""
    spans = []
    for first, source_id, stop in sorted(matches):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([first, stop, source_id])

    # Whitespace and words alternate, so word k lies between offsets[2k] and offsets[2k + 1].
    offsets = list(accumulate(map(len, re.split(f"({_WORD_PATTERN})", text))))
    segments, cursor = [], 0
    for first, stop, _ in spans:
        segments.append(text[cursor : offsets[2 * first - 1] if first else 0])
        cursor = offsets[2 * stop - 1] if first else offsets[2 * stop]
    return {
        "text": "".join([*segments, text[cursor:]]),
        "spans": [(first, stop - first, source_id) for first, stop, source_id in spans],
    }
