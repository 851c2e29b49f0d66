"""Build a globally sorted index of the captures in many WARC archives with an external merge sort.

Each task reads archives and sorts their captures into runs of bounded length. The captures are then
range-partitioned into roughly equal partitions, and each partition merges its slice of every run
with a loser tree. The partition key includes the timestamp and page ID as well as the URL, so a
heavily captured URL is spread across many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantlake.llm.arrays import find_run_bounds
from plantlake.llm.loser_tree import merge_runs
from plantlake.llm.warc import RESPONSE, REVISIT, read_records
from plantlake.operators.joins import lookup_join
from plantlake.staging import create_literal_df, stage

_CAPTURES_SCHEMA = (
    "url_key string, timestamp string, page_id long, url string, record_type string, "
    "record_id string, refers_to_record string, payload_digest string, payload_bytes long, "
    "archive string, offset long, length long, sort_key string, run long, place long"
)
_URL_PATTERN = re.compile(
    r"(?P<scheme>https?)://(?:[^/?#@]*@)?(?:www\d*\.)?(?P<host>[^/?#:]*)(?::(?P<port>\d*))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?",
    re.IGNORECASE,
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def url_key(url: str) -> str:
    """Canonicalize a URL to its sort-friendly (SURT) form, so trivial variants share a key.

    Lowercases the URL, drops the scheme, user info, ``www``, default port and fragment, reverses
    the host labels and sorts the query parameters. Non-HTTP(S) URLs are only lowercased.
    """
    parts = _URL_PATTERN.fullmatch(url.lower())
    if not parts:
        return url.lower()
    host = ",".join(reversed(parts["host"].strip(".").split(".")))
    is_default_port = parts["port"] in (None, "", _DEFAULT_PORTS[parts["scheme"]])
    port = "" if is_default_port else f":{parts['port']}"
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){parts['path'] or '/'}{query}"


def index_captures(archives: DataFrame, run_length: int = 50_000) -> DataFrame:
    """Return one row per response or revisit record in the files at the ``archive`` column's URIs.

    ``rank`` is the zero-based position by ``url_key``, ``timestamp`` and ``page_id``, with ties
    broken by storage location, so the captures of a URL have consecutive ranks. ``archive``,
    ``offset`` and ``length`` locate the record. For a response, ``payload_bytes`` and
    ``payload_digest`` are computed from the payload. For a revisit, ``payload_bytes`` and
    ``refers_to`` are the size and page ID of the original response; both are null if that response
    is not in the archives. Null and duplicate URIs are ignored. Each task holds about
    ``run_length`` captures in memory.
    """
    spark = archives.sparkSession
    runs_df, metrics = stage(_read_sorted_runs(archives, run_length))
    num_ranges = max(
        math.ceil(metrics["rows"] / run_length), spark.sparkContext.defaultParallelism
    )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield from _merge_range(pa.Table.from_batches(buffered)).to_batches()

    # Range boundaries are sampled, so materialize the partition IDs before using them.
    sorted_df = runs_df.repartitionByRange(num_ranges, "sort_key").mapInArrow(
        merge_partition, _CAPTURES_SCHEMA
    )
    merged_df = stage(
        sorted_df.withColumn("run", spark_partition_id()).drop("sort_key")
    ).rows
    rank_offsets, running_total = [], 0
    for run, count in sorted(merged_df.groupBy("run").count().collect()):
        rank_offsets.append((run, running_total))
        running_total += count
    ranked_df = merged_df.join(
        create_literal_df(spark, rank_offsets, "run int, start long"), "run"
    )
    ranked_df = ranked_df.withColumn("rank", col("start") + col("place"))

    responses_df = (
        merged_df.where(col("record_type") == RESPONSE)
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
    )
    is_revisit = col("record_type") == REVISIT
    revisits_df = lookup_join(
        ranked_df.where(is_revisit).drop("payload_bytes"),
        responses_df,
        "refers_to_record",
    )
    return revisits_df.unionByName(
        ranked_df.where(~is_revisit), allowMissingColumns=True
    ).select(
        *("rank", "url_key", "timestamp", "page_id", "url", "record_type", "refers_to"),
        *("payload_bytes", "payload_digest", "archive", "offset", "length"),
    )


def _read_sorted_runs(archives: DataFrame, run_length: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_CAPTURES_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            uri for batch in batches for uri in batch["archive"].to_pylist()
        ):
            captures = _read_captures(archive)
            while run := sorted(
                islice(captures, run_length), key=lambda row: row["sort_key"]
            ):
                run_digest = hashlib.sha1(run[0]["sort_key"].encode()).digest()
                run_id = int.from_bytes(run_digest[:8], signed=True)
                for position, capture in enumerate(run):
                    capture.update(run=run_id, place=position)
                yield pa.RecordBatch.from_pylist(run, schema)

    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    uris_df = archives.select("archive").dropna().distinct().repartition(num_partitions)
    return uris_df.mapInArrow(read_partition, _CAPTURES_SCHEMA)


def _read_captures(archive: str) -> Iterator[dict]:
    for offset, length, record in read_records(archive):
        fields = record.fields
        if fields["warc-type"] not in (RESPONSE, REVISIT):
            continue
        algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        is_base32_sha1 = algorithm == "sha1" and len(expected_digest) == 32
        digest = base64.b32decode(expected_digest).hex() if is_base32_sha1 else None
        size = None
        if fields["warc-type"] == RESPONSE:
            payload = record.payload
            expected_digest = digest
            digest = hashlib.sha1(payload).hexdigest()
            size = len(payload)
            if expected_digest not in (None, digest):
                raise ValueError(
                    f"The payload at {offset} in {archive} does not match its digest."
                )

        url = fields["warc-target-uri"].strip("<>")
        key = url_key(url)
        timestamp = re.sub(r"\D", "", fields["warc-date"])
        page_id = int(fields["page-id"]) if "page-id" in fields else None
        page_key = "" if page_id is None else f"{page_id + 2**63:016x}"
        yield {
            "url_key": key,
            "timestamp": timestamp,
            "page_id": page_id,
            "url": url,
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to_record": fields.get("warc-refers-to"),
            "payload_digest": digest,
            "payload_bytes": size,
            "archive": archive,
            "offset": offset,
            "length": length,
            "sort_key": f"{key} {timestamp} {page_key} {offset:012x} {archive}",
        }


def _merge_range(captures: pa.Table) -> pa.Table:
    """Merge a partition's runs and renumber ``place``. The shuffle may have interleaved them."""
    captures = captures.sort_by([("run", "ascending"), ("place", "ascending")])
    keys = captures["sort_key"].to_pylist()
    runs = [
        zip(keys[start:stop], range(start, stop), strict=True)
        for start, stop in pairwise(
            find_run_bounds(captures["run"].to_numpy()).tolist()
        )
    ]
    merged = captures.take([row_idx for _, row_idx in merge_runs(runs)])
    return merged.drop_columns("place").append_column(
        "place", pa.array(range(len(merged)))
    )
