import gzip
import hashlib
import heapq
from operator import itemgetter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, pmod, timestamp_seconds

from plantlake.llm.capture_index import index_captures, url_key
from plantlake.llm.loser_tree import merge_runs
from plantlake.llm.warc import fetch_record, read_records, write_archives
from tests.llm.corpus import TextGenerator, table, add_conflicting_columns

# All pages and URLs in this module are synthetic.
PAGES_SCHEMA = "page_id long, url string, html string"


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merge_is_stable_and_matches_heapq(runs):
    # Alternate int and float runs so that the order of equal values is visible in their repr.
    typed_runs = [
        list(map(float if index % 2 else int, run)) for index, run in enumerate(runs)
    ]
    assert list(map(repr, merge_runs(typed_runs))) == list(
        map(repr, heapq.merge(*typed_runs))
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://me@www.Example.org:443/A?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://news.example.org:8080", "org,example,news:8080)/"),
        ("urn:Page:1", "urn:page:1"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_payloads_round_trip_and_only_large_duplicates_become_revisits(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_text = TextGenerator(1).words(300_000)
    embedded_warc = "WARC/1.1\r\nContent-Length: 1\r\n\r\n\r\n\r\n"
    expected = [
        (None, "http://example.org/0", large_html, "revisit", 9),
        (1, "http://example.org/1", large_html, "revisit", 9),
        (2, "http://example.org/2\r\nWARC-Type: revisit", small_html, "response", None),
        (3, "http://example.org/3 é", small_html, "response", None),
        (4, "http://example.org/4", embedded_warc, "response", None),
        (5, "http://example.org/5", long_text, "response", None),
        *[(9, "http://example.org/9", large_html, "response", None)] * 2,
        (10, None, None, "response", None),
        (11, "", "", "response", None),
    ]
    pages_df = table(spark, [row[:3] for row in expected], PAGES_SCHEMA)
    pages_df = add_conflicting_columns(pages_df, "digest", "page", "payload")
    archives_df = write_archives(pages_df, str(tmp_path / "with space"))
    captures = index_captures(archives_df.union(archives_df)).orderBy("rank").collect()

    for capture, (page_id, _, html, record_type, refers_to) in zip(
        captures, expected, strict=True
    ):
        payload = (html or "").encode()
        assert (capture.page_id, capture.record_type, capture.refers_to) == (
            page_id,
            record_type,
            refers_to,
        )
        assert capture.payload_bytes == len(payload)
        assert capture.payload_digest == hashlib.sha1(payload).hexdigest()
        stored_payload = fetch_record(
            capture.archive, capture.offset, capture.length
        ).payload
        assert stored_payload == (payload if record_type == "response" else b"")


def test_many_short_runs_merge_into_globally_sorted_index(spark, tmp_path):
    hosts = ["example.org", "www.example.org", "b.example.com", "example.net"]
    rows = [
        (n, f"http://{hosts[n % 4]}/{n % 9 if n % 3 else ''}", str(n))
        for n in range(-99, 400)
    ]
    capture_time = timestamp_seconds(pmod(col("page_id") * 7, 5))
    archives_df = write_archives(
        table(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        capture_time,
        archive_bytes=9000,
    )
    captures = index_captures(archives_df, run_length=20).orderBy("rank").collect()

    expected = sorted(
        (url_key(url), f"1970010100000{n * 7 % 5}", n) for n, url, _ in rows
    )
    assert (
        list(map(itemgetter("url_key", "timestamp", "page_id"), captures)) == expected
    )
    assert [capture.rank for capture in captures] == list(range(len(rows)))
    assert archives_df.count() > 10


def test_archives_are_plain_gzip_written_idempotently_and_corruption_is_detected(
    spark, tmp_path
):
    pages_df = table(spark, [(1, "http://example.org/", "<p>Hello</p>")], PAGES_SCHEMA)
    for _ in range(2):
        archives_df = write_archives(pages_df, str(tmp_path))
    (archive_path,) = tmp_path.iterdir()
    content = gzip.decompress(archive_path.read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert content.endswith(b"\r\n\r\n<p>Hello</p>\r\n\r\n")

    # Deliberately corrupt the archive: first alter the payload, then truncate the file.
    archive_path.write_bytes(gzip.compress(content.replace(b"Hello", b"Jello")))
    with pytest.raises(Exception, match="does not match its digest"):
        index_captures(archives_df)
    archive_path.write_bytes(archive_path.read_bytes()[:-5])
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(archive_path.as_uri()))


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        index_captures(
            write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
        ).collect()
        == []
    )
