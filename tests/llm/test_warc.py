"""Test that WARC archives conform to the standard and round-trip their contents."""

import base64
import hashlib
import io
import time
import tracemalloc
import zlib
from collections import Counter
from datetime import UTC, datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitchlab.llm import queries, warc
from pitchlab.llm.warc_format import read_archive
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.corpus import LONG_TEXT, count_by_columns

# Synthetic pages. One payload looks like a WARC record, and one URL attempts header injection.
PAGES = [
    (1, "http://a.example/é b", "<p>same</p>"),
    (3, "http://a.example/\r\nWARC-Type: x", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://b.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n🙂"),
    (7, "http://c.example/", LONG_TEXT),
    (8, "http://d.example/", "twice"),
    (8, "http://d.example/", "twice"),
]


def make_pages(spark, rows):
    pages_df = make_df(
        spark, "page_id bigint, url string, html string", rows
    ).repartition(3)
    return pages_df.selectExpr(
        "*", "1 AS payload", "2 AS record_id", "3 AS original", "4 AS data"
    )


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize(
    ("min_bytes", "refers"),
    [(0, {1: 3, None: 3, 4: 5}), (11, {1: 3, None: 3}), (12, {})],
)
def test_edge_case_pages_round_trip(strained, tmp_path, min_bytes, refers):
    output_dir = str(tmp_path / "with space")
    manifest_df = warc.write_archives(
        make_pages(strained, PAGES), output_dir, None, min_bytes, 1000, 1
    )
    assert [row["records"] for row in collect_rows(manifest_df)] == [1] * len(PAGES)
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    expected = Counter(
        (
            page_id,
            len(payload),
            sha1(payload),
            "revisit" if page_id in refers else "response",
            refers.get(page_id),
            True,
        )
        for page_id, payload in payloads
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )
    for archives_df in manifest_df, warc.find_archives(strained, output_dir):
        assert (
            count_by_columns(
                warc.summarize_records(warc.read_chunks(archives_df)), *columns
            )
            == expected
        )


def test_chunks_include_running_digest(spark, tmp_path):
    manifest_df = warc.write_archives(
        make_pages(spark, [(1, "u", "abcdéfgh")]), str(tmp_path), chunk_bytes=5
    )
    chunks_df = warc.read_chunks(manifest_df, 3)
    assert sorted(
        count_by_columns(chunks_df, "chunk_no", "data", "digest_so_far", "is_last")
    ) == [
        (0, b"abc", sha1(b"abc"), False),
        (1, "dé".encode(), sha1("abcdé".encode()), False),
        (2, b"fgh", sha1("abcdéfgh".encode()), True),
    ]


def test_each_record_is_a_gzip_member_with_the_required_fields(spark, tmp_path):
    timestamp = datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)
    warc.write_archives(
        make_pages(spark, PAGES[:2]).coalesce(1), str(tmp_path), timestamp
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    remaining, records = archive.read_bytes(), {}
    while remaining:
        decompressor = zlib.decompressobj(warc.GZIP_WINDOW)
        header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-01-02T03:04:05Z")
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        remaining, records[fields["WARC-Type"]] = decompressor.unused_data, fields
    assert records["revisit"]["WARC-Refers-To"] == records["response"]["WARC-Record-ID"]
    assert records["revisit"]["WARC-Target-URI"] == "http://a.example/%C3%A9%20b"


def test_reads_third_party_archives_and_flags_digest_mismatch(spark, tmp_path):
    # Synthetic archive with a folded header and a payload that does not match its digest.
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type:\r\n  warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:AAAA\r\n"
        b"Content-Length: 1\r\n\r\nx\r\n\r\n"
    )
    records_df = warc.summarize_records(
        warc.read_chunks(warc.find_archives(spark, str(tmp_path)))
    )
    actual = count_by_columns(records_df, "record_type", "payload_bytes", "intact")
    assert sorted(actual) == [("resource", 1, False), ("warcinfo", 2, True)]


@pytest.mark.parametrize(
    "broken", [b"<html>", b"WARC/1.1\r\nA", b"WARC/1.1\nContent-Length: 9\n\nab"]
)
def test_malformed_archive_raises(broken):
    with pytest.raises(ValueError, match="record"):
        list(read_archive(io.BytesIO(broken), 4))


def test_reader_does_not_load_whole_record_into_memory():
    size = 32 << 20
    stream = io.BytesIO(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size + bytes(size))
    tracemalloc.start()
    bytes_read = sum(
        len(chunk["data"]) for chunk in read_archive(stream, warc.CHUNK_BYTES)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < size / 8


def test_partition_write_is_atomic_and_idempotent_across_task_retries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )
    batches = (
        warc._split_into_chunks(warc._build_records(make_pages(spark, PAGES), 0), 1000)
        .toArrow()
        .to_batches(5)
    )

    def fail_after_first_batch():
        yield batches[0]
        raise InterruptedError

    def run_task_attempt(input_batches):
        return pa.Table.from_batches(
            warc._write_partition(input_batches, str(tmp_path), "", 1 << 30)
        )

    with pytest.raises(InterruptedError):
        run_task_attempt(fail_after_first_batch())
    assert warc.find_archives(spark, str(tmp_path)).isEmpty()
    assert run_task_attempt(batches) == run_task_attempt(batches)
    chunks_df = warc.read_chunks(warc.find_archives(spark, str(tmp_path)))
    assert warc.summarize_records(chunks_df).filter("intact").count() == len(PAGES)


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert warc.read_chunks(
        warc.write_archives(make_pages(spark, []), str(tmp_path))
    ).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages(spark, PAGES), str(tmp_path))


def test_write_time_scales_linearly_with_page_size(spark, tmp_path):
    def measure_runtime(megabytes):
        html_expr = f"repeat(string(id), {megabytes << 20}) AS html"
        page_df = spark.range(1).selectExpr("id AS page_id", "'u' AS url", html_expr)
        start = time.monotonic()
        warc.write_archives(page_df, f"{tmp_path}/{megabytes}")
        return time.monotonic() - start

    assert measure_runtime(32) * 12 > measure_runtime(256)


def test_query_matches_reference_grouping_by_payload(spark, data_root):
    rows = (
        pq.read_table(f"{data_root}/sf0.01/pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    payloads = {row["page_id"]: (row["html"] or "").encode() for row in rows}
    last_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    expected = Counter(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    )
    result_df = queries.warc_round_trip(spark, f"{data_root}/sf0.01").filter("intact")
    assert count_by_columns(result_df, *result_df.columns[:5]) == expected
