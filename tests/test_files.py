"""Tests that no input file is missed because of its mtime or name, and that interrupted exports can resume."""

import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pitchlab.cli import main
from pitchlab.jobs import answers, league
from pitchlab.sources import manifest
from pitchlab.sources.exports import ResumableExport
from pitchlab.sources.files import read_request_files
from pitchlab.sources.league import COUNTERS, LINES
from pitchlab.sources.store import Store
from pitchlab.sources.tables import Tables
from pitchlab.streaming.ingest import ingest_feed
from pitchlab.streaming.monitors import FEED_HEALTH, stream_feed_health
from pitchlab.streaming.reports import ANSWERS, stream_file_answers
from pitchlab.streaming.sink import Sink
from tests.builders import (
    make_event,
    feed,
    make_df,
    make_player,
    make_match_record,
    requests,
    make_team,
    make_win_request,
)
from tests.compare import assert_rows_equal

REQUEST_BODY = b'{"req_type": 2, "name": "Player 1"}'
# Synthetic edge cases: hidden files, a Latin-1 file name and an empty file.
EDGE_CASE_FILES = dict.fromkeys(
    [b"_b.json", b".json", b"caf\xe9.json"], REQUEST_BODY
) | {b"e.json": b""}
EXPECTED_STATUSES = dict.fromkeys(["_b.json", ".json", r"caf\xe9.json"], "ok") | {
    "e.json": "unsupported"
}
ROLES = ["GK", "DF", "DF", "DF", "MD", "MD", "FW", "FW", "FW", "FW", "FW"]
HOME, AWAY = range(11), range(11, 22)


def backdate_and_move(source, target, days_old):
    os.utime(source, (0, time.time() - days_old * 86400))
    source.rename(target)


def write_files(directory, files):
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / os.fsdecode(name)).write_bytes(content)
    return str(directory)


def names(df):
    return sorted(row["file"].rpartition("/")[2] for row in df.collect())


def count_file_statuses(df):
    return Counter(
        (row["file"].rpartition("/")[2], row["status"]) for row in df.collect()
    )


@pytest.fixture
def registers(spark):
    players = [
        make_player(n, ROLES[n % 11], birth_date=f"{1980 + n}-01-01")
        for n in [*HOME, *AWAY]
    ]
    return make_df(spark, "players", players), make_df(spark, "teams", [])


def build_league_store(spark, location):
    records = [
        make_match_record(1, make_team(1, HOME), make_team(2, AWAY)),
        *(make_event(1, n) for n in [*HOME, *AWAY]),
    ]
    return league.merge_feed(
        make_df(spark, "feed_lines", feed(records)), str(location)
    ).location


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return build_league_store(spark, tmp_path_factory.mktemp("league"))


@pytest.mark.parametrize("feed_format", ["parquet", "text"])
def test_backdated_feed_file_is_merged_exactly_once(spark, tmp_path, feed_format):
    (landing_dir := tmp_path / "feed").mkdir()
    ingest_args = [
        str(landing_dir),
        f"{tmp_path}/store",
        f"{tmp_path}/checkpoint",
        feed_format,
    ]

    def write_feed_file(match_id, days_old):
        lines = make_df(
            spark, "feed_lines", feed([make_event(match_id, 1)] * 2, 10 * match_id)
        ).toArrow()
        if feed_format == "text":
            (tmp_path / "made").write_text("\n".join(lines["line"].to_pylist()))
        else:
            pq.write_table(lines, tmp_path / "made")
        backdate_and_move(tmp_path / "made", landing_dir / str(match_id), days_old)

    write_feed_file(1, days_old=0)
    query = ingest_feed(spark, *ingest_args, batch_seconds=0)
    try:
        query.processAllAvailable()
        write_feed_file(2, days_old=30)
        query.processAllAvailable()
    finally:
        query.stop()
    write_feed_file(3, days_old=3000)
    for _ in range(2):
        ingest_feed(spark, *ingest_args, batch_seconds=None).awaitTermination()

    pass_counts = (
        Store(spark, ingest_args[1]).read(COUNTERS).select("match_id", "passes")
    )
    assert sorted(pass_counts.collect()) == [(1, 2), (2, 2), (3, 2)]
    main(["merged-files", f"--store={ingest_args[1]}", f"--output={tmp_path}/merged"])
    merged_files = spark.read.json(f"{tmp_path}/merged")
    assert (
        names(merged_files.filter("lines = 2"))
        == names(merged_files)
        == ["1", "2", "3"]
    )


def test_parquet_files_are_discovered_recursively(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("feed", "store", "checkpoint")]

    def write_feed_file(line_id, subdirectory, *drop_columns):
        lines = make_df(spark, "feed_lines", feed(["ping"], line_id)).drop(
            *drop_columns
        )
        (directory := tmp_path / "feed" / subdirectory).mkdir(parents=True)
        pq.write_table(lines.toArrow(), directory / "lines")

    def ingest_and_collect():
        ingest_feed(spark, *paths, batch_seconds=None).awaitTermination()
        return sorted(
            Store(spark, paths[1]).read(LINES).select("line_id", "feed_id").collect()
        )

    write_feed_file(1, "")
    write_feed_file(2, "2024/03/09")
    write_feed_file(3, "feed_id=7/monday", "feed_id")
    write_feed_file(4, "_unfinished")
    assert ingest_and_collect() == [(1, 1), (2, 1), (3, 7)]
    (tmp_path / "feed/_unfinished").rename(tmp_path / "feed/finished")
    assert ingest_and_collect() == [(1, 1), (2, 1), (3, 7), (4, 1)]


def test_audit_distinguishes_fully_merged_from_unprocessed_files(spark, tmp_path):
    landing_dir = tmp_path / "the feed"
    paths = {"feed": landing_dir, "store": tmp_path / "store"}
    write_files(
        landing_dir / "monday", {"a+b 100% é".encode(): b"ping\nping", b"_SUCCESS": b""}
    )
    write_files(
        landing_dir,
        dict.fromkeys([b"grown", b"rewritten", b"gone"], b"ping") | {b"slow": b""},
    )
    ingest_feed(
        spark, *map(str, paths.values()), f"{tmp_path}/c", "text", None
    ).awaitTermination()

    (landing_dir / "gone").rename(tmp_path / "archived")
    write_files(
        landing_dir,
        {
            b"grown": b"ping\nping",
            b"rewritten": b"pong",
            b"slow": b"ping",
            b"new": b"x",
        },
    )
    write_files(landing_dir, {b".draft": b"ping", b"blank": b"", b"caf\xe9": b"ping"})
    write_files(landing_dir / "_staging", {b"waiting": b"ping"})
    options = paths | {"output": tmp_path / "audit"}
    main(["audit-landing", *(f"--{name}={path}" for name, path in options.items())])

    audit = spark.read.json(f"{tmp_path}/audit")
    expected = {
        "merged": ["a+b 100% é"],
        "changed": ["grown", "rewritten"],
        "retired": ["gone"],
        "hidden": [".draft", "waiting"],
        "empty": ["blank"],
        "unmerged": ["slow", "new", "caf�"],
    }
    assert count_file_statuses(audit) == {
        (name, status): 1 for status in expected for name in expected[status]
    }
    appended_file = audit.filter("file LIKE '%grown'").select(
        "bytes", "merged_bytes", "merged_lines"
    )
    assert appended_file.collect() == [(9, 4, 1)]


def test_table_stream_reads_files_regardless_of_age(spark, tmp_path):
    (table_dir := tmp_path / "feed_lines.parquet").mkdir()
    sink = Sink(
        Store(spark, f"{tmp_path}/store"), f"{tmp_path}/checkpoint", batch_seconds=None
    )
    for days_old in 0, 30:
        pq.write_table(
            make_df(spark, "feed_lines", feed(["{}"])).toArrow(), tmp_path / "made"
        )
        backdate_and_move(tmp_path / "made", table_dir / str(days_old), days_old)
        lines = Tables(spark, str(tmp_path)).stream("feed_lines")
        stream_feed_health(lines, sink).awaitTermination()
    assert sink.store.read(FEED_HEALTH).first()["line_count"] == 2


@pytest.mark.parametrize(
    ("pattern", "wanted"),
    [
        ("in", ["top"]),
        ("in/top", ["top"]),
        ("in/*", ["1.json", "2.json", "3.txt", "top"]),
        ("in/*/?.json", ["1.json", "2.json"]),
        ("in/{a,c}/[1-3].{txt,json}", ["1.json"]),
        ("in/b [x]", ["2.json", "3.txt"]),
        ("in/*.csv", []),
    ],
)
def test_read_request_files_accepts_file_directory_or_glob(
    spark, tmp_path, pattern, wanted
):
    write_files(tmp_path / "in/a/deeper", {b"4.json": b""})
    write_files(tmp_path / "in/a", {b"1.json": b""})
    write_files(tmp_path / "in/b [x]", {b"2.json": b"", b"3.txt": b""})
    write_files(tmp_path / "in", {b"top": b""})
    assert names(read_request_files(spark, f"{tmp_path}/{pattern}")) == wanted


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_request_files(spark, f"{tmp_path}/none/*.json")


def test_single_directory_listing_is_split_across_partitions(spark, tmp_path):
    inbox = write_files(tmp_path, {f"{n}.json".encode(): b"" for n in range(800)})
    listing = manifest.list_files(spark, inbox)
    partition_sizes = [
        pq.read_metadata(part_file).num_rows for part_file in listing.inputFiles()
    ]
    assert (
        listing.distinct().count() == sum(partition_sizes) == 800
        and max(partition_sizes) < 200
    )


def test_unreadable_files_have_null_body(spark, tmp_path):
    (tmp_path / "dangling").symlink_to(tmp_path / "nowhere")
    os.mkfifo(tmp_path / "pipe")
    requests_df = read_request_files(
        spark, write_files(tmp_path, {b"sound": b"\xff{}"})
    )
    assert names(requests_df.filter("body IS NULL")) == ["dangling", "pipe"]
    assert names(requests_df.filter("body = '�{}'")) == ["sound"]


def test_pyarrow_and_local_filesystems_return_same_files(spark, tmp_path, monkeypatch):
    inbox = write_files(
        tmp_path / "in box",
        {b".a": REQUEST_BODY, b"b.gz": REQUEST_BODY, "é%20".encode(): b""},
    )
    local_df = read_request_files(spark, inbox)
    monkeypatch.setattr(manifest, "LOCAL_SCHEME", b"none:")
    assert_rows_equal(read_request_files(spark, inbox), local_df)


@pytest.mark.parametrize("pattern", ["", "/*.json"])
def test_batch_job_answers_edge_case_files(spark, store, registers, tmp_path, pattern):
    inbox = write_files(tmp_path / "inbox", EDGE_CASE_FILES)
    answers.answer_request_files(inbox + pattern, *registers, store, f"{tmp_path}/out")
    responses = answers.read_answers(spark, f"{tmp_path}/out", with_file=True)
    assert count_file_statuses(responses) == Counter(EXPECTED_STATUSES.items())


def test_stream_answers_edge_case_files_exactly_once(spark, store, registers, tmp_path):
    inbox = write_files(tmp_path / "inbox", EDGE_CASE_FILES)
    output_store = Store(spark, f"{tmp_path}/out")
    checkpoint = f"{tmp_path}/checkpoint"

    def write_request_file(name):
        write_files(tmp_path, {b"made": REQUEST_BODY})
        backdate_and_move(tmp_path / "made", tmp_path / "inbox" / name, days_old=30)

    def wait_for_version(version):
        deadline = time.monotonic() + 300
        while output_store.current.number < version and time.monotonic() < deadline:
            query.awaitTermination(0.2)

    query = stream_file_answers(
        inbox, Sink(output_store, checkpoint, 1), store, *registers
    )
    try:
        wait_for_version(1)
        write_request_file("running")
        wait_for_version(2)
    finally:
        query.stop()
    write_request_file("stopped")
    for _ in range(2):
        run_once_sink = Sink(output_store, checkpoint, batch_seconds=None)
        stream_file_answers(inbox, run_once_sink, store, *registers).awaitTermination()
    expected = EXPECTED_STATUSES | {"running": "ok", "stopped": "ok"}
    assert count_file_statuses(output_store.read(ANSWERS)) == Counter(expected.items())
    assert output_store.current.number == 3


def test_export_resumes_when_interrupted_after_win_answers(
    spark, registers, tmp_path, monkeypatch
):
    bodies = [
        make_win_request(HOME, AWAY),
        make_win_request(HOME, [99]),
        REQUEST_BODY.decode(),
        "made-up noise",
    ]
    bodies += [{"date": "2023-08-02", "label": label} for label in ("Match 1", "Other")]
    requests_df = make_df(spark, "requests", requests(bodies))
    location = build_league_store(spark, tmp_path / "league")
    answers.answer_requests(requests_df, *registers, location, f"{tmp_path}/unbroken")
    output = tmp_path / "out"
    original_write = ResumableExport.write

    def fail_after_win_answers(export, name, writer):
        failing_writer = (
            spark.range(9).selectExpr("assert_true(id < 8) IS NULL AS sound").write
        )
        return original_write(
            export, name, writer if name == "win" or "/" in name else failing_writer
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="id < "):
        patch.setattr(ResumableExport, "write", fail_after_win_answers)
        answers.answer_requests(requests_df, *registers, location, str(output))
    assert [directory.name for directory in output.glob("[!_.]*")] == ["win"]

    # Commit a new store version; the resumed export must stay pinned to the version it started with.
    league.merge_feed(
        make_df(spark, "feed_lines", feed([make_event(1, 1, tags=[])], 99)), location
    )
    with pytest.raises(FileExistsError, match="other requests"):
        answers.answer_requests(requests_df.limit(3), *registers, location, str(output))
    monkeypatch.setattr(answers.RequestHandler, "_wins", None)
    for _ in range(2):
        answers.answer_requests(
            requests_df.repartition(3), *registers, location, str(output)
        )
    responses = answers.read_answers(spark, str(output))
    assert sorted(row["request_id"] for row in responses.collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert_rows_equal(responses, answers.read_answers(spark, f"{tmp_path}/unbroken"))


def test_export_rejects_directory_with_unrelated_output(spark, tmp_path):
    (tmp_path / "win").mkdir()
    with pytest.raises(FileExistsError, match="other results"):
        ResumableExport(spark, str(tmp_path), {})
