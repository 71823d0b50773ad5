"""Tests for streaming jobs with restarts, replayed batches and late-arriving data."""

import itertools
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from lakeveil.errors import LayoutError
from lakeveil.plans.mirror import ProtectedMirror
from lakeveil.streaming.changes import mirror_stream
from lakeveil.streaming.protect import protect_stream
from lakeveil.streaming.replies import ReplyMatcher
from lakeveil.streaming.runs import StreamConfig, read_parquet_stream
from lakeveil.streaming.volume import HourlyVolume
from tests.support import (
    SECRET,
    TOKENIZER,
    RecordingService,
    answer,
    to_multiset,
    service,
    read_all_bytes,
    token,
)

START_TIME = datetime(2024, 3, 10, 2)


class FileStreamSource:
    """A Parquet directory that tests append batches to and read as a stream."""

    def __init__(self, spark, directory, schema):
        self.spark = spark
        self.path = str(directory)
        self.schema = schema
        directory.mkdir()

    def add(self, *rows):
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)

    def stream(self):
        return read_parquet_stream(
            self.spark, self.path, self.schema, files_per_batch=1
        )

    def table(self):
        return self.spark.read.parquet(self.path)


@pytest.fixture
def run(tmp_path):
    return StreamConfig(str(tmp_path / "progress"), partitions=2)


def delete_last_checkpoint_commit(config):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(config.checkpoint) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def test_redelivered_rows_are_appended_and_protected_once(spark, tmp_path, run):
    source = FileStreamSource(
        spark, tmp_path / "in", "id int, name string, email string"
    )
    recorder = RecordingService(tmp_path / "sent")

    def process_available():
        path = str(tmp_path / "out")
        protect_stream(
            source.stream(), "name,email", service(recorder), SECRET, path, run
        ).awaitTermination()
        return to_multiset(spark.read.parquet(path))

    source.add(
        (1, "Adalbert", None),
        (1, "Adalbert", None),
        (1, None, "Adalbert"),
        (None, None, None),
    )
    process_available()
    source.add((1, "Adalbert", None), (None, None, None), (1, "", None))
    process_available()
    delete_last_checkpoint_commit(run)
    expected = [
        (1, answer("name", "Adalbert"), None),
        (1, None, answer("email", "Adalbert")),
    ]
    assert process_available() == to_multiset(
        [*expected, (None, None, None), (1, answer("name", ""), None)]
    )
    assert recorder.cells()["Adalbert"] == 2
    assert b"Adalbert" not in read_all_bytes(run.checkpoint) + read_all_bytes(
        tmp_path / "out"
    )

    source.add((1, "", None), (2, None, None))
    assert process_available().total() == 5


def test_stream_config_applies_without_changing_session_conf(spark, tmp_path, run):
    source = FileStreamSource(spark, tmp_path / "in", "name string")
    original_conf = spark.conf.getAll
    source.add(("Ada",))
    query = protect_stream(
        source.stream(), "name", TOKENIZER, SECRET, str(tmp_path / "out"), run
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numShufflePartitions == 2
        and "rocksdbGetCount" in state_operator.customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_late_update_does_not_undo_delete(spark, tmp_path, run):
    source = FileStreamSource(
        spark,
        tmp_path / "in",
        "id long, change_id long, changed_at timestamp_ntz, op string, name string",
    )
    mirror = ProtectedMirror(
        spark, str(tmp_path / "out"), "id", [], ["name"], TOKENIZER
    )
    mirror_stream(source.stream(), mirror, run).awaitTermination()
    assert mirror.read().isEmpty()

    source.add((1, 5, START_TIME, "D", None), (2, 6, START_TIME, "I", "Bo"))
    source.add((1, 4, START_TIME, "U", "late"))
    mirror_stream(source.stream(), mirror, run).awaitTermination()
    bytes_before_replay = read_all_bytes(tmp_path / "out")
    delete_last_checkpoint_commit(run)
    mirror_stream(source.stream(), mirror, run).awaitTermination()
    assert read_all_bytes(tmp_path / "out") == bytes_before_replay
    assert to_multiset(mirror.read_all()) == to_multiset(
        [(1, 5, START_TIME, True, None), (2, 6, START_TIME, False, token("Bo"))]
    )


def test_hourly_totals_include_late_rows_and_are_idempotent_on_replay(
    spark, tmp_path, run
):
    source = FileStreamSource(
        spark,
        tmp_path / "in",
        "at timestamp_ntz, loaded timestamp_ntz, channel string, email string",
    )
    volume = HourlyVolume(spark, str(tmp_path / "out"), "channel")
    late_threshold = timedelta(hours=2)

    def process_available():
        volume.start(
            source.stream(), "at", "loaded", ["email"], late_threshold, run
        ).awaitTermination()

    next_year = START_TIME.replace(year=2025)
    source.add(
        (START_TIME, START_TIME + late_threshold, None, "a"),
        (next_year, next_year, "web", None),
        (None, START_TIME, "web", "a"),
    )
    process_available()
    delete_last_checkpoint_commit(run)
    source.add((START_TIME + timedelta(minutes=59), next_year, "", "b"))
    process_available()
    assert to_multiset(volume.read()) == to_multiset(
        [(START_TIME, "", 2, 2, 1), (next_year, "web", 1, 0, 0)]
    )


@pytest.mark.parametrize("replies_first", [True, False])
def test_each_request_has_one_outcome_regardless_of_arrival_order(
    spark, tmp_path, run, replies_first
):
    requests = FileStreamSource(
        spark, tmp_path / "requests", "request_id long, sent_at timestamp_ntz"
    )
    replies = FileStreamSource(
        spark,
        tmp_path / "replies",
        "reply_id long, request_id long, received_at timestamp_ntz, http_status int",
    )
    matcher = ReplyMatcher(spark, str(tmp_path / "out"))
    next_day = START_TIME + timedelta(days=1)
    deadline = START_TIME + timedelta(minutes=10)
    microsecond = timedelta(microseconds=1)
    reply_ids = itertools.count(1)

    def add_requests():
        requests.add((1, START_TIME), (2, START_TIME), (3, START_TIME), (4, next_day))

    def add_replies():
        reply_rows = [
            (1, START_TIME - microsecond, 200),
            (1, START_TIME, 503),
            (1, deadline, 200),
            (1, deadline, 200),
        ]
        reply_rows += [
            (2, deadline + microsecond, 200),
            (4, next_day, 200),
            (99, START_TIME, 200),
        ]
        replies.add(*((next(reply_ids), *reply) for reply in reply_rows))

    for add_batch in (
        (add_replies, add_requests) if replies_first else (add_requests, add_replies)
    ):
        add_batch()
        matcher.start(requests.stream(), replies.stream(), run).awaitTermination()
    assert matcher.read().isEmpty()

    for _ in range(2):
        matcher.settle(deadline)
    finalized_rows = [
        (1, START_TIME, 3, 600_000_000, False),
        (2, START_TIME, None, None, True),
        (3, START_TIME, None, None, True),
    ]
    assert to_multiset(matcher.read()) == to_multiset(finalized_rows)

    # An out-of-order reply is still matched, even after one with a much later event time.
    requests.add((5, next_day), (6, next_day), (99, START_TIME))
    for reply in [
        (98, next_day + timedelta(days=30), 200),
        (6, next_day + microsecond, 200),
    ]:
        replies.add((next(reply_ids), *reply))
        matcher.start(requests.stream(), replies.stream(), run).awaitTermination()
    for _ in range(2):
        matcher.finish()
    remaining_rows = [
        (4, next_day, 6, 0, False),
        (5, next_day, None, None, True),
        (6, next_day, 9, 1, False),
    ]
    assert to_multiset(matcher.read()) == to_multiset(
        [*finalized_rows, *remaining_rows, (99, START_TIME, 7, 0, False)]
    )
    with pytest.raises(LayoutError):
        matcher.start(requests.stream(), replies.stream(), run)


def test_settle_prunes_earlier_day_partitions(spark, tmp_path, run):
    requests = FileStreamSource(
        spark, tmp_path / "requests", "request_id long, sent_at timestamp_ntz"
    )
    replies = FileStreamSource(
        spark,
        tmp_path / "replies",
        "reply_id long, request_id long, received_at timestamp_ntz, http_status int",
    )
    matcher = ReplyMatcher(spark, str(tmp_path / "out"))
    day = timedelta(1)
    second = timedelta(0, 1)
    midnight = datetime(2024, 3, 15)
    requests.add((1, START_TIME), (2, midnight - second))
    replies.add((1, 1, START_TIME, 200), (2, 2, midnight + second, 200))
    matcher.start(requests.stream(), replies.stream(), run).awaitTermination()
    matcher.settle(START_TIME + 3 * day)

    # Corrupt the first day's files so that any attempt to read them fails.
    first_day_files = list(tmp_path.glob(f"out/entries/day={START_TIME.date()}/part-*"))
    for file in first_day_files:
        file.write_bytes(b"unreadable")
    requests.add((3, START_TIME + 2 * day))
    matcher.start(requests.stream(), replies.stream(), run).awaitTermination()
    matcher.settle(midnight - second + matcher.max_wait)
    expected_waits = [(1, 0), (2, 2_000_000)]
    assert first_day_files and to_multiset(
        matcher.read().select("request_id", "wait_micros")
    ) == to_multiset(expected_waits)
    matcher.settle(START_TIME, look_back=3 * day)
    assert to_multiset(
        matcher.read().select("request_id", "wait_micros")
    ) == to_multiset([*expected_waits, (3, None)])
