"""Tests for the encryption service client: limits, response validation, retries and rejections."""

import http.client
import io
import json
import threading

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lakeveil.errors import RequestRefusedError, ServiceError
from lakeveil.operators.protect import protect_rows
from lakeveil.service.client import ServiceClient
from lakeveil.service.dictionary import AnswerMemory, DistinctValueProtector
from lakeveil.service.replay import replay_pending_requests
from lakeveil.service.standin import digest_service
from tests.support import (
    EDGE_CASE_TEXTS,
    SECRET,
    RecordingService,
    answer,
    to_multiset,
    get_physical_plan,
    service,
    read_parquet_as_text,
)


def make_tampering_transport(mutate):
    def transport(body):
        response = json.loads(digest_service(body))
        mutate(response)
        return json.dumps(response)

    return transport


def quoting_the_request(body):
    raise OSError(f"couldn't send {body}")


FAULTY_TRANSPORTS = {
    "error": quoting_the_request,
    "error page": lambda body: "<html>busy</html>",
    "error object": lambda body: '{"error": "closed"}',
    "cut off": lambda body: digest_service(body)[:-5],
    "echo": lambda body: body,
    "dropped record": make_tampering_transport(
        lambda response: response["RECORDS"].pop()
    ),
    "extra record": make_tampering_transport(
        lambda response: response["RECORDS"].append({})
    ),
    "renamed column": make_tampering_transport(
        lambda response: response["COLUMNS"][0].update(name="other")
    ),
    "missing cell": make_tampering_transport(
        lambda response: response["RECORDS"][0].clear()
    ),
    "null cell": make_tampering_transport(
        lambda response: response["RECORDS"][0].update({"0": None})
    ),
    "record of another kind": make_tampering_transport(
        lambda response: response.update(RECORDS=["x", "y"])
    ),
}
RECORDS = [{"0": "Ada"}, {"0": "Bo"}]


@pytest.mark.parametrize("transport", FAULTY_TRANSPORTS.values(), ids=FAULTY_TRANSPORTS)
def test_invalid_response_raises_without_leaking_plaintext(transport):
    with pytest.raises(ServiceError, match="after 3 attempts") as exc_info:
        service(transport).client.protect(["name"], RECORDS, hold_refused=True)
    assert "Ada" not in str(exc_info.value) and exc_info.value.__context__ is None


@pytest.mark.parametrize("fault", FAULTY_TRANSPORTS.values(), ids=FAULTY_TRANSPORTS)
def test_retries_transient_failures(fault):
    transports = iter([fault, fault, digest_service])
    results = service(lambda body: next(transports)(body)).client.protect(
        ["name"], RECORDS
    )
    assert results == [{"0": answer("name", "Ada")}, {"0": answer("name", "Bo")}]


def test_accepts_echo_only_for_empty_string_or_when_allowed():
    echo = FAULTY_TRANSPORTS["echo"]
    assert service(echo).client.protect(["name"], [{"0": ""}]) == [{"0": ""}]
    assert service(echo, allow_echo=True).client.protect(["name"], RECORDS) == RECORDS


def test_requests_respect_record_and_byte_limits():
    bodies = []
    client = service(
        lambda body: bodies.append(body) or digest_service(body),
        max_records=10,
        max_bytes=400,
    ).client
    records = [{"0": "é" * size} for size in [1] * 40 + [20] * 9 + [500]]
    assert client.protect(["name"], records) == [
        {"0": answer("name", row["0"])} for row in records
    ]
    for body in bodies:
        count = len(json.loads(body)["RECORDS"])
        assert count <= 10 and (len(body.encode()) <= 400 or count == 1)


def refusing(body):
    if "refuse me" in body:
        raise RequestRefusedError("refused")
    return digest_service(body)


def test_quarantines_only_rejected_records():
    records = [{"0": "refuse me" if i in (0, 17, 18) else "fine"} for i in range(50)]
    results = service(refusing).client.protect(["name"], records, hold_refused=True)
    assert [i for i, result in enumerate(results) if result is None] == [0, 17, 18]
    with pytest.raises(RequestRefusedError):
        service(refusing).client.protect(["name"], records)


class FakeSocket:
    """Fake network socket that records sent data and returns canned responses."""

    def __init__(self, responses):
        self.responses, self.sent = list(responses), b""

    def sendall(self, data):
        if isinstance(self.responses[0], Exception):
            raise self.responses.pop(0)
        self.sent += data

    def makefile(self, _mode):
        status, body = self.responses.pop(0)
        return io.BytesIO(
            b"HTTP/1.1 %d X\r\nContent-Length: %d\r\n\r\n%s" % (status, len(body), body)
        )

    def close(self):
        pass


@pytest.fixture
def people(spark):
    rows = [
        (i, "clear text", text, EDGE_CASE_TEXTS[i // 3])
        for i, text in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    return spark.createDataFrame(rows, "id int, city string, Name string, email string")


def get_expected_rows(people):
    return to_multiset(
        [
            (key, city, answer("name", name), answer("email", email))
            for key, city, name, email in people.collect()
        ]
    )


@pytest.mark.parametrize("max_records, partitions", [(1, 1), (7, 5), (1000, 2)])
def test_results_align_with_rows_for_any_batch_size(people, max_records, partitions):
    protected = protect_rows(
        people.repartition(partitions), "name,email", service(max_records=max_records)
    )
    assert to_multiset(protected) == get_expected_rows(people)


def test_preserves_column_order_with_more_than_ten_columns(spark):
    columns = [f"c{i}" for i in range(12)]
    df = spark.range(1).select(*(F.lit(name).alias(name) for name in columns))
    assert list(protect_rows(df, columns, service()).first()) == [
        answer(name, name) for name in columns
    ]


def test_sends_only_sensitive_cells_exactly_once(people, tmp_path):
    recorder = RecordingService(tmp_path / "requests")
    protected = protect_rows(people, "name", service(recorder)).filter(
        "name IS NOT NULL"
    )
    assert (
        "Exchange" not in get_physical_plan(protected)
        and len(protected.collect()) == 72
    )
    assert recorder.cells() == dict.fromkeys(EDGE_CASE_TEXTS[1:], 3)
    for request in recorder.requests():
        del request["RECORDS"]
        assert request == {
            "COLUMNS": [{"name": "name", "tablename": "people"}],
            "aid": "7",
            "tid": "0",
        }


def test_transport_error_fails_job_without_leaking_plaintext(spark):
    df = spark.createDataFrame([("Ada",)], "name string")
    with pytest.raises(PythonException, match="ServiceError") as exc_info:
        protect_rows(df, "name", service(quoting_the_request)).collect()
    assert "Ada" not in str(exc_info.value)


def test_sends_each_distinct_value_once_per_column(people, tmp_path, as_on_a_cluster):
    recorder = RecordingService(tmp_path / "requests")
    protected = protect_rows(
        people, "name,email", DistinctValueProtector(service(recorder))
    )
    assert to_multiset(protected) == to_multiset(protected) == get_expected_rows(people)
    assert recorder.cells() == dict.fromkeys(EDGE_CASE_TEXTS[1:], 2)


def test_later_runs_send_only_uncached_values(spark, tmp_path):
    recorder = RecordingService(tmp_path / "requests")
    for names in (["Ada", "Bob"], ["Bob", "Cyd", None, "Cyd"], ["Ada"]):
        protector = DistinctValueProtector(
            service(recorder), AnswerMemory(str(tmp_path / "memory"), SECRET)
        )
        protected = protect_rows(
            spark.createDataFrame(zip(names), "name string"), "name", protector
        )
        assert to_multiset(protected) == to_multiset(
            [(answer("name", name),) for name in names]
        )
    assert recorder.cells() == {"Ada": 1, "Bob": 1, "Cyd": 1}
    assert "Ada" not in read_parquet_as_text(tmp_path / "memory")


def test_replays_only_pending_requests_exactly_once(spark, tmp_path):
    body = '{"aid":7,"COLUMNS":[{"name":"pay","tablename":"people"}],"RECORDS":[{},{"0":1.50}]}'
    requests_df = spark.createDataFrame(
        [(1, body), (2, body), (3, body[:9]), (4, None), (5, "")],
        "request_id long, body string",
    )
    responses_df = spark.createDataFrame(
        [(1, 503), (1, None), (2, 503), (2, 200)], "request_id long, http_status int"
    )
    recorder = RecordingService(tmp_path / "requests")
    cells_df, malformed_df = replay_pending_requests(
        requests_df, responses_df, recorder
    )
    assert to_multiset(cells_df) == to_multiset(
        [(1, 1, 0, "pay", answer("pay", "1.50"))]
    )
    assert to_multiset(malformed_df) == to_multiset([(3,), (4,), (5,)])
    assert len(recorder.requests()) == 1


def test_concurrent_requests_preserve_order():
    barrier = threading.Barrier(3, timeout=20)

    def blocking_transport(body):
        barrier.wait()
        return digest_service(body)

    client = ServiceClient(
        blocking_transport, "7", "people", max_records=2, max_in_flight=3
    )
    results = client.protect(["name"], [{"0": str(i)} for i in range(12)])
    assert results == [{"0": answer("name", str(i))} for i in range(12)]
