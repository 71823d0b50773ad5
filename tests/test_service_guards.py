"""Tests for typed values, response order validation and job-wide rate limiting."""

import json
import random
import time
import uuid
from bisect import bisect_left
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext

from lakeveil.errors import (
    ReorderedReplyError,
    RequestRefusedError,
    ServiceError,
    SettingsError,
)
from lakeveil.operators.sizing import task_slots
from lakeveil.plans.copy import copy_rows
from lakeveil.queries import sql
from lakeveil.queries.guarded import migrate_within_request_budget
from lakeveil.service import budget
from lakeveil.service.client import RequestSender
from lakeveil.service.order import OrderCheck
from lakeveil.service.standin import REPLY_ORDERS, digest_service, typed_digest_service
from lakeveil.sinks.target import Target
from tests.support import (
    RecordingService,
    answer,
    assert_equals_sql,
    to_multiset,
    service,
)

RESPONSE_ORDERINGS = REPLY_ORDERS | {
    "sorted": lambda records: sorted(records, key=str),
    "halves exchanged": lambda records: records[len(records) // 2 :]
    + records[: len(records) // 2],
    "last quarter rotated": lambda records: (
        records[: -len(records) // 4]
        + REPLY_ORDERS["rotated"](records[-len(records) // 4 :])
    ),
}


def make_reordering_transport(reorder):
    def transport(body):
        response = json.loads(digest_service(body))
        return json.dumps(response | {"RECORDS": reorder(response["RECORDS"])})

    return transport


def people(count):
    return [{"0": f"name{n}", "1": "x"} if n % 3 else {"1": ""} for n in range(count)]


def build_response_records(records):
    columns = {"0": "name", "1": "city"}
    return [
        {key: answer(columns[key], value) for key, value in record.items()}
        for record in records
    ]


def protect(transport, records, order_check=OrderCheck(), hold_refused=False, **limits):
    client = service(transport, order_check=order_check, **limits).client
    return client.protect(["name", "city"], records, hold_refused)


@pytest.mark.parametrize("count", [1, 2, 100, 2500])
@pytest.mark.parametrize("order", RESPONSE_ORDERINGS)
def test_accepts_only_in_order_responses(order, count):
    for _ in range(10):
        if order == "faithful":
            assert protect(digest_service, people(count)) == build_response_records(
                people(count)
            )
            continue
        with pytest.raises(ReorderedReplyError) as exc_info:
            protect(
                make_reordering_transport(RESPONSE_ORDERINGS[order]),
                people(count),
                hold_refused=True,
            )
        assert "name" not in str(exc_info.value)


def test_every_response_is_checked_and_markers_respect_request_limits():
    bodies = []

    def late_reversing_transport(body):
        bodies.append(body)
        return make_reordering_transport(
            RESPONSE_ORDERINGS["reversed" if len(bodies) == 60 else "faithful"]
        )(body)

    with pytest.raises(ReorderedReplyError):
        protect(
            late_reversing_transport,
            people(2000),
            max_records=40,
            max_bytes=1000,
            max_in_flight=1,
        )
    assert all(
        len(body) <= 1000 and len(json.loads(body)["RECORDS"]) <= 40 for body in bodies
    )


def test_sending_twice_detects_swapped_records():
    def swapping_transport(body):
        request = json.loads(body)
        records = request["RECORDS"]
        data_indices = [
            i for i, record in enumerate(records) if record["0"].startswith("name")
        ]
        if data_indices:
            records[data_indices[5]], records[data_indices[6]] = (
                records[data_indices[6]],
                records[data_indices[5]],
            )
        return digest_service(json.dumps(request))

    records = [{"0": f"name{n}"} for n in range(900)]
    order_check = OrderCheck(ask_twice=True)
    assert protect(
        digest_service, records, order_check, max_in_flight=3
    ) == build_response_records(records)
    with pytest.raises(ReorderedReplyError):
        protect(swapping_transport, records, order_check)


def test_transient_failures_and_rejections_are_not_reported_as_reordering():
    seen_bodies = set()

    def flaky_transport(body):
        if "name7" in body:
            raise RequestRefusedError("refused")
        is_retry = body in seen_bodies or seen_bodies.add(body)
        return make_reordering_transport(
            list if is_retry else lambda records: [{}] * len(records)
        )(body)

    expected = build_response_records(people(20))
    assert protect(flaky_transport, people(20), hold_refused=True) == [
        *expected[:7],
        None,
        *expected[8:],
    ]


@pytest.mark.parametrize("cell", [lambda: uuid.uuid4().hex, lambda: "***"])
def test_order_check_fails_for_nondeterministic_or_constant_responses(cell):
    transport = make_reordering_transport(
        lambda records: [dict.fromkeys(record, cell()) for record in records]
    )
    with pytest.raises(ServiceError, match="needs equal answers"):
        protect(transport, people(5))


def test_order_check_uses_examples_when_service_validates_input():
    def make_strict_transport(order):
        def transport(body):
            values = (
                record["0"] for record in json.loads(body)["RECORDS"] if "0" in record
            )
            if not all(value.startswith("name") for value in values):
                raise RequestRefusedError("not a name")
            return make_reordering_transport(RESPONSE_ORDERINGS[order])(body)

        return transport

    with pytest.raises(ServiceError, match="give examples"):
        protect(make_strict_transport("faithful"), people(50))
    order_check = OrderCheck(
        examples={"Name": [f"name-{n}" for n in range(16)], "city": ["x"]}
    )
    assert protect(
        make_strict_transport("faithful"), people(50), order_check
    ) == build_response_records(people(50))
    with pytest.raises(ReorderedReplyError):
        protect(make_strict_transport("rotated"), people(50), order_check)
    with pytest.raises(SettingsError, match="different markers"):
        protect(
            make_strict_transport("faithful"),
            people(50),
            replace(order_check, markers=17),
        )


def test_copy_publishes_no_rows_when_order_check_fails(spark, tmp_path):
    target = Target(f"{tmp_path}/people")
    protector = service(
        make_reordering_transport(RESPONSE_ORDERINGS["rotated"]),
        order_check=OrderCheck(),
    )
    with pytest.raises(ReorderedReplyError):
        copy_rows(
            spark.range(50).selectExpr("id", "id AS name"), "name", protector, target
        )
    assert target.read(spark).isEmpty()


def test_typed_requests_preserve_json_types_and_precision(spark, tmp_path):
    df = spark.sql(
        """SELECT 12345678901234567890123456789.50 AS pay, 9007199254740993L AS big, true AS flag,
        1e21d AS far, double('NaN') AS odd, '7' AS code, DATE '0999-01-02' AS day, NULL AS no"""
    )
    recorder = RecordingService(tmp_path / "requests")
    replace(service(recorder), typed=True).protect(df, df.columns).collect()
    assert (
        next(Path(recorder.folder).iterdir())
        .read_text()
        .startswith(
            '{"RECORDS":[{"0":12345678901234567890123456789.50,"1":9007199254740993,"2":true,'
            '"3":1.0E21,"4":"NaN","5":"7","6":"0999-01-02"}]'
        )
    )
    typed_protector = replace(
        service(typed_digest_service, order_check=OrderCheck()), typed=True
    )
    row = typed_protector.protect(df, df.columns).first()
    assert (
        row.pay == answer("pay", "number:12345678901234567890123456789.5")
        and row.no is None
    )
    assert (row.flag, row.code) == (
        answer("flag", "boolean:true"),
        answer("code", "string:7"),
    )


def test_detects_reformatted_number_as_echo():
    client = service(lambda body: json.dumps(json.loads(body))).client
    with pytest.raises(ServiceError, match="echoes"):
        RequestSender(client, ["pay"], bare_keys={"0"}).protect([{"0": "10.50"}])


def get_peak_requests_per_second(arrivals):
    timestamps = sorted(arrivals)
    return max(
        bisect_left(timestamps, start + 1_000_000) - i
        for i, start in enumerate(timestamps)
    )


class FlakyNetwork:
    """Transport that adds random latency, logs arrival times to a folder and injects failures."""

    def __init__(self, folder):
        self.folder, self._requests = folder, 0
        folder.mkdir()

    def __call__(self, body):
        time.sleep(random.SystemRandom().uniform(0, 0.2))
        (self.folder / f"{time.time_ns() // 1000}-{uuid.uuid4().hex}").touch()
        self._requests += 1
        task_context = TaskContext.get()
        if (
            task_context.partitionId(),
            task_context.attemptNumber(),
            self._requests,
        ) == (0, 0, 2):
            raise SystemExit(1)
        return "busy" if self._requests == 1 else digest_service(body)

    def arrivals(self):
        return [int(path.name.split("-")[0]) for path in self.folder.iterdir()]


@pytest.mark.parametrize(
    "limit, splits, in_flight, split_bytes",
    [(3, 40, 1, 1), (21, 1, 4, 1 << 30), (21, 200, 2, 1)],
)
def test_job_respects_rate_limit_despite_retries_and_task_failures(
    spark, tmp_path, monkeypatch, limit, splits, in_flight, split_bytes
):
    monkeypatch.setattr(budget, "_BYTES_PER_SPLIT", split_bytes)
    monkeypatch.setattr(budget, "task_slots", lambda settings: None)
    assert_copy_respects_rate_limit(spark, tmp_path, limit, splits, in_flight)


def test_bounded_cluster_respects_rate_limit_with_one_task_per_split(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(budget, "_BYTES_PER_SPLIT", 1)
    slots = task_slots(dict(spark.sparkContext.getConf().getAll()))
    assert_copy_respects_rate_limit(spark, tmp_path, 2 * slots + 1, 3 * slots, 2)
    assert len(list(tmp_path.glob("people/part-*"))) == 3 * slots


@pytest.mark.parametrize(
    "settings, slots",
    [
        ("master=local", 1),
        ("master=local[6,2] task.cpus=2", 3),
        ("master=spark://host:7077 executor.instances=5", None),
        ("master=spark://host:7077 cores.max=40", 40),
        ("master=yarn executor.instances=5 executor.cores=4", 20),
        ("master=yarn executor.instances=5 dynamicAllocation.enabled=true", None),
        (
            "master=k8s://host dynamicAllocation.enabled=true dynamicAllocation.maxExecutors=9",
            9,
        ),
    ],
)
def test_task_slots_are_known_only_when_config_caps_cluster_size(settings, slots):
    assert (
        task_slots(dict(f"spark.{setting}".split("=") for setting in settings.split()))
        == slots
    )


def assert_copy_respects_rate_limit(spark, tmp_path, limit, splits, in_flight):
    network = FlakyNetwork(tmp_path / "arrivals")
    target = Target(f"{tmp_path}/people")
    protector = service(
        network, max_records=10, max_in_flight=in_flight, requests_per_second=limit
    )
    df = spark.range(0, 20 * limit, numPartitions=splits).selectExpr("id", "id AS name")
    copy_rows(df, "name", protector, target)
    assert (
        limit / 3
        < get_peak_requests_per_second(network.arrivals())
        <= limit
        < len(network.arrivals()) / 2
    )
    expected = [(str(n), answer("name", str(n))) for n in range(20 * limit)]
    assert to_multiset(target.read(spark)) == to_multiset(expected)


@pytest.mark.parametrize(
    "limits",
    [{"requests_per_second": 0}, {"max_records": 16, "order_check": OrderCheck()}],
)
def test_rejects_limits_that_allow_no_requests(limits):
    with pytest.raises(SettingsError):
        service(**limits)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_migration_tags_rows_with_request_metadata_and_respects_limits(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    result_df = migrate_within_request_budget(spark, input_dir)
    expected_columns = sql.service_protected_columns(
        "logins", ["email_address", "ip_address"]
    )
    statement = f"SELECT login_id, {expected_columns} FROM profile_logins"
    assert_equals_sql(
        result_df.drop("request_ref", "arrived_micros"), statement, input_dir
    )
    rows_per_request = to_multiset(result_df.select("request_ref", "arrived_micros"))
    assert len(dict(rows_per_request.keys())) == len(rows_per_request) and all(
        map(all, rows_per_request)
    )
    assert max(rows_per_request.values(), default=0) <= 500
    arrivals = [0, *(arrival for _, arrival in rows_per_request)]
    assert (
        get_peak_requests_per_second(arrivals) <= 10 + rows_per_request.total() // 2000
    )


def test_rate_limited_protector_supports_streaming(spark):
    stream_df = spark.readStream.format("rate").load()
    assert service(requests_per_second=5).protect(stream_df, ["value"]).isStreaming
