"""A small synthetic profile dataset made up almost entirely of edge cases.

Any non-key column may be null, keys are skewed (a third of the rows share one key), and timestamps
fall in a daylight saving time gap and on the boundaries that jobs compare against.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import EDGE_CASE_TEXTS

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_PROFILE_COLUMN_TYPES = {
    "first_name": _TEXT,
    "last_name": _TEXT,
    "gender": _TEXT,
    "birthday": pa.date32(),
    "email_address": _TEXT,
    "phone": _TEXT,
    "city": _TEXT,
    "postcode": _TEXT,
    "occupation": _TEXT,
    "balance": pa.decimal128(12, 2),
    "notes": _TEXT,
}
_LANDED_COLUMNS = [
    "id",
    "city",
    "postcode",
    "balance",
    *list(_PROFILE_COLUMN_TYPES)[:5],
]
_SETTINGS_COLUMNS = [
    "storage_type",
    "db_type",
    "application_id",
    "table_label",
    "target_database",
    "target_table",
    "encrypt_column_names",
]
_IDS = [-(2**63), -97, 0, 1, 97, 194, 2**53 + 1, 2**53 + 2, 2**63 - 1, *range(200, 500)]
_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 31, 23, 55),
    datetime(2024, 2, 15),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30, 0, 120_000),
    datetime(2024, 3, 10, 4, 30, 0, 120_000),
    datetime(2024, 3, 10, 4, 30, 0, 120_001),
]
_HEADERS = [
    "id,first_name,last_name,gender,birthday,email_address,city,balance",
    "BALANCE,City,Email_Address,birthday,gender,last_name,first_name,ID",
    "id,id,first_name,last_name,gender,birthday,email_address,city,balance,",
    'id,"first_name",last_name, gender,birthday,email_address,city,balance',
    "",
]
_FIELDS = ["", "1", "97", "097", " x ", '"a,b"', '"q""r"', '""', "é😀", "\\N", "x "]
_MALFORMED_FIELDS = ['a"b', '"open', '"a"b', "one,more", "lone\rreturn"]
_MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>busy</html>",
    '{"error":"closed"}',
    '{"COLUMNS":[],"RECORDS":[{"0":"cut',
    '{"COLUMNS":[],"RECORDS":[]} and more',
    '{"COLUMNS":[],"RECORDS":[]},{"COLUMNS":[],"RECORDS":[]}',
    '[{"COLUMNS":[],"RECORDS":[]}]',
    "{'COLUMNS':[],'RECORDS':[]}",
    '{"columns":[],"records":[]}',
    '{"COLUMNS":{},"RECORDS":[]}',
    '{"COLUMNS":[null],"RECORDS":[]}',
    '{"COLUMNS":["name"],"RECORDS":[]}',
    '{"COLUMNS":[],"RECORDS":[{},null]}',
    '{"COLUMNS":[],"RECORDS":[[]]}',
    '{"COLUMNS":[],"RECORDS":""}',
    '{"COLUMNS":[],"RECORDS":null}',
]


def write(output_dir: Path, empty: bool = False) -> None:
    """Write every table to ``<output_dir>/<name>.parquet``."""
    for name, (column_types, rows) in _TableBuilder().tables().items():
        rows = [] if empty and name != "copy_settings" else rows
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


class _TableBuilder:
    def __init__(self):
        self._random = random.Random(11)
        self._profiles = {profile_id: self._profile_values() for profile_id in _IDS}

    def tables(self):
        requests, replies = self._messages()
        return {
            "person_profiles": (
                {"id": _LONG, **_PROFILE_COLUMN_TYPES, "updated_at": _TIME},
                [
                    [profile_id, *values, self._any(None, *_TIMESTAMPS)]
                    for profile_id, values in self._profiles.items()
                ],
            ),
            "profile_logins": self._logins(),
            "profile_changes": self._changes(),
            "profile_lines": (
                {"file_id": _LONG, "line_no": _LONG, "line_text": _TEXT},
                self._lines(),
            ),
            "landed_profiles": (
                dict.fromkeys(_LANDED_COLUMNS, _TEXT) | {"landed_at": _TIME},
                self._landed(),
            ),
            "service_requests": (
                {"request_id": _LONG, "sent_at": _TIME, "body": _TEXT},
                requests,
            ),
            "service_replies": (
                {"reply_id": _LONG, "request_id": _LONG, "received_at": _TIME}
                | {"http_status": pa.int32(), "body": _TEXT},
                replies,
            ),
            "subject_requests": self._tickets(),
            "copy_settings": (
                {"job_id": _LONG} | dict.fromkeys(_SETTINGS_COLUMNS, _TEXT),
                self._settings(),
            ),
            "documents": (
                {
                    "doc_id": _LONG,
                    "text": _TEXT,
                    "lang": _TEXT,
                    "source": _TEXT,
                    "n_chars": _LONG,
                },
                [
                    [doc_id, text, self._text(), self._text(), None]
                    for doc_id, text in enumerate(EDGE_CASE_TEXTS)
                ],
            ),
        }

    def _any(self, *choices):
        return self._random.choice(choices)

    def _text(self):
        return self._any(*EDGE_CASE_TEXTS)

    def _key(self):
        return self._any(1, self._any(*_IDS), self._any(*_IDS, 3, 4, 5))

    def _address(self):
        user_email = f"user{self._random.randrange(150)}@example.org"
        return self._any(
            "desk@example.org",
            " DESK@example.org",
            user_email,
            user_email.upper(),
            self._text(),
        )

    def _profile_values(self):
        name = self._any("aaa", "Al", "x" * 101, self._text())
        email = self._address()
        return [
            name,
            self._text(),
            self._any("F", "f", "M", "m", "X", "", None),
            self._any(
                None,
                date(1, 1, 1),
                date(1900, 1, 1),
                date(1984, 2, 29),
                date(9999, 12, 31),
            ),
            email,
            self._any(None, "n/a", "7", f"+1 555-{self._random.randrange(400):04}"),
            self._any("Oslo", "Oslo", self._text()),
            self._any(
                None, "", "1", "12😀45", "123456", f"12{self._random.randrange(120):03}"
            ),
            self._any(
                "cook", "cook", "Cook", "", None, f"job {self._random.randrange(20)}"
            ),
            self._any(
                None, Decimal("0.00"), Decimal("-0.05"), Decimal("9999999999.99")
            ),
            self._any(
                self._text(), f"😀 {name}A{name} 1984-02-29 {email}".upper(), "aaaaaaa"
            ),
        ]

    def _logins(self):
        device_type = pa.struct({"model": _TEXT, "serial_no": _TEXT})
        column_types = {
            "login_id": _LONG,
            "profile_id": _LONG,
            "email_address": _TEXT,
            "ip_address": _TEXT,
        }
        column_types |= {
            "login_channel": _TEXT,
            "succeeded": pa.bool_(),
            "duration_ms": pa.int32(),
        }
        column_types |= {"device": device_type, "relay_ips": pa.list_(_TEXT)}
        column_types |= {"logged_in_at": _TIME, "loaded_at": _TIME}
        rows = [
            [
                self._any(*_IDS),
                self._any(None, self._key(), self._key()),
                self._address(),
                self._any("10.0.0.1", self._text()),
                self._any("web", "Web", "", None),
                self._any(True, False, None),
                self._any(-1, 0, None),
                self._any(None, {"model": self._text(), "serial_no": self._text()}),
                self._any(None, [], [None], [self._text(), "10.0.0.1", "10.0.0.1"]),
                self._any(None, *_TIMESTAMPS),
                self._any(*_TIMESTAMPS),
            ]
            for _ in range(600)
        ]
        return column_types, rows + rows[:20] + [rows[0]] * 300

    def _changes(self):
        column_types = {
            "change_id": _LONG,
            "profile_id": _LONG,
            "op": _TEXT,
            **_PROFILE_COLUMN_TYPES,
        }
        states = [
            self._profile_values(),
            self._profile_values(),
            [None] * len(_PROFILE_COLUMN_TYPES),
        ]
        rows = [
            [
                change_id,
                self._key(),
                self._any("I", "U", "U", "d", "D"),
                *self._any(*states),
            ]
            + [self._any(*_TIMESTAMPS), self._any(*_TIMESTAMPS)]
            for change_id in range(1200)
        ]
        return (
            column_types | {"changed_at": _TIME, "received_at": _TIME},
            rows + rows[::9],
        )

    def _lines(self):
        rows = [[-1, 5, _HEADERS[0]]]
        for file_id, header in enumerate(_HEADERS):
            lines = [header, "", header, " "]
            for _ in range(400 if file_id == 0 else 40):
                fields = [self._any(*_FIELDS) for _ in header.split(",")]
                fields[-1] = self._any(*[fields[-1]] * 15, *_MALFORMED_FIELDS)
                lines += [",".join(fields)] * self._any(1, 1, 2)
            rows += [[file_id, 3 * i - 2, line] for i, line in enumerate(lines)]
        self._random.shuffle(rows)
        return rows

    def _landed(self):
        rows = []
        for _ in range(900):
            profile_id = self._key()
            profile = dict(
                zip(
                    _PROFILE_COLUMN_TYPES,
                    self._profiles.get(profile_id) or self._profile_values(),
                )
            )
            source_values = [
                None if profile[name] is None else str(profile[name])
                for name in _LANDED_COLUMNS[1:]
            ]
            landed_values = [
                self._any(*[value] * 6, self._text(), "Y2lwaGVy")
                for value in source_values
            ]
            rows.append(
                [
                    self._any(*[str(profile_id)] * 12, None, "", "01"),
                    *landed_values,
                    self._any(*_TIMESTAMPS[2:6]),
                ]
            )
        return rows + rows[:50]

    def _tickets(self):
        column_types = {
            "ticket_id": _LONG,
            "kind": _TEXT,
            "email_address": _TEXT,
            "requested_at": _TIME,
        }
        kinds = ["access", "access", "access", "Access", None, "erase"]
        rows = [
            [ticket_id, self._any(*kinds), self._address(), _TIMESTAMPS[2]]
            for ticket_id in range(60)
        ]
        return column_types, rows

    @staticmethod
    def _settings():
        return [
            [-1, " DB ", "MYSQL", " a/b ", None, "My Lake", "../up", " ID , Balance ,"],
            [2, "db", None, "05", "t", "lake", "same", "notes"],
            [3, None, "mysql", "5", "t", "lake", "same", "gender,city"],
            [4, "db", "mysql", "5", "t", "lake", "t", ","],
            [5, "db", "mysql", "5", "t", "lake", "t", "gender,,"],
            [6, "db", "hive", " ", "t", "lake", "t", "gender"],
            [7, "db", "hive", "5", "t", "lake", "t", "gender\t"],
            [8, None, None, None, None, None, None, None],
        ]

    def _messages(self):
        requests, replies = [], []
        column_names = [
            "first_name",
            "FIRST_NAME",
            "Gender",
            "birthday",
            "email_address",
            "other",
            None,
        ]
        for request_id in range(150):
            columns = [
                {"name": self._any(*column_names), "tablename": self._any("t", None)}
                for _ in range(self._any(0, 2, 5, 12))
            ]
            records = [self._record(len(columns)) for _ in range(self._any(0, 1, 3))]
            sent_at = self._any(*_TIMESTAMPS[1:])
            request = {
                "RECORDS": records,
                "COLUMNS": columns,
                "aid": self._any("5", 5, "", None),
            }
            requests.append([request_id, sent_at, self._body(request)])
            for _ in range(100 if request_id == 1 else self._any(0, 1, 1, 2)):
                reply_records = [
                    {key: self._answer(value) for key, value in record.items()}
                    for record in records
                ]
                reply = {
                    "COLUMNS": self._any(*[columns] * 8, columns[::-1]),
                    "RECORDS": self._any(*[reply_records] * 8, reply_records[1:]),
                }
                latency = timedelta(
                    microseconds=self._any(-1, 0, 5, 600_000_000, 600_000_001)
                )
                status = self._any(200, 200, 200, 503, None)
                reply_request_id = self._any(*[request_id] * 12, -request_id)
                replies.append(
                    [
                        len(replies),
                        reply_request_id,
                        sent_at + latency,
                        status,
                        self._body(reply),
                    ]
                )
        return requests, replies

    def _record(self, num_columns):
        keys = [str(position) for position in range(num_columns)] + [
            "01",
            "note",
            "100000000000000000000",
        ]
        sampled_keys = self._random.sample(keys, self._random.randint(0, len(keys)))
        return {key: self._any(self._text(), "same", 42, True) for key in sampled_keys}

    def _answer(self, value):
        return self._any(*[f"<{value}>"] * 30, "merged", value, None)

    def _body(self, payload):
        json_options = self._any(
            {}, {"indent": 1}, {"ensure_ascii": False, "sort_keys": True}
        )
        return self._any(
            *[json.dumps(payload, **json_options)] * 5, self._any(*_MALFORMED_BODIES)
        )
