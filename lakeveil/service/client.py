"""Size-limited, validated and retried requests to the encryption service. Runs on the executors.

Records carry no row key, so without an order check the service is trusted to preserve their order.
The rest of each response is validated, and no failure ever lets a plaintext value through.
"""

import json
import random
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from typing import Any

from lakeveil.errors import (
    RequestRefusedError,
    ServiceError,
    SettingsError,
    TransientServiceError,
)
from lakeveil.functions.envelopes import quote_cells
from lakeveil.service.budget import Throttle
from lakeveil.service.order import (
    ReplyOrderValidator,
    KnownAnswers,
    OrderCheck,
    check_known_answers,
)

# Sends a request body and returns the response body.
Transport = Callable[[str], str]
# The non-null cells of one row, keyed by column position.
Record = dict[str, str]

# Floating-point values that JSON cannot represent as numbers; they are sent as strings.
_NON_FINITE_LITERALS = {"NaN", "Infinity", "-Infinity"}


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff settings: the maximum attempts and the initial delay, which doubles."""

    attempts: int = 5
    first_pause_seconds: float = 0.5

    def __post_init__(self):
        if self.attempts < 1:
            raise SettingsError("A request needs at least one attempt.")

    def run(self, action: Callable[[], Any]) -> Any:
        """Call ``action`` and return its result, retrying on transient errors."""
        for attempt in range(self.attempts):
            if attempt:
                # Jitter keeps tasks that failed at the same time from retrying at the same time.
                time.sleep(
                    self.first_pause_seconds
                    * 2 ** (attempt - 1)
                    * random.uniform(0.5, 1.5)
                )
            try:
                return action()
            except TransientServiceError as error:
                last_error = str(error)
        raise ServiceError(f"Gave up after {self.attempts} attempts: {last_error}")


@dataclass(frozen=True)
class ServiceClient:
    """Service client for one application and one table.

    A request holds at most ``max_records`` records and, unless a single record is larger, at most
    ``max_bytes`` bytes. A response that returns a value unchanged is invalid; set ``allow_echo``
    for a format-preserving service, which occasionally does so by chance. Each task sends up to
    ``max_in_flight`` requests concurrently, which requires a thread-safe transport.

    With an ``order_check``, a reordered response fails the job, and the marker records count
    towards both size limits. ``requests_per_second`` is a job-wide rate limit that includes retries
    and order checks.
    """

    transport: Transport
    application_id: str
    table_label: str
    max_records: int = 1000
    max_bytes: int = 1 << 20
    retries: RetryPolicy = RetryPolicy()
    allow_echo: bool = False
    max_in_flight: int = 1
    order_check: OrderCheck | None = None
    requests_per_second: int | None = None

    def __post_init__(self):
        if self.max_records <= (self.order_check.markers if self.order_check else 0):
            raise SettingsError(
                "A request must have room for a record beside any markers."
            )
        if self.requests_per_second is not None and self.requests_per_second < 1:
            raise SettingsError("The limit must allow at least one request per second.")

    def protect(
        self,
        column_names: Sequence[str],
        records: list[Record],
        hold_refused: bool = False,
    ) -> list[Record | None]:
        """Call :meth:`RequestSender.protect` with the full rate limit, as the job's only sender."""
        return RequestSender(
            self, column_names, permits=self.requests_per_second
        ).protect(records, hold_refused)


class RequestSender:
    """Sends one task's requests for a fixed set of columns, rate-limited by ``permits`` if given.

    Values under ``bare_keys`` are JSON number or boolean literals and are sent unquoted.
    ``receipts`` names response metadata fields to copy into each result, under the keys that follow
    the column keys.
    """

    def __init__(
        self,
        client: ServiceClient,
        column_names: Sequence[str],
        bare_keys: Collection[str] = (),
        receipts: Sequence[str] = (),
        permits: int | None = None,
    ):
        self._client = client
        self._names = column_names
        self._bare_keys = bare_keys
        self._transport = (
            Throttle(client.transport, permits) if permits else client.transport
        )
        self.keys = [str(position) for position in range(len(column_names))]
        self.receipts = {
            str(key): name for key, name in enumerate(receipts, len(column_names))
        }
        markers = (
            client.order_check.marker_records(column_names)
            if client.order_check
            else []
        )
        self._max_records = client.max_records - len(markers)
        self._max_bytes = client.max_bytes - (
            len(self._spelt(markers)) if markers else 0
        )
        self._in_order = None
        # Even all-null rows must be sent to get their receipts and to run the order check.
        self.needs_every_row = bool(receipts or markers)

    def protect(
        self, records: list[Record], hold_refused: bool = False
    ) -> list[Record | None]:
        """Return the protected version of each record, in input order.

        With ``hold_refused``, a rejected request is bisected to isolate the offending records,
        whose result is None. Otherwise a rejection raises.
        """
        if records and self._client.order_check and not self._in_order:
            self._in_order = ReplyOrderValidator(
                self._client.order_check, self._names, self._send
            )

        def send_batch(offset: int) -> list[Record | None]:
            return self._ask(records[offset : offset + self._max_records], hold_refused)

        offsets = range(0, len(records), self._max_records)
        if self._client.max_in_flight == 1:
            return [result for offset in offsets for result in send_batch(offset)]
        with ThreadPoolExecutor(self._client.max_in_flight) as pool:
            return [
                result
                for results in pool.map(send_batch, offsets)
                for result in results
            ]

    def _ask(self, records: list[Record], hold_refused: bool) -> list[Record | None]:
        body = self._body(records)
        if len(body) <= self._max_bytes or len(records) == 1:
            try:
                return (
                    self._in_order(records)
                    if self._in_order
                    else self._send(records, {}, body)
                )
            except RequestRefusedError:
                if not hold_refused:
                    raise
                if len(records) == 1:
                    return [None]
        middle = len(records) // 2
        return self._ask(records[:middle], hold_refused) + self._ask(
            records[middle:], hold_refused
        )

    def _send(
        self, records: list[Record], expected: KnownAnswers, body: str = ""
    ) -> list[Record]:
        body, allow_echo = body or self._body(records), self._client.allow_echo

        def send_once() -> list[Record]:
            results = send_and_validate(
                self._transport,
                body,
                self._names,
                records,
                allow_echo,
                self.receipts,
                expected,
            )
            for key in () if allow_echo else self._bare_keys:
                _check_numbers_protected(key, records, results)
            return results

        return self._client.retries.run(send_once)

    def _body(self, records: list[Record]) -> str:
        client = self._client
        envelope = build_request_document(
            self._names, [], client.application_id, client.table_label
        )
        return json.dumps(envelope, separators=(",", ":")).replace(
            "[]", self._spelt(records), 1
        )

    def _spelt(self, records: list[Record]) -> str:
        """Serialize records to JSON, copying unquoted values verbatim as floats lose precision."""
        if not self._bare_keys:
            return json.dumps(records, separators=(",", ":"))

        def serialize_field(key: str, value: str) -> str:
            is_unquoted = key in self._bare_keys and value not in _NON_FINITE_LITERALS
            return f'"{key}":{value if is_unquoted else json.dumps(value)}'

        objects = (
            "{" + ",".join(map(serialize_field, record, record.values())) + "}"
            for record in records
        )
        return f"[{','.join(objects)}]"


def build_request_document(
    column_names: Sequence[str],
    records: list[Record],
    application_id: str,
    table_label: str,
) -> dict[str, Any]:
    """Build a request payload in the service's format."""
    columns = [{"name": name, "tablename": table_label} for name in column_names]
    return {"RECORDS": records, "COLUMNS": columns, "aid": application_id, "tid": "0"}


def parse_document(body: str) -> Any:
    """Parse a request or response, keeping number, array and object cells as raw JSON text."""
    document = json.loads(body, parse_int=str, parse_float=str)
    expected_containers = 3 + len(document["COLUMNS"]) + len(document["RECORDS"])
    may_be_nested = body.count("[") + body.count("{") > expected_containers
    return json.loads(quote_cells(body)) if may_be_nested else document


def as_written(value: Any) -> str:
    """Convert a parsed JSON value to a string, which is empty if the value is missing or null."""
    if isinstance(value, str):
        return value
    return "" if value is None else json.dumps(value)


def send_and_validate(
    transport: Transport,
    body: str,
    column_names: Sequence[str | None],
    records: list[Record],
    allow_echo: bool = False,
    receipts: Mapping[str, str] | None = None,
    expected: KnownAnswers | None = None,
) -> list[Record]:
    """Send ``body``, the request for ``records``, once and return the validated results.

    ``receipts`` maps a key in each result to the response field that is copied into it.
    """
    try:
        response = transport(body)
    except ServiceError:
        raise
    except Exception as error:
        # A third-party error message may contain request data, so report only the exception type.
        raise TransientServiceError(
            f"the transport raised {type(error).__name__}"
        ) from None
    try:
        document = json.loads(response, parse_int=str, parse_float=str)
        response_columns = [entry.get("name") for entry in document["COLUMNS"]]
        results = document["RECORDS"]
    except (ValueError, TypeError, KeyError, AttributeError):
        raise TransientServiceError(
            "the reply isn't a document of COLUMNS and RECORDS"
        ) from None
    if response_columns != list(column_names):
        raise TransientServiceError("the reply names other columns than the request")
    if not isinstance(results, list) or len(results) != len(records):
        raise TransientServiceError(
            "the reply doesn't have one record for each record sent"
        )
    check_known_answers(results, expected or {})
    for record, result in zip(records, results):
        _validate_cells(record, result, allow_echo)
    for key, name in (receipts or {}).items():
        if document.get(name) is None:
            raise TransientServiceError(f"the reply lacks its {name}")
        for result in results:
            result[key] = as_written(document[name])
    return results


def _validate_cells(record: Record, result: Any, allow_echo: bool) -> None:
    if not isinstance(result, dict):
        raise TransientServiceError("a record of the reply isn't an object")
    for key, value in record.items():
        protected = result.get(key)
        if not isinstance(protected, str):
            raise TransientServiceError(f"the reply lacks a cell of column {key}")
        if protected == value and value and not allow_echo:
            raise TransientServiceError(
                f"the reply echoes a cell of column {key} in the clear"
            )


def _check_numbers_protected(
    key: str, records: list[Record], results: list[Record]
) -> None:
    """Raise if a number is returned in plaintext, even if it is formatted differently."""
    for record, result in zip(records, results):
        with suppress(InvalidOperation):
            if key in record and Decimal(result[key]) == Decimal(record[key]):
                raise TransientServiceError(
                    f"the reply echoes a cell of column {key} in the clear"
                )
