"""Validate that responses preserve the record order of requests, which carry no row keys.

This requires a deterministic service. A few synthetic sentinel records, called *markers*, are first
sent one per request, so they cannot be reordered. Every later request includes them at secret
random positions, and its response must contain their expected results at those positions.
"""

import random
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import PythonException

from lakeveil.errors import (
    ReorderedReplyError,
    RequestRefusedError,
    ServiceError,
    SettingsError,
    TransientServiceError,
)
from lakeveil.functions.names import fold_name

Records = list[dict[str, str]]
# Expected results, keyed by their position in the response.
KnownAnswers = Mapping[int, dict[str, str]]

# Sentinel values are digits so that they are valid in both string and numeric columns.
_FIRST_SENTINEL = 900_000_001


@dataclass(frozen=True)
class OrderCheck:
    """Settings for validating the record order of each response.

    A request is divided into ``markers`` equal segments with one marker in each. The markers always
    detect a reversal, a rotation or two swapped segments, and miss a random shuffle at most once in
    (``markers`` + 1)! responses. To also detect a few records swapped between markers, set
    ``ask_twice``: each request is resent in a different order, and the results must match.

    Marker values are digits by default. If the service accepts only well-formed dates, addresses or
    similar, provide synthetic ``examples`` by column name; the markers cycle through them.
    """

    markers: int = 16
    ask_twice: bool = False
    examples: Mapping[str, Sequence[str]] = field(default_factory=dict, hash=False)

    def __post_init__(self):
        if self.markers < 2:
            raise SettingsError("The order check needs at least two markers.")

    def marker_records(self, column_names: Sequence[str]) -> Records:
        """Build the markers for these columns. They are deterministic, so a vault stores few."""
        examples_by_column = {
            fold_name(name): values for name, values in self.examples.items()
        }
        default_values = [str(_FIRST_SENTINEL + n) for n in range(self.markers)]
        column_values = [
            examples_by_column.get(fold_name(name)) or default_values
            for name in column_names
        ]
        markers = [
            {
                str(key): values[n % len(values)]
                for key, values in enumerate(column_values)
            }
            for n in range(self.markers)
        ]
        if any(markers.count(marker) > 1 for marker in markers):
            raise SettingsError(
                f"The examples make fewer than {self.markers} different markers."
            )
        return markers


class ReplyOrderValidator:
    """Adds markers to calls of ``send``, which must validate the response against their results."""

    def __init__(
        self,
        order_check: OrderCheck,
        column_names: Sequence[str],
        send: Callable[[Records, KnownAnswers], Records],
    ):
        self._check = order_check
        self._send = send
        self._secret = random.SystemRandom()
        markers = order_check.marker_records(column_names)
        try:
            *results, repeat_result = (
                _cells(marker, *send([marker], {})) for marker in [*markers, markers[0]]
            )
        except RequestRefusedError:
            raise ServiceError(
                "The service refuses the markers; give examples for them."
            ) from None
        if repeat_result != results[0] or any(
            results.count(result) > 1 for result in results
        ):
            raise ServiceError(
                "The order check needs equal answers for just the equal values."
            )
        self._known = list(zip(markers, results))

    def __call__(self, records: Records) -> Records:
        results = self._among_markers(records)
        if self._check.ask_twice:
            permutation = self._secret.sample(range(len(records)), len(records))
            for position, repeat_result in zip(
                permutation, self._among_markers([records[i] for i in permutation])
            ):
                if _cells(records[position], repeat_result) != _cells(
                    records[position], results[position]
                ):
                    raise ReorderedReplyError("A record got two different answers.")
        return results

    def _among_markers(self, records: Records) -> Records:
        num_markers = len(self._known)
        size = len(records) + num_markers
        batch = list(records)
        positions = [
            self._secret.randrange(
                size * n // num_markers, size * (n + 1) // num_markers
            )
            for n in range(num_markers)
        ]
        expected = {}
        for position, (marker, result) in zip(
            positions, self._secret.sample(self._known, num_markers)
        ):
            batch.insert(position, marker)
            expected[position] = result
        return [
            result
            for i, result in enumerate(self._send(batch, expected))
            if i not in expected
        ]


def check_known_answers(results: list[Any], expected: KnownAnswers) -> None:
    """Raise unless each expected result is at its position; a missing one is a transient error."""

    def contains_cells(result: Any, cells: dict[str, str]) -> bool:
        return isinstance(result, dict) and cells.items() <= result.items()

    unmatched = [
        cells
        for position, cells in expected.items()
        if not contains_cells(results[position], cells)
    ]
    if any(contains_cells(result, cells) for cells in unmatched for result in results):
        raise ReorderedReplyError("The service returned records in another order.")
    if unmatched:
        raise TransientServiceError("the reply lacks the known answer to a marker")


@contextmanager
def reporting_reordered_replies() -> Iterator[None]:
    """Unwrap and re-raise a task's :class:`ReorderedReplyError` from Spark's generic exception."""
    try:
        yield
    except PythonException as error:
        if match := re.search(rf"{ReorderedReplyError.__name__}: (.*)", str(error)):
            raise ReorderedReplyError(match[1]) from None
        raise


def _cells(record: dict[str, str], result: dict[str, str]) -> dict[str, str]:
    return {key: result[key] for key in record}
