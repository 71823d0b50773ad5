"""In-process mock services for testing jobs. They use no key and provide no security."""

import json
import random
import time
import uuid
from collections.abc import Callable
from decimal import Decimal
from hashlib import sha256
from typing import Any

from lakeveil.service.client import Transport, as_written, parse_document

# Orderings that a mock service can apply to the records of its response.
REPLY_ORDERS = {
    "faithful": lambda records: records,
    "reversed": lambda records: records[::-1],
    "rotated": lambda records: records[1:] + records[:1],
    "shuffled": lambda records: random.SystemRandom().sample(records, len(records)),
}


def digest_service(body: str) -> str:
    """Mock transport that maps each cell to the SHA-256 of ``<aid>:<tablename>:<name>:<value>``."""
    return json.dumps(_build_reply(parse_document(body), as_written))


def typed_digest_service(body: str) -> str:
    """Like :func:`digest_service`, but with values as ``<JSON type>:<value>`` in plain decimal."""
    return json.dumps(
        _build_reply(
            json.loads(body, parse_int=Decimal, parse_float=Decimal), _format_with_type
        )
    )


def receipting_service(body: str) -> str:
    """Like :func:`digest_service`, but add ``request_ref`` and an ``arrived_micros`` timestamp."""
    receipt = {
        "arrived_micros": time.time_ns() // 1000,
        "request_ref": uuid.uuid4().hex,
    }
    return json.dumps(_build_reply(parse_document(body), as_written) | receipt)


def make_reordering_service(order: str) -> Transport:
    """Return a :func:`digest_service` that reorders response records by one of ``REPLY_ORDERS``."""
    reorder = REPLY_ORDERS[order]

    def transport(body: str) -> str:
        response = _build_reply(parse_document(body), as_written)
        return json.dumps(response | {"RECORDS": reorder(response["RECORDS"])})

    return transport


def _build_reply(
    request: dict[str, Any], format_value: Callable[[Any], str]
) -> dict[str, Any]:
    prefixes = {}
    for position, entry in enumerate(request["COLUMNS"]):
        scope = request.get("aid"), entry.get("tablename"), entry.get("name")
        prefixes[str(position)] = "".join(f"{as_written(part)}:" for part in scope)
    records = [
        {
            key: sha256(
                (prefixes[key] + format_value(value)).encode(errors="replace")
            ).hexdigest()
            for key, value in record.items()
            if value is not None and key in prefixes
        }
        for record in request["RECORDS"]
    ]
    columns = [{"name": entry.get("name")} for entry in request["COLUMNS"]]
    return {"COLUMNS": columns, "RECORDS": records}


def _format_with_type(value: str | bool | Decimal) -> str:
    if isinstance(value, Decimal):
        digits = f"{value:f}" if value else "0"
        return f"number:{digits.rstrip('0').rstrip('.') if '.' in digits else digits}"
    return (
        f"boolean:{as_written(value)}" if isinstance(value, bool) else f"string:{value}"
    )
