"""Replay logged requests that never received a successful reply."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeveil.operators.checkpoints import materialize
from lakeveil.service.client import (
    RetryPolicy,
    Transport,
    as_written,
    send_and_validate,
    parse_document,
)
from lakeveil.service.documents import with_parsed_body
from lakeveil.service.logs import filter_successful_replies

_CELLS_SCHEMA = "array<struct<record_no: int, cell_no: int, column_name: string, protected_value: string>>"
_CELLS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("record_no", pa.int32()),
            ("cell_no", pa.int32()),
            ("column_name", pa.string()),
            ("protected_value", pa.string()),
        ]
    )
)


def replay_pending_requests(
    requests_df: DataFrame,
    replies_df: DataFrame,
    transport: Transport,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> tuple[DataFrame, DataFrame]:
    """Resend each pending request once, exactly as it was logged.

    Returns the protected cells and the IDs of pending requests that could not be sent because their
    body is malformed. The results are materialized, so reading them again sends no requests.
    """

    @F.arrow_udf(_CELLS_SCHEMA)
    def resend(bodies: pa.Array) -> pa.Array:
        cells = [
            body and _resend(body, transport, retry_policy)
            for body in bodies.to_pylist()
        ]
        return pa.array(cells, _CELLS_ARROW_TYPE)

    completed_ids_df = (
        filter_successful_replies(replies_df).select("request_id").distinct()
    )
    pending_df = with_parsed_body(
        requests_df.join(completed_ids_df, "request_id", "left_anti")
    )
    valid_body = F.when(F.col("document").isNotNull(), F.col("body"))
    results_df = materialize(
        pending_df.select(
            "request_id", resend.asNondeterministic()(valid_body).alias("cells")
        )
    )
    malformed_df = results_df.filter(F.col("cells").isNull()).select("request_id")
    return results_df.select("request_id", F.inline("cells")), malformed_df


def _resend(body: str, transport: Transport, retry_policy: RetryPolicy) -> list[tuple]:
    request = parse_document(body)
    column_names = [entry.get("name") for entry in request["COLUMNS"]]
    keys = [str(position) for position in range(len(column_names))]
    records = [
        {key: record[key] for key in keys if record.get(key) is not None}
        for record in request["RECORDS"]
    ]
    results = retry_policy.run(
        lambda: send_and_validate(transport, body, column_names, records)
    )
    return [
        (record_no, int(key), as_written(column_names[int(key)]), result[key])
        for record_no, (record, result) in enumerate(zip(records, results))
        for key in record
    ]
