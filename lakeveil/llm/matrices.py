"""Process vector tables as NumPy matrices within tasks, and sum small arrays across all rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of partial sums sent to any one task or to the driver.
_FAN_IN = 64


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length, null-free vectors to a matrix, one per row."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


class RowMatrix:
    """A matrix backed by a materialized table with one column of equal-length double vectors."""

    def __init__(self, vectors: DataFrame):
        self._vectors = vectors.toDF("vector")
        self._tasks = vectors.rdd.getNumPartitions()

    def sum(
        self, term: Callable[[np.ndarray, np.ndarray], np.ndarray], operand: np.ndarray
    ) -> np.ndarray | None:
        """Sum ``term(row_block, operand)`` over all rows, or return None if there are no rows.

        This takes a single scan. Partial sums are tree-aggregated in a fixed order, so the result
        is bit-identical even if a task is retried.
        """
        operand_bc = self._vectors.sparkSession.sparkContext.broadcast(operand)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in filter(len, batches):
                value = term(as_matrix(batch[0]), operand_bc.value)
                total = value if total is None else total + value
            if total is not None:
                yield pa.record_batch(
                    {"shape": [total.shape], "values": [total.tobytes()]}
                )

        sums = self._vectors.mapInArrow(
            sum_partition, "shape array<long>, values binary"
        )
        sums = sums.withColumn("part", F.spark_partition_id().cast("long"))
        num_partials = self._tasks
        while num_partials > _FAN_IN:
            groups = sums.groupBy(F.expr(f"part div {_FAN_IN}"))
            sums = groups.applyInArrow(_merge, sums.schema)
            num_partials = -(-num_partials // _FAN_IN)
        collected_sums = sums.toArrow()
        operand_bc.destroy()
        return _sum_partials(collected_sums) if collected_sums.num_rows else None


def _merge(key: tuple[pa.Scalar], sums: pa.Table) -> pa.Table:
    total = _sum_partials(sums)
    return pa.table(
        {"shape": [total.shape], "values": [total.tobytes()], "part": list(key)}
    )


def _sum_partials(sums: pa.Table) -> np.ndarray:
    sorted_partials = sums.sort_by("part")["values"]
    total = sum(np.frombuffer(values.as_buffer()) for values in sorted_partials)
    return total.reshape(sums["shape"][0].as_py())
