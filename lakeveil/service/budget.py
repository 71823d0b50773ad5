"""Job-wide rate limiting to stay within the shared service's requests-per-second quota.

A limit of N requests per second is modelled as N *permits*, divided among the tasks that can run
concurrently. Each permit has a one-second cooldown after every reply, so two requests using the
same permit never arrive within a second of each other, regardless of network latency. This needs
no coordination or clock synchronization between tasks.
"""

import queue
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import TaskContext
from pyspark.sql import DataFrame

from lakeveil.errors import SettingsError
from lakeveil.operators.sizing import estimate_size_bytes, task_slots

# One second plus a margin for clock drift.
_PERMIT_COOLDOWN_SECONDS = 1.002
# With this many bytes per sender, a table has enough input splits for all senders without a shuffle.
_BYTES_PER_SPLIT = 128 << 20


@dataclass(frozen=True)
class Shares:
    """A rate limit divided among ``senders`` concurrent tasks."""

    per_second: int
    senders: int

    @classmethod
    def divide(cls, rows: DataFrame, per_second: int) -> tuple[DataFrame, "Shares"]:
        """Return the rows, partitioned to cap concurrency at the permit count, and the task shares.

        A large table keeps its partitioning if the cluster is bounded so that every task slot gets
        a permit; losing an executor then costs only the in-flight splits. Otherwise the rows are
        coalesced or repartitioned to the number of permits or cores, whichever is smaller.
        """
        sc = rows.sparkSession.sparkContext
        conf = dict(sc.getConf().getAll())
        if conf.get("spark.speculation", "false").lower() == "true":
            raise SettingsError(
                "Turn spark.speculation off: a second attempt would share permits."
            )
        senders = min(per_second, sc.defaultParallelism)
        is_large = (
            not rows.isStreaming
            and estimate_size_bytes(rows) >= senders * _BYTES_PER_SPLIT
        )
        if is_large and (slots := task_slots(conf)) and slots <= per_second:
            # Any combination of tasks may run concurrently, so all must get an equal share.
            return rows, cls(per_second - per_second % slots, slots)
        partitioned_df = (
            rows.coalesce(senders) if is_large else rows.repartition(senders)
        )
        return partitioned_df, cls(per_second, senders)

    def own_permits(self) -> int:
        """Return the number of permits allocated to the current task."""
        base_permits, remainder = divmod(self.per_second, self.senders)
        return base_permits + (
            TaskContext.get().partitionId() % self.senders < remainder
        )


class Throttle:
    """A rate-limited transport in which every request uses a permit, even if it fails.

    Permits start in cooldown because a previous task, attempt or job may have just used them.
    """

    def __init__(self, transport: Callable[[str], str], permits: int):
        self._transport = transport
        self._free_at = queue.SimpleQueue()
        for _ in range(permits):
            self._free_at.put(time.monotonic() + _PERMIT_COOLDOWN_SECONDS)

    def __call__(self, body: str) -> str:
        time.sleep(max(self._free_at.get() - time.monotonic(), 0))
        try:
            return self._transport(body)
        finally:
            self._free_at.put(time.monotonic() + _PERMIT_COOLDOWN_SECONDS)
