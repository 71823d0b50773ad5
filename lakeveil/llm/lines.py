"""Remove boilerplate lines using an index that supports document inserts and deletes.

A line's *key* is the line with surrounding whitespace trimmed and ASCII letters lowercased. The
index identifies keys only by 128 bits of their SHA-256 digest, and stores three tables:

- ``references``: which documents contain which keys.
- ``counts``: each key's exact document count and its *keeper*, the largest ``doc_id`` that has it.
- ``filters``: a cuckoo filter of the frequent keys in each shard.

Cleaning probes the filters map-side, so only the few lines that match are shuffled and joined to
the exact counts. The index never modifies the source text, so deleting documents from it restores
the affected lines in the remaining documents.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.errors import SettingsError
from lakeveil.llm.cuckoo import CuckooFilter
from lakeveil.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    freeing_shuffles,
    select_keyed_texts,
    store,
    whole_text,
)
from lakeveil.llm.words import list_offsets, list_parent_indices
from lakeveil.operators.sizing import get_shuffle_partitions
from lakeveil.operators.skew import skew_join
from lakeveil.storage import Storage

_KEY_FIELD = "key struct<high: long, low: long>"
_SCHEMAS = {
    "references": f"{_KEY_FIELD}, doc_id long",
    "counts": f"{_KEY_FIELD}, n_docs long, keeper long",
    "filters": "shard int, content binary",
}


class LineIndex:
    """A line frequency index stored in a directory, created by the first :meth:`insert`.

    A key is indexed if it has at least ``min_chars`` code points, and is frequent if it occurs in
    at least ``min_docs`` documents. The number of ``shards`` is fixed at creation; each task holds
    the frequent keys of one shard. Each commit writes new tables and then a small manifest that
    lists them, so an interrupted commit leaves the index unchanged. Only one writer at a time is
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_chars: int = 40,
        min_docs: int = 5,
        shards: int | None = None,
    ):
        self._spark = spark
        self._path = path
        self._storage = Storage(spark, path)
        self._min_chars = min_chars
        self._min_docs = min_docs
        self._state = {
            "version": 0,
            "limits": [min_chars, min_docs],
            "shards": shards or get_shuffle_partitions(spark),
            "tables": {name: [] for name in _SCHEMAS},
        }
        if versions := self._storage.names(f"{path}/versions"):
            self._state = self._storage.read_json(f"{path}/versions/{versions[-1]}")
        if self._state["limits"] != [min_chars, min_docs]:
            raise SettingsError(
                f"The index was made with the limits {self._state['limits']}."
            )

    def counts(self) -> DataFrame:
        """Return each ``key`` with its exact ``n_docs`` and its ``keeper``."""
        return self._table("counts")

    def insert(self, docs: DataFrame) -> None:
        """Add documents, ignoring rows with a null id and lines already indexed for the same id."""
        new_references = self._lines(docs).select("key", "doc_id").distinct()
        if self._state["tables"]["references"]:
            new_references = new_references.join(
                self._table("references"), ["key", "doc_id"], "left_anti"
            )
        folder = self._write("references", new_references)
        inserted = self._read("references", [folder])
        changes = inserted.select(
            "key", F.lit(1).alias("change"), F.col("doc_id").alias("keeper")
        )
        self._commit(
            [*self._state["tables"]["references"], folder], self.counts(), changes
        )

    def delete(self, ids: DataFrame) -> None:
        """Delete documents from the index by ``doc_id``, ignoring null and unknown ids."""
        deleted_ids = store(ids.select(F.col("doc_id").cast("long")).distinct())
        references = self._table("references")
        folder = self._write(
            "references", references.join(deleted_ids.rows, "doc_id", "left_anti")
        )
        deleted_references = references.join(deleted_ids.rows, "doc_id", "left_semi")
        # Recompute the keeper of each affected key from the remaining documents.
        affected_keys = store(deleted_references.select("key").distinct())
        keeper_candidates = skew_join(
            self._read("references", [folder]), affected_keys.rows, "key", "left_semi"
        )
        changes = deleted_references.select(
            "key", F.lit(-1).alias("change")
        ).unionByName(
            keeper_candidates.select(
                "key", F.lit(0).alias("change"), F.col("doc_id").alias("keeper")
            ),
            allowMissingColumns=True,
        )
        flagged_counts = self.counts().join(
            affected_keys.rows.withColumn("touched", F.lit(True)), "key", "left"
        )
        base_counts = flagged_counts.withColumn(
            "keeper", F.when(F.isnull("touched"), F.col("keeper"))
        )
        self._commit([folder], base_counts.drop("touched"), changes)
        deleted_ids.discard()
        affected_keys.discard()

    def clean(self, docs: DataFrame, max_filter_bytes: int = 64 << 20) -> DataFrame:
        """Add ``n_lines``, ``n_dropped`` and ``kept_text``, the text with frequent lines removed.

        A line is never removed from its key's keeper or from a row with a null id. Null or empty
        text counts as one empty line. Only the filters that fit in ``max_filter_bytes`` are
        broadcast; lines in other shards are joined directly to the exact counts, with the same
        result.
        """
        candidate_lines = store(
            self._lines(docs, self._broadcast_filters(max_filter_bytes))
        )
        frequent_keys = (
            self.counts().filter(F.col("n_docs") >= self._min_docs).drop("n_docs")
        )
        dropped_lines = skew_join(candidate_lines.rows, frequent_keys, "key").filter(
            "doc_id != keeper"
        )
        dropped_by_row = store(
            dropped_lines.groupBy(*ROW_KEY).agg(
                F.collect_set("line").alias("n_dropped")
            )
        )
        candidate_lines.discard()

        joined = join_on_row_key(docs, dropped_by_row.rows)
        lines = F.split(whole_text(), "\n")
        dropped_indices = F.col("n_dropped")
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size("kept_text") - 1), dropped_indices
        )
        cleaned_text = F.array_join(
            F.transform(kept_indices, lambda i: F.get("kept_text", i)), "\n"
        )
        return joined.withColumn("kept_text", lines).withColumns(
            {
                "n_lines": F.size("kept_text").cast("long"),
                "n_dropped": F.coalesce(F.array_size(dropped_indices), F.lit(0)).cast(
                    "long"
                ),
                "kept_text": F.when(dropped_indices.isNull(), whole_text()).otherwise(
                    cleaned_text
                ),
            }
        )

    def _lines(self, docs: DataFrame, filters: Broadcast | None = None) -> DataFrame:
        texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
        extract_keys = partial(
            _extract_line_keys, self._min_chars, self._state["shards"], filters
        )
        return texts.mapInArrow(
            extract_keys, f"doc_id long, checksum int, line int, {_KEY_FIELD}"
        )

    def _broadcast_filters(self, max_bytes: int) -> Broadcast:
        filters = self._table("filters")
        sizes = dict(filters.select("shard", F.length("content")).collect())
        cumulative_sizes = np.cumsum(
            [sizes.get(shard, 0) for shard in range(self._state["shards"])]
        )
        num_filters = int(np.searchsorted(cumulative_sizes, max_bytes, side="right"))
        filters_by_shard = dict(filters.filter(F.col("shard") < num_filters).collect())
        empty_filter = CuckooFilter().to_bytes()
        serialized_filters = [
            bytes(filters_by_shard.get(shard, empty_filter))
            for shard in range(num_filters)
        ]
        return self._spark.sparkContext.broadcast(serialized_filters)

    def _commit(
        self, reference_folders: list[str], counts: DataFrame, changes: DataFrame
    ) -> None:
        """Apply each key's ``change`` to its count, and to its filter if it crosses ``min_docs``."""
        previous_counts = counts.select(
            "key", F.col("n_docs").alias("before"), "keeper"
        )
        totals = (
            previous_counts.unionByName(changes, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                F.coalesce(F.sum("before"), F.lit(0)).alias("before"),
                F.coalesce(F.sum("change"), F.lit(0)).alias("change"),
                F.max("keeper").alias("keeper"),
            )
        )
        updated_counts = totals.withColumn(
            "n_docs", F.col("before") + F.col("change")
        ).drop("change")
        counts_folder = self._write("counts", updated_counts)

        stored_counts = self._spark.read.schema(updated_counts.schema).parquet(
            f"{self._path}/{counts_folder}"
        )
        members = stored_counts.select(
            F.pmod("key.high", F.lit(self._state["shards"])).cast("int").alias("shard"),
            F.col("key.low").alias("hash"),
            (F.col("before") >= self._min_docs).alias("was_frequent"),
            (F.col("n_docs") >= self._min_docs).alias("is_frequent"),
        ).filter("was_frequent OR is_frequent")
        cogrouped = members.groupBy("shard").cogroup(
            self._table("filters").groupBy("shard")
        )
        filters = cogrouped.applyInArrow(_update_filter, _SCHEMAS["filters"])
        tables = {
            "references": reference_folders,
            "counts": [counts_folder],
            "filters": [self._write("filters", filters)],
        }
        state = self._state | {"version": self._state["version"] + 1, "tables": tables}
        self._storage.write_json(
            f"{self._path}/versions/{state['version']:010d}.json", state
        )
        self._state = state

    def _table(self, name: str) -> DataFrame:
        df = self._read(name, self._state["tables"][name])
        return df.filter("n_docs > 0") if name == "counts" else df

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        paths = [f"{self._path}/{folder}" for folder in folders]
        return self._spark.read.schema(_SCHEMAS[name]).parquet(*paths)

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self._storage.new_folder(self._path, name)
        with freeing_shuffles(self._spark):
            df.write.parquet(folder)
        return folder.rpartition("/")[2]


def _extract_line_keys(
    min_chars: int,
    shards: int,
    filters: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the line number and key of each line that is long enough and not filtered out."""
    cuckoo_filters = (
        [CuckooFilter(content) for content in filters.value] if filters else []
    )
    for batch in batches:
        lines = pc.split_pattern(batch["text"], "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        encoded_keys = keys.take(line_indices).cast(pa.binary()).to_pylist()
        digests = b"".join([hashlib.sha256(key).digest()[:16] for key in encoded_keys])
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T

        is_candidate = np.ones(len(line_indices), bool)
        order = np.argsort(high % shards)
        shard_ids, group_starts = np.unique(high[order] % shards, return_index=True)
        for shard, indices in zip(
            shard_ids[shard_ids < len(cuckoo_filters)],
            np.split(order, group_starts[1:]),
        ):
            is_candidate[indices] = cuckoo_filters[shard].contains(low[indices])

        offsets = list_offsets(lines)
        row_indices = list_parent_indices(offsets)[line_indices[is_candidate]]
        row_keys = batch.select(ROW_KEY).take(row_indices)
        line_numbers = pa.array(
            line_indices[is_candidate] - offsets[row_indices], pa.int32()
        )
        key = pa.StructArray.from_arrays(
            [high[is_candidate], low[is_candidate]], ["high", "low"]
        )
        yield row_keys.append_column("line", line_numbers).append_column("key", key)


def _update_filter(shard: tuple, members: pa.Table, stored: pa.Table) -> pa.Table:
    """Remove keys that are no longer frequent and add new ones, rebuilding the filter if full."""
    hashes, was_frequent, is_frequent = (
        members[name].to_numpy() for name in ("hash", "was_frequent", "is_frequent")
    )
    cuckoo_filter = CuckooFilter(*stored["content"].to_pylist())
    cuckoo_filter.remove(hashes[was_frequent & ~is_frequent])
    if not cuckoo_filter.add(hashes[is_frequent & ~was_frequent]):
        cuckoo_filter = CuckooFilter.of(hashes[is_frequent])
    return pa.table(
        {"shard": pa.array(shard, pa.int32()), "content": [cuckoo_filter.to_bytes()]}
    )
