"""Ranked lexical search: an inverted index of integer BM25 impacts, and exact top-k retrieval.

The index is partitioned by document into *segments* of bounded size, so very common terms cause no
skew and building it shuffles no postings. A search shuffles only the posting lists of its query
terms, grouped by segment, and merges the top-k results from each task.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeveil.llm.documents import store, whole_text
from lakeveil.llm.maxscore import Intersection, Postings, Segment, find_top_k_documents
from lakeveil.llm.words import (
    Words,
    as_lists,
    lengths_to_offsets,
    list_parent_indices,
    split_words,
)
from lakeveil.storage import Storage

# Each row holds a segment's ``doc_ids``, the posting list of one ``term``, or the intersection of
# the posting lists of ``term`` and ``partner``.
_POSTINGS_SCHEMA = """
    segment long, term string, partner string, df int, docs binary, impacts binary,
    peaks array<int>, doc_ids binary"""
_POSTINGS_ARROW_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "partner": pa.string(),
        "df": pa.int32(),
        "docs": pa.binary(),
        "impacts": pa.binary(),
        "peaks": pa.list_(pa.int32()),
        "doc_ids": pa.binary(),
    }
)
_HITS_SCHEMA = "item_id long, doc_id long, score long"
_READ_STATS_SCHEMA = "item_id long, postings long, read_plain long, read_paired long"

# Segment-local document ids are 16-bit.
_MAX_SEGMENT_DOCS = 1 << 16
_MERGE_GROUPS = 64
# Byte normalisation table: lower-cases A-Z and maps non-alphanumeric ASCII to a space.
_TERM_BYTES = np.frombuffer(
    bytes(
        (
            byte
            if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
            else ord(" ")
        )
        for byte in range(256)
    ).lower(),
    np.uint8,
)

# Maps each query's ``item_id`` to its term weights.
Queries = dict[int, dict[str, int]]


@dataclass(frozen=True)
class Bm25:
    """Integer-arithmetic BM25, so scores don't depend on summation order or platform."""

    k1_tenths: int = 12
    b_percent: int = 25

    def norms(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalisation term for the BM25 denominator."""
        relative_lengths = [
            self.b_percent * length * n_docs // n_terms
            for length in doc_lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )

    @staticmethod
    def impacts(term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies, scaled to integers below one million."""
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + norms)


class SearchIndex:
    """An inverted index stored in the directory ``path``.

    Terms are runs of ASCII alphanumeric and non-ASCII characters in the full text, with A-Z
    lower-cased. Null text has no terms, and a document without terms never matches. Rows are not
    deduplicated, so a duplicate document can be returned twice; rows with a null id are dropped.
    Other columns are ignored. ``block_terms`` limits the number of query terms searched per block
    and doesn't affect the result.
    """

    def __init__(self, spark: SparkSession, path: str, block_terms: int = 200_000):
        self.spark = spark
        self.path = path
        self.block_terms = block_terms

    def build(
        self, docs: DataFrame, bm25: Bm25 = Bm25(), segment_bytes: int = 8 << 20
    ) -> None:
        """Index a stored table in two scans: one for mean document length, one for the postings."""
        texts = docs.select(
            F.col("doc_id").cast("long"), whole_text().alias("text")
        ).dropna()
        doc_length = F.arrow_udf(_count_terms, "long")("text").alias("length")
        totals = (
            texts.select(doc_length)
            .agg(F.count_if(F.col("length") > 0), F.sum("length"))
            .first()
        )
        index_partition = partial(
            _build_inverted_index, bm25, tuple(totals), segment_bytes
        )
        texts.mapInArrow(index_partition, _POSTINGS_SCHEMA).write.parquet(
            f"{self.path}/terms"
        )

    def add_pairs(self, query_log: DataFrame, max_rank_gap: int = 2) -> None:
        """Precompute posting list intersections for term pairs taken from a query log.

        Each query term is paired with the next ``max_rank_gap`` terms in descending weight order,
        since a pair can tighten the score bound by at most its weaker term's upper bound. Pairs
        never affect search results.
        """
        for block in self._blocks(query_log):
            pairs = set()
            for weights in block.values():
                ranked_terms = sorted(weights, key=lambda term: (-weights[term], term))
                for gap in range(1, max_rank_gap + 1):
                    pairs.update(
                        tuple(sorted(pair))
                        for pair in zip(ranked_terms, ranked_terms[gap:])
                    )
            broadcast_pairs = self.spark.sparkContext.broadcast(sorted(pairs))
            new_pairs = self._segments(block).mapInArrow(
                partial(_intersect_postings, broadcast_pairs), _POSTINGS_SCHEMA
            )
            new_pairs.write.mode("append").parquet(f"{self.path}/pairs")
            broadcast_pairs.destroy()

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` hits per query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

        ``queries`` must have ``item_id`` and ``text``. Terms are weighted by their frequency in the
        query. Ties are broken by ascending id, and zero scores are omitted, so a query may return
        fewer than ``k`` rows or none. Duplicate queries are deduplicated, texts with the same id
        are combined into one query, and rows with a null id are dropped.
        """

        def search_block(segments: DataFrame, block: Broadcast) -> DataFrame:
            hits = segments.mapInArrow(partial(_retrieve_top_k, block, k), _HITS_SCHEMA)
            # Merge in two stages so that no single task receives all of a query's hits.
            salted_hits = hits.withColumn(
                "group", F.pmod(F.xxhash64("doc_id"), F.lit(_MERGE_GROUPS))
            )
            ranked_hits = _top_k_per_group(
                _top_k_per_group(salted_hits, k, "item_id", "group"), k, "item_id"
            )
            return ranked_hits.select("item_id", "rank", "doc_id", "score")

        _validate_k(k)
        return self._per_block(
            queries, search_block, "item_id long, rank int, doc_id long, score long"
        )

    def skipping(self, queries: DataFrame, k: int) -> DataFrame:
        """Report pruning statistics for :meth:`search`, to assess whether stored pairs pay off.

        For each query with hits, ``postings`` is the total length of its posting lists,
        ``read_plain`` is the number read using only per-term upper bounds, and ``read_paired`` is
        the number read using pair bounds too. The last two vary slightly with how segments are
        partitioned across tasks.
        """

        def aggregate_read_stats(segments: DataFrame, block: Broadcast) -> DataFrame:
            stats = segments.mapInArrow(
                partial(_count_postings_read, block, k), _READ_STATS_SCHEMA
            )
            return stats.groupBy("item_id").sum(*stats.columns[1:]).toDF(*stats.columns)

        _validate_k(k)
        return self._per_block(queries, aggregate_read_stats, _READ_STATS_SCHEMA)

    def _per_block(
        self,
        queries: DataFrame,
        process_block: Callable[[DataFrame, Broadcast], DataFrame],
        schema: str,
    ) -> DataFrame:
        results = []
        for block in self._blocks(queries):
            broadcast_block = self.spark.sparkContext.broadcast(block)
            results.append(
                store(process_block(self._segments(block), broadcast_block)).rows
            )
            broadcast_block.destroy()
        return reduce(
            DataFrame.unionByName, results or [self.spark.createDataFrame([], schema)]
        )

    def _lists(self, subdir: str) -> DataFrame:
        return self.spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{self.path}/{subdir}")

    def _blocks(self, queries: DataFrame) -> Iterator[Queries]:
        """Yield blocks of queries as term weights, omitting terms that can't affect a score."""
        texts = queries.select(
            F.col("item_id").cast("long"), whole_text().alias("text")
        ).dropna()
        terms = F.explode(F.arrow_udf(_extract_terms, "array<string>")("text")).alias(
            "term"
        )
        query_terms = store(
            texts.distinct().select("item_id", terms).groupBy("item_id", "term").count()
        )
        postings = self._lists("terms")
        n_docs = postings.filter("term IS NULL").agg(F.sum("df")).scalar()
        doc_freqs = (
            postings.join(query_terms.rows, "term", "left_semi")
            .groupBy("term")
            .agg(F.sum("df").alias("df"))
        )
        idf = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
        term_weights = query_terms.rows.join(doc_freqs, "term").select(
            "item_id", "term", (idf * F.col("count")).alias("weight")
        )
        block, block_size = {}, 0
        for item_id, term, weight in term_weights.orderBy("item_id").toLocalIterator():
            if block_size >= self.block_terms and item_id not in block:
                yield block
                block, block_size = {}, 0
            if weight:
                block.setdefault(item_id, {})[term] = weight
                block_size += 1
        query_terms.discard()
        if block:
            yield block

    def _segments(self, block: Queries) -> DataFrame:
        """Load the posting lists for a block of queries, partitioned and sorted by segment."""
        terms = sorted({term for weights in block.values() for term in weights})
        # The empty string is the join key for rows with a null term or partner.
        query_terms = F.broadcast(
            self.spark.createDataFrame(pa.table({"wanted": ["", *terms]}))
        )

        def filter_by_terms(postings: DataFrame, col_name: str) -> DataFrame:
            return postings.join(
                query_terms,
                F.coalesce(col_name, F.lit("")) == F.col("wanted"),
                "left_semi",
            )

        postings = filter_by_terms(self._lists("terms"), "term")
        if Storage(self.spark, self.path).exists(f"{self.path}/pairs"):
            postings = postings.union(
                filter_by_terms(
                    filter_by_terms(self._lists("pairs"), "term"), "partner"
                )
            )
        return postings.repartition("segment").sortWithinPartitions("segment")


def split_terms(texts: pa.Array) -> Words:
    """Tokenise texts into normalised terms. The input must not contain nulls."""
    validity, offsets, data = texts.buffers()
    normalised = pa.py_buffer(_TERM_BYTES[np.frombuffer(data or b"", np.uint8)])
    buffers = [validity, offsets, normalised]
    return split_words(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError("Ask for at least one document.")


def _count_terms(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(split_terms(texts).offsets))


def _extract_terms(texts: pa.Array) -> pa.Array:
    terms = split_terms(texts)
    return as_lists(terms.vocabulary.take(terms.codes), terms.offsets)


def _top_k_per_group(hits: DataFrame, k: int, *group_cols: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("score"), "doc_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _build_inverted_index(
    bm25: Bm25,
    totals: tuple[int, int],
    segment_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, docs in enumerate(
        _split_into_segments(batches, segment_bytes), first_segment_id
    ):
        terms = split_terms(docs["text"].combine_chunks())
        if not len(terms.codes):
            continue
        doc_lengths = np.diff(terms.offsets)
        doc_ids = [docs["doc_id"].to_numpy().tobytes()]
        yield _build_postings_batch(
            segment_id, df=[np.count_nonzero(doc_lengths)], doc_ids=doc_ids
        )

        term_doc_keys = terms.codes.astype(np.int64) << 16 | list_parent_indices(
            terms.offsets
        )
        postings, term_freqs = np.unique(term_doc_keys, return_counts=True)
        local_doc_ids = postings.astype(np.uint16)
        impacts = bm25.impacts(
            term_freqs, bm25.norms(doc_lengths, *totals)[local_doc_ids]
        )
        doc_freqs = np.bincount(postings >> 16)
        term_codes = np.flatnonzero(doc_freqs)
        offsets = lengths_to_offsets(doc_freqs[term_codes])
        yield _build_postings_batch(
            segment_id,
            term=terms.vocabulary.take(term_codes),
            df=doc_freqs[term_codes],
            docs=_to_binary_array(local_doc_ids, offsets),
            impacts=_to_binary_array(impacts.astype(np.int32), offsets),
        )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.Table]:
    """Yield segments, closing each once it reaches ``segment_bytes`` or the document limit."""
    buffered = None
    for batch in batches:
        buffered = pa.Table.from_batches(
            [*(buffered.to_batches() if buffered else []), batch]
        )
        while True:
            cumulative_bytes = np.cumsum(pc.binary_length(buffered["text"]).to_numpy())
            split_index = min(
                int(np.searchsorted(cumulative_bytes, segment_bytes)) + 1,
                _MAX_SEGMENT_DOCS,
            )
            if split_index > len(buffered):
                break
            yield buffered[:split_index]
            buffered = buffered[split_index:]
    if buffered:
        yield buffered


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (values.itemsize * offsets).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_postings_batch(
    segment_id: int, **column_data: list | np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch for one segment, filling omitted columns with nulls."""
    n_rows = len(column_data["df"])
    column_data["segment"] = np.full(n_rows, segment_id)
    columns = [
        column_data.get(field.name, pa.nulls(n_rows, field.type))
        for field in _POSTINGS_ARROW_SCHEMA
    ]
    return pa.record_batch(columns, _POSTINGS_ARROW_SCHEMA)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Segment]]:
    rows = (
        row
        for batch in batches
        for row in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )
    )
    for segment_id, segment_rows in groupby(rows, lambda row: row[0]):
        doc_ids, postings, pairs = None, {}, {}
        for _, term, partner, _, docs, impacts, peaks, doc_id_bytes in segment_rows:
            local_doc_ids = None if docs is None else np.frombuffer(docs, np.uint16)
            if term is None:
                doc_ids = np.frombuffer(doc_id_bytes, np.int64)
            elif partner is None:
                impacts = np.frombuffer(impacts, np.int32)
                postings[term] = Postings(local_doc_ids, impacts, int(impacts.max()))
            else:
                pairs[term, partner] = Intersection(local_doc_ids, peaks.tolist())
        yield segment_id, Segment(doc_ids, postings, pairs)


def _intersect_postings(
    pairs: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment_id, (doc_ids, postings, existing_pairs) in _read_segments(batches):
        new_pairs = {
            (first, second): Intersection.of(
                postings[first], postings[second], len(doc_ids)
            )
            for first, second in pairs.value
            if first in postings
            and second in postings
            and (first, second) not in existing_pairs
        }
        yield _build_postings_batch(
            segment_id,
            term=[first for first, _ in new_pairs],
            partner=[second for _, second in new_pairs],
            df=[
                None if pair.docs is None else len(pair.docs)
                for pair in new_pairs.values()
            ],
            docs=[
                None if pair.docs is None else pair.docs.tobytes()
                for pair in new_pairs.values()
            ],
            peaks=[pair.peaks for pair in new_pairs.values()],
        )


class _TopKAccumulator:
    """Tracks a query's running top-k document ids and scores in ``best``.

    The k-th score is the pruning threshold for the next segment.
    """

    def __init__(self, weights: dict[str, int], k: int):
        self._weights, self._k = weights, k
        self.best = np.empty((2, 0), np.int64)
        self.postings_read = 0

    def search(self, segment: Segment) -> None:
        min_score = int(self.best[1, -1]) if self.best.shape[1] == self._k else 1
        hits = find_top_k_documents(segment, self._weights, self._k, min_score)
        merged = np.hstack([self.best, [segment.doc_ids[hits.docs], hits.scores]])
        self.best = merged[:, np.lexsort([merged[0], -merged[1]])[: self._k]]
        self.postings_read += hits.postings_read


def _retrieve_top_k(
    queries: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    accumulators = [_TopKAccumulator(weights, k) for weights in queries.value.values()]
    for _, segment in _read_segments(batches):
        for acc in accumulators:
            acc.search(segment)
    item_ids = np.repeat(
        list(queries.value), [acc.best.shape[1] for acc in accumulators]
    )
    top_hits = np.hstack([acc.best for acc in accumulators])
    yield pa.record_batch([item_ids, *top_hits], ["item", "doc", "score"])


def _count_postings_read(
    queries: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_weights = list(queries.value.values())
    plain_accs, paired_accs = (
        [_TopKAccumulator(weights, k) for weights in query_weights] for _ in range(2)
    )
    total_postings = np.zeros(len(query_weights), np.int64)
    for _, segment in _read_segments(batches):
        postings, segment_without_pairs = segment.postings, segment._replace(pairs={})
        for i, weights in enumerate(query_weights):
            total_postings[i] += sum(
                len(postings[term].docs) for term in weights if term in postings
            )
            plain_accs[i].search(segment_without_pairs)
            paired_accs[i].search(segment)
    read_counts = (
        [acc.postings_read for acc in accs] for accs in (plain_accs, paired_accs)
    )
    yield pa.record_batch(
        [list(queries.value), total_postings, *read_counts],
        ["item", "held", "plain", "paired"],
    )
