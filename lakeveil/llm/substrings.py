"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window's *minimiser* is the minimum hash of its word 3-grams, so identical windows share one.
Consecutive windows with the same minimiser are merged into one string, a super-k-mer, and shuffled
to that minimiser's bucket. This shuffles about 3x the text, versus 13x for separate 13-word
windows. Each bucket sorts its windows by their actual words, so hash collisions can't cause false
positives.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeveil.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    select_keyed_texts,
    store,
    whole_text,
)
from lakeveil.llm.words import (
    Words,
    as_lists,
    spans_to_mask,
    find_duplicate_windows,
    list_offsets,
    mix,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    split_words,
    segment_sums,
    rolling_hashes,
    window_starts,
)
from lakeveil.operators.sizing import get_shuffle_partitions

_MINIMISER_WORDS = 3
_SAMPLE_FRACTION = 0.02
_MIN_HOT_RUNS = 20
# A minimiser is a hot key if its load exceeds the average bucket load divided by this value.
_SHARES_PER_BUCKET = 4
# Size of the hot minimiser bitmap in 64-bit words, independent of corpus size.
_HOT_WORDS = 1 << 20
# Source location of a super-k-mer: its row key, and its word offset and length within that row.
_ORIGIN_DTYPES = {
    "doc_id": np.int64,
    "checksum": np.int32,
    "start": np.int32,
    "length": np.int32,
}


class _SuperKmers(NamedTuple):
    """The super-k-mers of a batch: row index, start offset, word count and partition key."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray


class _HotMinimiserBitmap(NamedTuple):
    """A sparse bitmap of hot minimisers that stores only its non-zero 64-bit words.

    A minimiser that collides with a hot one is also treated as hot, which increases shuffle size
    but doesn't affect correctness.
    """

    places: np.ndarray
    words: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key's bit is set."""
        bitmap = np.zeros(_HOT_WORDS, np.uint64)
        bitmap[self.places] = self.words.view(np.uint64)
        return (bitmap[(keys >> 6) % _HOT_WORDS] >> (keys & 63) & 1).astype(bool)


def find_repeated_spans(
    docs: DataFrame, window: int = 13, bucket_words: int = 2_000_000
) -> DataFrame:
    """Return each row's ``spans`` of windows that also occur in a document with a smaller id.

    Spans are zero-based, end-exclusive word ranges; they are sorted and may overlap. Rows without
    spans are omitted. ``bucket_words`` limits per-task memory and doesn't affect the result.
    """
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    buckets, hot = _plan_buckets(texts, window, bucket_words)
    # Broadcast a plain tuple: classes are pickled by name, and workers may not have this package.
    broadcast_hot = docs.sparkSession.sparkContext.broadcast(tuple(hot))
    # Payloads depend on which rows share a batch, so sort to keep task retries deterministic.
    payloads = texts.sortWithinPartitions(*ROW_KEY).mapInArrow(
        partial(_pack_super_kmers, window, buckets, broadcast_hot),
        "bucket int, size int, parcel binary",
    )
    spans = (
        payloads.repartitionById(
            min(buckets, get_shuffle_partitions(docs.sparkSession)), "bucket"
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_bucket_spans(bucket, window),
            "doc_id long, checksum int, start int, end int",
        )
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    return store(spans.groupBy(*ROW_KEY).agg(sorted_spans)).rows


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bucket_words: int = 2_000_000
) -> DataFrame:
    """Deduplicate passages, adding ``spans``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if it lies in a window that also occurs in the original text of a document
    with a smaller id. ``kept_text`` is the remaining words joined by single spaces. Repeats within
    a document are kept, as are texts shorter than a window. Rows with a null id are excluded from
    matching, so they neither lose words nor cause removals from other rows.
    """

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words = split_words(texts)
        row_offsets = words.offsets[list_parent_indices(list_offsets(spans))]
        starts, ends = (
            field.to_numpy() + row_offsets for field in spans.flatten().flatten()
        )
        is_removed = spans_to_mask(len(words.codes), starts, ends)
        n_words = np.diff(words.offsets)
        n_removed = segment_sums(is_removed, words.offsets)
        kept_text = words.joined(
            np.flatnonzero(~is_removed), lengths_to_offsets(n_words - n_removed)
        )
        field_names = ["n_words", "n_removed", "kept_text"]
        return pa.StructArray.from_arrays([n_words, n_removed, kept_text], field_names)

    docs_with_spans = join_on_row_key(
        docs, find_repeated_spans(docs, window, bucket_words)
    )
    result = remove_spans(whole_text(), "spans")
    return docs_with_spans.withColumns(
        {name: result[name] for name in remove_spans.returnType.names}
    )


def _plan_buckets(
    texts: DataFrame, window: int, bucket_words: int
) -> tuple[int, _HotMinimiserBitmap]:
    """Estimate the number of buckets and the hot minimisers from a sample.

    Sampling error affects only how evenly the buckets are balanced.
    """

    def extract_key_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            super_kmers = _build_super_kmers(split_words(batch["text"]), window)
            yield pa.record_batch(
                {"key": super_kmers.keys.view(np.int64), "length": super_kmers.lengths}
            )

    key_lengths = texts.sample(_SAMPLE_FRACTION, seed=1).mapInArrow(
        extract_key_lengths, "key long, length long"
    )
    aggregations = [F.sum("length").alias("load"), F.count("*").alias("runs")]
    key_loads = store(key_lengths.groupBy("key").agg(*aggregations))
    total_load = key_loads.rows.agg(F.sum("load")).first()[0] or 0
    min_buckets = math.ceil(total_load / _SAMPLE_FRACTION / bucket_words)
    buckets = max(min_buckets, get_shuffle_partitions(texts.sparkSession))
    hot_threshold = total_load / buckets / _SHARES_PER_BUCKET
    is_hot = (F.col("load") > hot_threshold) & (F.col("runs") >= _MIN_HOT_RUNS)
    by_bitmap_index = key_loads.rows.filter(is_hot).groupBy(
        F.shiftrightunsigned("key", 6) % _HOT_WORDS
    )
    sparse_bitmap = by_bitmap_index.agg(
        F.expr("bit_or(shiftleft(1L, int(key & 63)))")
    ).toArrow()
    key_loads.discard()
    return buckets, _HotMinimiserBitmap(
        *(column.to_numpy() for column in sparse_bitmap.columns)
    )


def _build_super_kmers(
    words: Words, window: int, hot: _HotMinimiserBitmap | None = None
) -> _SuperKmers:
    """Merge consecutive windows with the same partition key into super-k-mers.

    The key is the window's minimiser, or the hash of the whole window if the minimiser is hot.
    """
    starts, rows = window_starts(words.offsets, window)
    hashes = words.hashes()
    ngram_size = min(_MINIMISER_WORDS, window)
    minimisers = mix(rolling_hashes(hashes, ngram_size))
    for _ in range(window - ngram_size):
        minimisers = np.minimum(minimisers[:-1], minimisers[1:])
    keys = minimisers[starts]
    if hot and len(hot.places) and (is_hot := hot.holds(keys)).any():
        keys[is_hot] = rolling_hashes(hashes, window)[starts[is_hot]]
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    first_windows = np.flatnonzero(is_run_start)
    lengths = np.diff(first_windows, append=len(keys)) + window - 1
    return _SuperKmers(
        rows[first_windows], starts[first_windows], lengths, keys[first_windows]
    )


def _pack_super_kmers(
    window: int, buckets: int, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise each batch's super-k-mers into one compressed payload per bucket.

    A super-k-mer that also occurs under a smaller id in the same batch is a known duplicate. It is
    sent without its words and bucketed by document id, so common passages don't skew one bucket.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        words = split_words(batch["text"])
        super_kmers = _build_super_kmers(words, window, _HotMinimiserBitmap(*hot.value))
        if not len(super_kmers.keys):
            continue
        kmer_texts = words.joined(
            concat_ranges(super_kmers.starts, super_kmers.lengths),
            lengths_to_offsets(super_kmers.lengths),
        )
        doc_ids = batch["doc_id"].to_numpy()[super_kmers.rows]
        is_duplicate = _has_smaller_id(
            kmer_texts.dictionary_encode().indices.to_numpy(), doc_ids
        )
        bucket_ids = (
            mix(np.where(is_duplicate, doc_ids.view(np.uint64), super_kmers.keys))
            % buckets
        ).astype("i4")
        order = np.argsort(bucket_ids, kind="stable")
        unique_buckets, sizes = np.unique(bucket_ids, return_counts=True)
        offsets = lengths_to_offsets(sizes)
        bucket_texts = pc.binary_join(
            as_lists(pc.if_else(is_duplicate, "", kmer_texts).take(order), offsets),
            "\n",
        )
        checksums = batch["checksum"].to_numpy()[super_kmers.rows]
        origin = (
            doc_ids,
            checksums,
            super_kmers.starts - words.offsets[super_kmers.rows],
            super_kmers.lengths,
        )
        fields = [
            values[order].astype(dtype)
            for values, dtype in zip(origin, _ORIGIN_DTYPES.values())
        ]
        payloads = [
            compressor.compress(
                b"".join(field[start:end].tobytes() for field in fields) + text
            )
            for start, end, text in zip(
                offsets, offsets[1:], bucket_texts.cast(pa.binary()).to_pylist()
            )
        ]
        yield pa.record_batch(
            {"bucket": unique_buckets, "size": sizes.astype("i4"), "parcel": payloads}
        )


def _unpack_super_kmers(bucket: pa.Table) -> tuple[dict[str, np.ndarray], Words]:
    """Deserialise a bucket's payloads into the source locations and words of its super-k-mers."""
    decompressor = zstandard.ZstdDecompressor()
    origin = {name: [] for name in _ORIGIN_DTYPES}
    payload_texts = []
    for size, payload in zip(bucket["size"].to_pylist(), bucket["parcel"]):
        data = decompressor.decompress(payload.as_buffer())
        offset = 0
        for name, dtype in _ORIGIN_DTYPES.items():
            origin[name].append(np.frombuffer(data, dtype, size, offset).copy())
            offset += origin[name][-1].nbytes
        payload_texts.append(data[offset:])
    kmer_texts = pc.split_pattern(pa.array(payload_texts, pa.string()), "\n").flatten()
    return {
        name: np.concatenate(chunks) for name, chunks in origin.items()
    }, split_words(kmer_texts)


def _find_bucket_spans(bucket: pa.Table, window: int) -> pa.Table:
    """Return the spans in a bucket whose windows also occur in a document with a smaller id."""
    origin, words = _unpack_super_kmers(bucket)
    starts, kmer_indices = window_starts(words.offsets, window)
    duplicates, groups = find_duplicate_windows(words.codes, starts, window)
    to_remove = np.sort(
        duplicates[_has_smaller_id(groups, origin["doc_id"][kmer_indices[duplicates]])]
    )

    is_span_start = np.ones(len(to_remove), bool)
    is_span_start[1:] = (np.diff(to_remove) != 1) | (
        np.diff(kmer_indices[to_remove]) != 0
    )
    first_windows = to_remove[is_span_start]
    n_windows = np.diff(np.flatnonzero(is_span_start), append=len(to_remove))
    known_duplicates = np.flatnonzero(np.diff(words.offsets) == 0)
    span_kmers = np.concatenate([kmer_indices[first_windows], known_duplicates])
    relative_starts = np.concatenate(
        [
            starts[first_windows] - words.offsets[kmer_indices[first_windows]],
            np.zeros_like(known_duplicates),
        ]
    )
    span_lengths = np.concatenate(
        [n_windows + window - 1, origin["length"][known_duplicates]]
    )
    span_starts = origin["start"][span_kmers] + relative_starts
    spans = {
        "start": span_starts.astype("i4"),
        "end": (span_starts + span_lengths).astype("i4"),
    }
    return pa.table({name: origin[name][span_kmers] for name in ROW_KEY} | spans)


def _has_smaller_id(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return whether each id is greater than the minimum id in its group."""
    min_ids = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return ids > min_ids[groups]
