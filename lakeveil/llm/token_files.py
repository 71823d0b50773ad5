"""Store a tokenized corpus in compressed binary files that support random access.

Each file holds whole documents sorted by document id. All numbers are little-endian:

    data:           patched frame-of-reference (PFOR) blocks of 128 token ids (see ``frames``)
    block index:    byte offset i64 of each block, plus the end offset of the last block
    document index: per document, id i64, null id flag u8, token count i64
    footer:         data size in bytes i64, block count i64, document count i64, "LVPFOR01"

Tasks write uniquely named files through Arrow file systems (local, HDFS, S3 and others). The
``manifest`` table in the same folder lists only files from tasks that Spark committed, so a failed
or retried task can't duplicate or drop a document.
"""

import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeveil.errors import LayoutError
from lakeveil.llm.documents import freeing_shuffles, select_keyed_texts
from lakeveil.llm.frames import BLOCK_SIZE, pack_blocks, unpack_blocks
from lakeveil.llm.words import (
    Words,
    as_lists,
    as_packed,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    hash_texts,
)
from lakeveil.operators.sizing import get_shuffle_partitions
from lakeveil.storage import Storage

Encoder = Callable[[pa.Array], pa.ListArray]

_MAGIC = b"LVPFOR01"
_FOOTER_FORMAT = "<qqq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems Arrow supports.
_ARROW_SCHEMES = {
    name: name for name in ("file", "hdfs", "viewfs", "gs", "abfs", "abfss", "s3")
}
_ARROW_SCHEMES |= {"s3a": "s3", "s3n": "s3"}
_MANIFEST_SCHEMA = "task int, number int, file string, n_docs long, n_tokens long"
_TOKENS_PER_READ = 1 << 20
_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256


def split_folded_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing plain words and splitting off a trailing period or comma.

    Use with tokenizers that drop whitespace, lowercase and split letters from punctuation.
    """
    words = split_words(texts)
    is_plain = pc.match_substring_regex(words.vocabulary, r"^\pL*[a-z][.,]?$")
    normalized = pc.ascii_lower(words.vocabulary)
    for punctuation in ".,":
        normalized = pc.replace_substring(normalized, punctuation, f" {punctuation}")
    return words.respelt(pc.if_else(is_plain, normalized, words.vocabulary))


def load_hf_encoder(
    spark: SparkSession,
    path: str,
    pre_tokenize: Callable[[pa.Array], Words] | None = None,
) -> Encoder:
    """Load an encoder from a Hugging Face ``tokenizers`` file. It adds no special tokens.

    Pass ``pre_tokenize`` if encoding its words one by one gives the same ids as encoding the whole
    text, as ``split_words`` does for a tokenizer that drops whitespace. Each distinct word is then
    encoded once per worker and cached, which is several times faster.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        cache = broadcast.value
        if "tokenizer" not in cache:
            cache["tokenizer"] = Tokenizer.from_str(cache["definition"])
            cache["tokenizer"].no_truncation()
            cache["tokenizer"].no_padding()
            cache["by_words"] = _CachingWordEncoder(cache["tokenizer"])
        if pre_tokenize:
            return cache["by_words"].encode(pre_tokenize(texts))
        encoded = cache["tokenizer"].encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encoded], pa.list_(pa.int32()))

    return encode


def write_token_files(
    docs_df: DataFrame,
    path: str,
    encode: Encoder,
    end_id: int,
    tokens_per_file: int = 1 << 27,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a folder with no manifest yet.

    Null document ids sort first. Rows with duplicate ids are all written, ordered by text checksum.
    A null or empty text produces only ``end_id``. An empty input produces no token files.
    """
    spark = docs_df.sparkSession
    folder = _resolve_arrow_path(spark, path)
    # Include the source partition id in the range key so identical rows can be split across tasks.
    texts = select_keyed_texts(docs_df).withColumn("origin", F.spark_partition_id())
    sorted_df = texts.repartitionByRange(
        "doc_id", "checksum", "origin"
    ).sortWithinPartitions("doc_id", "checksum")
    write_partition = partial(_write_files, folder, encode, end_id, tokens_per_file)
    manifest_df = sorted_df.select("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    with freeing_shuffles(spark):
        manifest_df.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the token stream and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a binary value of little-endian uint32 ids.
    """
    folder = _resolve_arrow_path(spark, path)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # An unpartitioned window is safe here because the manifest has only one small row per file.
    preceding = Window.orderBy("task", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.coalesce(F.sum("n_tokens").over(preceding), F.lit(0)).alias("start")
    files_df = manifest_df.select("file", start).repartition(
        get_shuffle_partitions(spark)
    )
    shape, data_type = (as_packed, "binary") if packed else (as_lists, "array<int>")
    return files_df.mapInArrow(
        partial(_read_files, folder, shape),
        f"doc_id long, start long, token_ids {data_type}",
    )


class TokenFile:
    """Random-access reader for one token file, usable from Spark tasks or a training data loader."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        size = source.size()
        footer = source.read_at(_FOOTER_BYTES, max(size - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise LayoutError("This is not a complete token file.")
        block_bytes, n_blocks, n_docs, _ = struct.unpack(_FOOTER_FORMAT, footer)
        indexes = source.read_at(size - _FOOTER_BYTES - block_bytes, block_bytes)
        self._block_starts = np.frombuffer(indexes, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(
            indexes, _DOCUMENT_DTYPE, n_docs, self._block_starts.nbytes
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding only the blocks that contain them."""
        first_block = start // BLOCK_SIZE
        bounds = self._block_starts[first_block : -(-end // BLOCK_SIZE) + 1]
        content = np.frombuffer(
            self._source.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        tokens = unpack_blocks(content, bounds[:-1] - bounds[0])
        return tokens[start - first_block * BLOCK_SIZE : end - first_block * BLOCK_SIZE]


class _FileWriter:
    """Token file writer that flushes blocks as they fill and writes indexes and footer on close."""

    def __init__(self, folder: str, name: str):
        file_system, fs_path = _resolve_file_system(folder)
        file_system.create_dir(fs_path)
        self._sink = file_system.open_output_stream(f"{fs_path}/{name}")
        self._waiting = np.empty(0, np.uint32)
        self._sizes = []
        self._documents = []
        self.name, self.n_docs, self.n_tokens = name, 0, 0

    def append(
        self, doc_ids: pa.Array, tokens: np.ndarray, lengths: np.ndarray
    ) -> None:
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["n_tokens"] = (
            doc_ids.fill_null(0).to_numpy(),
            lengths,
        )
        documents["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self._documents.append(documents)
        self.n_docs, self.n_tokens = self.n_docs + len(doc_ids), self.n_tokens + len(
            tokens
        )
        tokens = np.concatenate([self._waiting, tokens.astype(np.uint32)])
        aligned_length = len(tokens) - len(tokens) % BLOCK_SIZE
        self._write_blocks(tokens[:aligned_length])
        self._waiting = tokens[aligned_length:]

    def close(self) -> None:
        self._write_blocks(self._waiting)
        starts = lengths_to_offsets(np.concatenate(self._sizes)).astype("<i8")
        self._sink.write(starts.tobytes() + np.concatenate(self._documents).tobytes())
        self._sink.write(
            struct.pack(
                _FOOTER_FORMAT, starts[-1], len(starts) - 1, self.n_docs, _MAGIC
            )
        )
        self._sink.close()

    def _write_blocks(self, tokens: np.ndarray) -> None:
        content, sizes = pack_blocks(tokens)
        self._sink.write(content)
        self._sizes.append(sizes)


def _resolve_arrow_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its Arrow scheme, failing fast on file systems that tasks can't open."""
    qualified_path = path if "://" in path else Storage(spark, path).qualified(path)
    scheme, _, location = qualified_path.partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"Token files need one of the file systems {', '.join(_ARROW_SCHEMES)}."
        )
    return f"{_ARROW_SCHEMES[scheme]}:{location}"


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path. Strips ``file:``, as Hadoop doesn't URI-escape paths."""
    return fs.FileSystem.from_uri(folder.removeprefix("file:"))


def _write_files(
    folder: str,
    encode: Encoder,
    end_id: int,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for file_index, first_batch in enumerate(batches):
        writer = _FileWriter(
            folder,
            f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.pfor",
        )
        for batch in chain([first_batch], batches):
            token_lists = encode(batch["text"])
            offsets = list_offsets(token_lists)
            tokens = np.insert(token_lists.flatten().to_numpy(), offsets[1:], end_id)
            writer.append(batch["doc_id"], tokens, np.diff(offsets) + 1)
            if writer.n_tokens >= tokens_per_file:
                break
        writer.close()
        entry = {
            "task": np.int32([partition_id]),
            "number": np.int32([file_index]),
            "file": [writer.name],
        }
        yield pa.record_batch(
            entry | {"n_docs": [writer.n_docs], "n_tokens": [writer.n_tokens]}
        )


def _read_files(
    folder: str, shape: Callable[..., pa.Array], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, fs_path = _resolve_file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{fs_path}/{entry['file']}") as source:
            file = TokenFile(source)
            offsets = lengths_to_offsets(file.documents["n_tokens"])
            _, chunk_starts = np.unique(
                offsets[:-1] // _TOKENS_PER_READ, return_index=True
            )
            for start, end in zip(
                chunk_starts, [*chunk_starts[1:], len(file.documents)]
            ):
                documents, bounds = file.documents[start:end], offsets[start : end + 1]
                tokens = file.read(bounds[0], bounds[-1]).view(np.int32)
                doc_ids = pa.array(
                    documents["doc_id"].copy(), mask=documents["is_null"].copy()
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": entry["start"] + bounds[:-1],
                        "token_ids": shape(tokens, bounds - bounds[0]),
                    }
                )


class _CachingWordEncoder:
    """Encoder that concatenates per-word token ids, which it caches in flat arrays.

    Words are looked up by hash and then compared, so a hash collision only causes a cache miss.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def encode(self, words: Words) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        entries = self._entries_of(words.vocabulary)[words.codes]
        offsets = lengths_to_offsets(self._lengths)
        token_counts = self._lengths[entries]
        token_ids = self._ids[concat_ranges(offsets[entries], token_counts)]
        return as_lists(token_ids, lengths_to_offsets(token_counts)[words.offsets])

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        hashes = hash_texts(words)
        order = np.argsort(hashes)
        positions = self._hashes.searchsorted(hashes[order])
        entries = np.empty(len(words), np.int32)
        entries[order] = self._entries[positions]
        is_mismatch = pc.not_equal(self._words.take(entries), words)
        is_miss = is_mismatch.to_numpy(zero_copy_only=False)[order]
        miss_indices = order[is_miss]
        entries[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[miss_indices])
        self._entries = np.insert(
            self._entries, positions[is_miss], entries[miss_indices]
        )
        self._learn(words.take(miss_indices))
        return entries

    def _learn(self, words: pa.Array) -> None:
        token_ids, lengths = [self._ids], [self._lengths]
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            chunk = word_list[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int32), minlength=len(chunk))
            )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._lengths = np.concatenate(token_ids), np.concatenate(
            lengths, dtype=np.int32
        )

    def _forget(self) -> None:
        """Reset the cache to an empty-word sentinel whose maximum hash keeps lookups in bounds."""
        self._hashes, self._entries = np.uint64([np.iinfo(np.uint64).max]), np.int32(
            [0]
        )
        self._words, self._lengths, self._ids = (
            pa.array([""]),
            np.int32([0]),
            np.int32([]),
        )
