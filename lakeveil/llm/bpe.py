"""Byte-level BPE encoding and decoding using the merge ranks from a ``.tiktoken`` file.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of its own bytes. The encoder therefore never runs merges over the input: it greedily takes the
longest token at each position and backtracks to shorter ones when a pair is invalid. Failed
positions are never retried, so the running time is linear in the length of a piece.
"""

import base64
import math
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeveil.llm.documents import whole_text
from lakeveil.llm.words import as_lists, as_packed, list_offsets, lengths_to_offsets

# GPT-2 style pre-tokenization pattern. It splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0, the version that tiktoken uses to split text.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
# A code point that is unassigned in every Unicode version.
_UNASSIGNED_CODE_POINT = "\uffff"

_PIECE_CACHE_SIZE = 650_000
_PAIR_CACHE_SIZE = 300_000
_MAX_CACHED_PIECE_LENGTH = 64


def read_ranks(path: str) -> list[bytes]:
    """Read a ``.tiktoken`` file into a list of token bytes indexed by rank (the token ID)."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    by_rank = {
        int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
    }
    return [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)]


def encoder(
    spark: SparkSession, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes a batch of texts to token IDs on the executors.

    The IDs match tiktoken's output without special tokens.
    """
    if not {bytes([byte]) for byte in range(256)} <= set(tokens):
        raise ValueError("A byte-level vocabulary needs a token for every single byte.")
    # Workers retain broadcast values between tasks, so the encoder and its caches are reused.
    broadcast = spark.sparkContext.broadcast({"tokens": list(tokens)})

    def encode_batch(texts: pa.Array) -> pa.Array:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = BacktrackingEncoder(
                broadcast.value["tokens"], pattern
            )
        return broadcast.value["encoder"].encode_batch(texts)

    return encode_batch


def encode(
    docs: DataFrame, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each document and add a ``token_ids`` column.

    Each row is encoded in full and independently, with no shuffle, so document IDs may be null or
    duplicated. Null or empty text yields no tokens.
    """
    encode_udf = F.arrow_udf(encoder(docs.sparkSession, tokens, pattern), "array<int>")
    return docs.withColumn("token_ids", encode_udf(whole_text()))


def make_decoder(tokens: Sequence[bytes]) -> Callable[[Column], Column]:
    """Return a UDF that decodes an array of token IDs to bytes.

    A null array yields empty bytes and null IDs are skipped. Out-of-vocabulary IDs raise an error.
    """
    vocab = pa.array(tokens, pa.binary())

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode(vocab, ids)

    return decode_udf


def encode_and_decode(
    docs: DataFrame, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Like :func:`encode`, but also add ``packed_ids`` (little-endian bytes) and ``decoded``.

    A single UDF does both steps, because workers that alternated between encoding and decoding
    would lose the encoder's caches.
    """
    encode_batch = encoder(docs.sparkSession, tokens, pattern)
    vocab = pa.array(tokens, pa.binary())

    @F.arrow_udf("token_ids array<int>, packed_ids binary, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = encode_batch(texts)
        packed = as_packed(ids.flatten().to_numpy(), list_offsets(ids))
        names = ["token_ids", "packed_ids", "decoded"]
        return pa.StructArray.from_arrays([ids, packed, _decode(vocab, ids)], names)

    result = round_trip_udf(whole_text())
    return docs.withColumns(
        {name: result[name] for name in round_trip_udf.returnType.names}
    )


def _decode(vocab: pa.Array, ids: pa.ListArray) -> pa.Array:
    token_bytes = vocab.take(ids.flatten()).fill_null(b"")
    return pc.binary_join(as_lists(token_bytes, list_offsets(ids)), pa.scalar(b""))


class BacktrackingEncoder(dict):
    """Maps a piece of text to its token IDs as packed 32-bit integers, caching recent pieces.

    Bytes are represented as Latin-1 strings because the Aho-Corasick automaton only matches text.
    """

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self._pattern = regex.compile(pattern)
        char_ranges = regex.sub(
            r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
        )
        self._later = regex.compile(f"[{char_ranges}]")
        self._spellings = [token.decode("latin-1") for token in tokens]
        self._ranks = {
            token_str: rank
            for rank, token_str in enumerate(self._spellings)
            if token_str
        }
        self._fit = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._is_reachable = lru_cache(None)(self._merges_whole)
        self._automaton = ahocorasick.Automaton()
        for token_str, rank in self._ranks.items():
            self._automaton.add_word(token_str, (rank, len(token_str) - 1))
        self._automaton.make_automaton()
        self._shorter = [
            self._longest_prefix(token_str) for token_str in self._spellings
        ]

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        has_newer_unicode = pc.match_substring_regex(
            texts, self._later.pattern
        ).to_pylist()
        piece_lists = map(self._split, texts.to_pylist(), has_newer_unicode)
        packed = [b"".join(map(self.__getitem__, pieces)) for pieces in piece_lists]
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return as_lists(
            np.frombuffer(b"".join(packed), np.int32), lengths_to_offsets(lengths)
        )

    def _split(self, text: str, has_newer_unicode: bool) -> list[str]:
        """Split text into pieces, treating characters added after Unicode 16.0 as unassigned."""
        if not has_newer_unicode:
            return self._pattern.findall(text)
        matches = self._pattern.finditer(self._later.sub(_UNASSIGNED_CODE_POINT, text))
        return [text[match.start() : match.end()] for match in matches]

    def __missing__(self, piece: str) -> bytes:
        byte_str = piece.encode().decode("latin-1")
        token_id = self._ranks.get(byte_str)
        packed = array(
            "i", self._backtrack(byte_str) if token_id is None else [token_id]
        ).tobytes()
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed

    def _backtrack(self, byte_str: str) -> list[int]:
        length = len(byte_str)
        longest_match = [None] * (length + 1)
        for last_index, (rank, offset) in self._automaton.iter(byte_str):
            longest_match[last_index - offset] = rank
        is_dead_end = bytearray(length + 1)
        ids, position, token_id = [], 0, longest_match[0]
        while position < length:
            if token_id is None:
                is_dead_end[position] = True
                previous_id = ids.pop()
                position -= len(self._spellings[previous_id])
                token_id = self._shorter[previous_id]
                continue
            end = position + len(self._spellings[token_id])
            is_valid = not is_dead_end[end] and (
                self._fit(ids[-1], token_id) if ids else self._is_reachable(token_id)
            )
            if is_valid:
                ids.append(token_id)
                position, token_id = end, longest_match[end]
            else:
                token_id = self._shorter[token_id]
        return ids

    def _longest_prefix(self, token_str: str) -> int | None:
        prefix_ranks = (
            self._ranks.get(token_str[:end]) for end in range(len(token_str) - 1, 0, -1)
        )
        return next((rank for rank in prefix_ranks if rank is not None), None)

    def _merges_whole(self, token_id: int) -> bool:
        return len(self._merge(self._spellings[token_id])) == 1

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        pair = [self._spellings[left_id], self._spellings[right_id]]
        return self._merge("".join(pair)) == pair

    def _merge(self, byte_str: str) -> list[str]:
        """Run the naive BPE merge loop. Only ever called on the bytes of one or two tokens."""
        get_rank = self._ranks.get
        no_merge_rank = math.inf
        parts = list(byte_str)
        ranks = [
            get_rank(left + right, no_merge_rank)
            for left, right in zip(parts, parts[1:])
        ]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge_rank)
        return parts
