"""A cuckoo filter of 64-bit hashes (Fan et al., 2014). Unlike a Bloom filter, it supports deletion.

Each hash is stored as a 16-bit fingerprint in one of two candidate buckets of four slots each.
There are no false negatives, and the false positive rate is about 1 in 10,000.
"""

from collections.abc import Iterable

import numpy as np

from lakeveil.llm.words import mix

_SLOTS_PER_BUCKET = 4
_MAX_LOAD_FACTOR = 0.9
_MAX_KICKS = 500
# Indexed by fingerprint; XOR with a bucket index to get the fingerprint's alternate bucket.
_ALT_BUCKET_OFFSETS = (mix(np.arange(1 << 16)) >> np.uint64(32)).astype(np.uint32)


class CuckooFilter:
    """A cuckoo filter deserialized from ``content``. Defaults to a single empty bucket."""

    def __init__(self, content: bytes = bytes(2 * _SLOTS_PER_BUCKET)):
        self._buckets = (
            np.frombuffer(content, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )
        self._mask = len(self._buckets) - 1

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build the smallest filter that holds the given hashes."""
        num_buckets = (
            1 << int(len(hashes) / _SLOTS_PER_BUCKET / _MAX_LOAD_FACTOR).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
        ).add(hashes):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to bytes."""
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        fingerprints, buckets, alt_buckets = self._places(hashes)
        slots = np.hstack([self._buckets[buckets], self._buckets[alt_buckets]])
        return (slots == fingerprints[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False if the filter is too full, in which case it must be rebuilt."""
        return all(self._add_one(*entry) for entry in self._each_place(hashes))

    def remove(self, hashes: np.ndarray) -> None:
        """Remove hashes, each of which must have been added."""
        for fingerprint, bucket, alt_bucket in self._each_place(hashes):
            if not (
                self._swap(bucket, fingerprint, 0)
                or self._swap(alt_bucket, fingerprint, 0)
            ):
                raise KeyError("The filter doesn't hold this hash.")

    def _add_one(self, fingerprint: int, bucket: int, alt_bucket: int) -> bool:
        if self._swap(alt_bucket, 0, fingerprint):
            return True
        for kick in range(_MAX_KICKS):
            if self._swap(bucket, 0, fingerprint):
                return True
            slot = (
                int(_ALT_BUCKET_OFFSETS[(fingerprint + kick) & 0xFFFF])
                % _SLOTS_PER_BUCKET
            )
            evicted = int(self._buckets[bucket, slot])
            self._buckets[bucket, slot] = fingerprint
            fingerprint = evicted
            bucket = (bucket ^ int(_ALT_BUCKET_OFFSETS[evicted])) & self._mask
        return False

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old in slots:
            self._buckets[bucket, slots.index(old)] = new
        return old in slots

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each hash's fingerprint and two candidate buckets.

        Fingerprints are never zero, because zero marks an empty slot.
        """
        mixed = mix(hashes)
        fingerprints = (mixed >> np.uint64(32)).view(np.int64) % 0xFFFF + 1
        buckets = mixed.view(np.int64) & self._mask
        return (
            fingerprints,
            buckets,
            (buckets ^ _ALT_BUCKET_OFFSETS[fingerprints]) & self._mask,
        )

    def _each_place(self, hashes: np.ndarray) -> Iterable[tuple[int, int, int]]:
        return zip(*(values.tolist() for values in self._places(hashes)))
