"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

A block stores 128 values as deltas from its minimum, bit-packed at a width that fits a given
fraction of them. The high bits of the rest go in an exception list. All numbers are little-endian:

    minimum u32, width u8, exception count u8, bytes per exception u8,
    128 * width bits, the position u8 of each exception, the high bits of each exception
"""

import math

import numpy as np

from lakeveil.llm.words import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("count", "u1"), ("bytes", "u1")]
)


def pack_blocks(
    values: np.ndarray, quantile: float = 0.9
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's size, padding the last block with its last value."""
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    header["minimum"] = blocks.min(axis=1)
    deltas = blocks - header["minimum"][:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    widths = _bit_lengths(
        sorted_deltas[:, max(math.ceil(quantile * BLOCK_SIZE), 1) - 1]
    )
    limits = ((1 << widths) - 1).astype(np.uint32)
    exception_blocks, positions = np.nonzero(deltas > limits[:, None])
    header["width"] = widths
    header["count"] = np.bincount(exception_blocks, minlength=len(blocks))
    header["bytes"] = (_bit_lengths(sorted_deltas[:, -1]) - widths + 7) // 8

    sizes = _sizes(header)
    starts = lengths_to_offsets(sizes)
    buffer = np.zeros(starts[-1], np.uint8)
    buffer[_range_indices(starts[:-1], _HEADER_DTYPE.itemsize)] = header.view(
        np.uint8
    ).reshape(len(blocks), -1)
    body_starts = starts[:-1] + _HEADER_DTYPE.itemsize
    for width in np.unique(widths[widths > 0]).tolist():
        block_indices = np.flatnonzero(widths == width)
        low_bits = deltas[block_indices] & np.uint32((1 << width) - 1)
        buffer[_range_indices(body_starts[block_indices], BLOCK_SIZE * width // 8)] = (
            _pack_bits(low_bits, width)
        )

    position_offsets, high_offsets, byte_mask = _locate_exceptions(header, body_starts)
    high_bits = deltas[exception_blocks, positions] >> widths[exception_blocks].astype(
        np.uint32
    )
    buffer[position_offsets] = positions
    buffer[high_offsets] = (
        high_bits.astype("<u4").view(np.uint8).reshape(-1, 4)[byte_mask]
    )
    return buffer, sizes


def unpack_blocks(buffer: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte offsets in ``buffer``."""
    header = (
        buffer[_range_indices(starts, _HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    widths = header["width"]
    body_starts = starts + _HEADER_DTYPE.itemsize
    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        block_indices = np.flatnonzero(widths == width)
        blocks[block_indices] = _unpack_bits(
            buffer[_range_indices(body_starts[block_indices], BLOCK_SIZE * width // 8)],
            width,
        )

    position_offsets, high_offsets, byte_mask = _locate_exceptions(header, body_starts)
    high_bits = np.zeros(byte_mask.shape, np.uint8)
    high_bits[byte_mask] = buffer[high_offsets]
    exception_blocks = np.repeat(np.arange(len(starts)), header["count"])
    blocks[exception_blocks, buffer[position_offsets]] |= (
        high_bits.view("<u4").ravel() << widths[exception_blocks]
    )
    return (blocks + header["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _range_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _sizes(header: np.ndarray) -> np.ndarray:
    width, count, exception_size = (
        header[name].astype(np.int64) for name in ("width", "count", "bytes")
    )
    return (
        _HEADER_DTYPE.itemsize + BLOCK_SIZE // 8 * width + count * (1 + exception_size)
    )


def _locate_exceptions(
    header: np.ndarray, body_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offsets of the exceptions' positions and high bits, and a byte mask.

    The mask marks which of each exception's four bytes are stored.
    """
    width, count, exception_size = (
        header[name].astype(np.int64) for name in ("width", "count", "bytes")
    )
    list_starts = body_starts + BLOCK_SIZE // 8 * width
    byte_mask = np.arange(4) < np.repeat(exception_size, count)[:, None]
    return (
        concat_ranges(list_starts, count),
        concat_ranges(list_starts + count, count * exception_size),
        byte_mask,
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack 32 values at a time into ``width`` 32-bit words."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 32)
        words[word] |= values << shift
        if shift + width > 32:
            words[word + 1] |= values >> (32 - shift)
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane in range(32):
        word, shift = divmod(lane * width, 32)
        lanes[lane] = words[word] >> shift
        if shift + width > 32:
            lanes[lane] |= words[word + 1] << (32 - shift)
    return (lanes & np.uint32((1 << width) - 1)).T.reshape(len(packed), BLOCK_SIZE)
