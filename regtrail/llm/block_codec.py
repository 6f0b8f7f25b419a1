"""Patched frame-of-reference codec (Zukowski, Héman, Nes and Boncz, 2006) for unsigned 32-bit ids.

Each block stores offsets from its minimum, bit-packed at a width that fits most of them. The high
bits of values that exceed that width go in an exception list. Block layout, little-endian:

    minimum (4 bytes), bit width, exception count, high bytes per exception (1 byte each)
    the low ``width`` bits of each of the IDS_PER_BLOCK values
    per exception: its index in the block (1 byte), then its high bits
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

IDS_PER_BLOCK = 256
# Fraction of a block's values that must fit the bit width. Wider values become exceptions.
PERCENTILE = 0.95

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(
    ids: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's size. The last block is padded with the last id."""
    if not 0 < percentile <= 1:
        raise ValueError("percentile must be above 0 and at most 1")
    padding = np.repeat(ids[-1:], -len(ids) % IDS_PER_BLOCK)
    values = np.concatenate([ids, padding]).astype("<u4").reshape(-1, IDS_PER_BLOCK)
    headers = np.empty(len(values), _HEADER_DTYPE)
    headers["minimum"] = values.min(axis=1)
    values -= headers["minimum"][:, None]
    percentile_idx = math.ceil(percentile * IDS_PER_BLOCK) - 1
    widths = _bit_length(
        np.partition(values, percentile_idx, axis=1)[:, percentile_idx]
    )
    high_bits = values >> widths.astype("<u4")[:, None]
    headers["width"] = widths
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    packed_sizes, exception_sizes = _part_sizes(headers)
    sizes = _HEADER_DTYPE.itemsize + packed_sizes + exception_sizes
    starts = sizes.cumsum() - sizes
    data = np.empty(sizes.sum(), np.uint8)
    if len(headers):
        _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts] = headers[:, None].view(
            np.uint8
        )
    for width in np.unique(widths[widths > 0]).tolist():
        packed = _pack_bits(values[widths == width], width)
        _sliding_windows(data, packed.shape[1])[
            starts[widths == width] + _HEADER_DTYPE.itemsize
        ] = packed

    exception_idx = np.flatnonzero(high_bits)
    _, entry_offsets, high_bytes = _exception_entries(headers, starts)
    data[entry_offsets] = exception_idx % IDS_PER_BLOCK
    for byte_idx, column in enumerate(
        high_bits.ravel()[exception_idx, None].view(np.uint8).T
    ):
        data[entry_offsets[high_bytes > byte_idx] + 1 + byte_idx] = column[
            high_bytes > byte_idx
        ]
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the ids from the blocks at byte offsets ``starts`` in ``data``."""
    if not len(starts):
        return np.empty(0, "<u4")
    headers = _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts].view(
        _HEADER_DTYPE
    )[:, 0]
    widths = headers["width"]
    values = np.zeros((len(starts), IDS_PER_BLOCK), "<u4")
    for width in np.unique(widths[widths > 0]).tolist():
        packed = _sliding_windows(data, IDS_PER_BLOCK * width // 8)[
            starts[widths == width] + _HEADER_DTYPE.itemsize
        ]
        values[widths == width] = _unpack_bits(packed, width)

    block_idx, entry_offsets, high_bytes = _exception_entries(headers, starts)
    high_bits = np.zeros((len(entry_offsets), 4), np.uint8)
    for byte_idx in range(4):
        high_bits[high_bytes > byte_idx, byte_idx] = data[
            entry_offsets[high_bytes > byte_idx] + 1 + byte_idx
        ]
    values[block_idx, data[entry_offsets]] |= (
        high_bits.view("<u4")[:, 0] << widths[block_idx]
    )
    return (values + headers["minimum"][:, None]).ravel()


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack values in groups of eight. Each fills ``width`` bytes, so all use the same shifts."""
    groups = (values.reshape(-1, 8).T & ((1 << width) - 1)).astype(np.uint64, order="C")
    packed = np.zeros((width, groups.shape[1]), np.uint8)
    for value_idx, byte_idx, shift in _bit_offsets(width):
        shifted = (
            groups[value_idx] << shift if shift > 0 else groups[value_idx] >> -shift
        )
        packed[byte_idx] |= shifted.astype(np.uint8)
    return packed.T.reshape(len(values), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    groups = packed.reshape(-1, width).T.astype("<u4", order="C")
    values = np.zeros((8, groups.shape[1]), "<u4")
    for value_idx, byte_idx, shift in _bit_offsets(width):
        values[value_idx] |= (
            groups[byte_idx] >> shift if shift > 0 else groups[byte_idx] << -shift
        )
    return (values & ((1 << width) - 1)).T.reshape(len(packed), -1)


def _bit_offsets(width: int) -> list[tuple[int, int, int]]:
    """Return (value index, byte index, bit shift) for every byte spanned by each of eight values."""
    return [
        (value_idx, byte_idx, value_idx * width - 8 * byte_idx)
        for value_idx in range(8)
        for byte_idx in range(
            value_idx * width // 8, ((value_idx + 1) * width + 7) // 8
        )
    ]


def _part_sizes(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sizes in bytes of each block's packed values and exception list."""
    width, count, high_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    return width * (IDS_PER_BLOCK // 8), count * (1 + high_bytes)


def _exception_entries(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index, entry byte offset and number of high bytes."""
    counts = headers["exceptions"].astype(np.int64)
    block_idx = np.repeat(np.arange(len(headers)), counts)
    entry_idx = np.arange(len(block_idx)) - (counts.cumsum() - counts)[block_idx]
    list_offsets = starts + _HEADER_DTYPE.itemsize + _part_sizes(headers)[0]
    high_bytes = headers["high_bytes"][block_idx]
    return block_idx, list_offsets[block_idx] + entry_idx * (1 + high_bytes), high_bytes


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row i is ``data[i : i + size]``."""
    return sliding_window_view(data, size, writeable=data.flags.writeable)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
