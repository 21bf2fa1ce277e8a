"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128. The block minimum is subtracted, and the deltas are bit-packed
at the width needed for a given percentile of them. Larger deltas are exceptions: their position in
the block and their remaining high bits are stored after the packed data. The block layout is

    minimum      4 bytes, little-endian
    width        1 byte
    exceptions   1 byte, the exception count
    high bytes   1 byte, the size in bytes of each exception's high bits
    low bits     one 16-byte bit plane per bit of width, least significant first
    exceptions   for each, a 1-byte position followed by its high bits, little-endian

The last block is padded with its last value. An index of block offsets lets a reader decode any
range of blocks independently.
"""

import numpy as np

from reelmill.llm.arrays import lengths_to_offsets, offsets_to_run_ids

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_BIT_PLANE_BYTES = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and an index of block start offsets, followed by the end offset."""
    padded = np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
    blocks = padded.astype(np.uint32, copy=False).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimums = sorted_blocks[:, 0]
    deltas = blocks - minimums[:, None]
    percentile_rank = min(
        max(int(np.ceil(BLOCK_SIZE * percentile / 100)), 1), BLOCK_SIZE
    )
    widths = _bit_lengths(sorted_blocks[:, percentile_rank - 1] - minimums)
    overflow = deltas >> widths[:, None].astype(np.uint32)
    block_ids, positions = np.divmod(np.flatnonzero(overflow != 0), BLOCK_SIZE)

    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"], headers["width"] = minimums, widths
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    headers["high_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - minimums) - widths + 7
    ) // 8
    exception_bytes = headers["exceptions"].astype(np.int64) * (
        1 + headers["high_bytes"]
    )
    index = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + _BIT_PLANE_BYTES * widths + exception_bytes
    )

    data = np.zeros(index[-1], np.uint8)
    starts = index[:-1]
    _sliding_record_view(data, _HEADER_DTYPE)[starts] = headers
    for shift in range(0, widths.max(initial=0), 8):
        byte_values = (deltas >> shift).astype(np.uint8)
        for bit in range(shift, min(shift + 8, widths.max())):
            planes = np.packbits(byte_values & (1 << bit - shift)).view(
                f"V{_BIT_PLANE_BYTES}"
            )
            offsets = (
                starts[widths > bit] + _HEADER_DTYPE.itemsize + _BIT_PLANE_BYTES * bit
            )
            _sliding_record_view(data, planes.dtype)[offsets] = planes[widths > bit]
    _, offsets, sizes = _locate_exceptions(headers, starts)
    data[offsets], high_bits = positions, overflow[block_ids, positions]
    for byte in range(sizes.max(initial=0)):
        data[offsets[sizes > byte] + 1 + byte] = (
            high_bits[sizes > byte] >> 8 * byte
        ).astype(np.uint8)
    return data, index


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given start offsets. The result includes any padding."""
    headers = _sliding_record_view(data, _HEADER_DTYPE)[starts]
    widths = headers["width"].astype(np.int64)
    deltas = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for shift in range(0, widths.max(initial=0), 8):
        byte_values = np.zeros(deltas.size, np.uint8)
        for bit in range(shift, min(shift + 8, widths.max())):
            planes = np.zeros(len(starts), f"V{_BIT_PLANE_BYTES}")
            offsets = (
                starts[widths > bit] + _HEADER_DTYPE.itemsize + _BIT_PLANE_BYTES * bit
            )
            planes[widths > bit] = _sliding_record_view(data, planes.dtype)[offsets]
            byte_values += np.unpackbits(planes.view(np.uint8)) * (1 << bit - shift)
        deltas |= byte_values.reshape(deltas.shape).astype(np.uint32) << shift
    block_ids, offsets, sizes = _locate_exceptions(headers, starts)
    high_bits = np.zeros(len(offsets), np.uint32)
    for byte in range(sizes.max(initial=0)):
        high_bits[sizes > byte] |= (
            data[offsets[sizes > byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    deltas[block_ids, data[offsets]] |= high_bits << widths[block_ids].astype(np.uint32)
    return (deltas + headers["minimum"][:, None]).ravel()


def _locate_exceptions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index, byte offset and the size of its high bits in bytes."""
    cumulative_counts = lengths_to_offsets(headers["exceptions"])
    block_ids = offsets_to_run_ids(cumulative_counts)
    sizes = headers["high_bytes"].astype(np.int64)[block_ids]
    section_starts = (
        starts
        + _HEADER_DTYPE.itemsize
        + _BIT_PLANE_BYTES * headers["width"].astype(np.int64)
    )
    ordinals = np.arange(len(block_ids)) - cumulative_counts[block_ids]
    return block_ids, section_starts[block_ids] + ordinals * (1 + sizes), sizes


def _sliding_record_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a strided view of `data` with a `dtype` record starting at every byte offset."""
    return np.ndarray(max(len(data) - dtype.itemsize + 1, 0), dtype, data, strides=(1,))


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
