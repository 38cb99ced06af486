"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time."""

import numpy as np

from postingmill.llm.tasks import concat_ranges

BITS = 64

_LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)
_LOW_LANE_MASKS = np.array(
    [2**count - 1 for count in range(_LANES + 1)], dtype=np.uint64
)
_PLANES_BETWEEN_CHECKS = 8


def find_hamming_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``i < j < bucket_ends[i]`` whose fingerprints differ in at most ``radius`` bits.

    Each block of 64 fingerprints is transposed into one word per bit plane, and a query fingerprint is compared
    with the block plane by plane. The 64 distances accumulate in bit-sliced counters: a carry-save adder consumes
    two planes at a time, and a lane is rejected when its counter overflows. A block is pruned once all of its lanes
    are rejected.
    """
    planes = to_bit_planes(fingerprints)
    rows = np.flatnonzero(bucket_ends > np.arange(len(fingerprints)) + 1)
    first_blocks = (rows + 1) // _LANES
    block_counts = (bucket_ends[rows] - 1) // _LANES - first_blocks + 1
    rows, blocks = np.repeat(rows, block_counts), concat_ranges(
        first_blocks, block_counts
    )
    rejected = _lane_mask_below(rows + 1, blocks) | ~_lane_mask_below(
        bucket_ends[rows], blocks
    )

    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(rows)), np.uint64)
    counters[[bit for bit in range(counter_bits) if bias >> bit & 1]] = _ALL_LANES_MASK

    for first_plane in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        queries = fingerprints[rows].view(np.int64)
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            a, b = (
                planes[bit][blocks] ^ (-(queries >> bit & 1)).view(np.uint64)
                for bit in (plane, plane + 1)
            )
            carry = a & b | (a ^ b) & counters[0]
            counters[0] ^= a ^ b
            for counter_plane in counters[1:]:
                counter_plane ^= carry
                carry &= ~counter_plane
            rejected |= carry
        active = rejected != _ALL_LANES_MASK
        rows, blocks, rejected, counters = (
            rows[active],
            blocks[active],
            rejected[active],
            counters[:, active],
        )

    pairs, lanes = np.nonzero(_unpack_bits(~rejected))
    return rows[pairs], blocks[pairs] * _LANES + lanes


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into a matrix of bit planes.

    Bit ``lane`` of element ``[plane, block]`` is bit ``plane`` of fingerprint ``64 * block + lane``.
    """
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _lane_mask_below(indexes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return _LOW_LANE_MASKS[np.clip(indexes - blocks * _LANES, 0, _LANES)]
