"""Vectorized masked CRC-32C checksums, which the standard library does not provide.

Because a CRC is linear, messages can be split into short lanes that NumPy processes together. Each
lane's remainder is then advanced to the end of its message as if followed only by zero bytes.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from farelake.llm.arrays import lengths_to_offsets

# The bit-reversed Castagnoli polynomial and the TFRecord masking constant.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)

_LANE_BYTES = 64


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the masked (rotated and offset) CRC-32C of each message.

    Masking keeps error detection reliable for data that contains embedded checksums.
    """
    checksums = crc32c(messages)
    return (checksums >> 15 | checksums << 17) + _MASK_DELTA


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the CRC-32C of each message."""
    sizes = np.array([len(message) for message in messages], np.int64)
    lane_counts = sizes // _LANE_BYTES + 1
    padded_sizes = (lane_counts * _LANE_BYTES).tolist()
    padded = b"".join(
        message.rjust(size, b"\0") for message, size in zip(messages, padded_sizes)
    )
    words = np.frombuffer(padded, "<u4").reshape(-1, _LANE_BYTES // 4)
    remainders = np.zeros(len(words), np.uint32)
    for word in words.T:
        remainders = _advance_by_power_of_two(remainders ^ word, 2)
    offsets = lengths_to_offsets(lane_counts)
    trailing_lanes = np.repeat(offsets[1:], lane_counts) - np.arange(len(words)) - 1
    lane_states = _advance_by_zero_bytes(remainders, trailing_lanes * _LANE_BYTES)
    initial_states = _advance_by_zero_bytes(
        np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes
    )
    return ~(np.bitwise_xor.reduceat(lane_states, offsets[:-1]) ^ initial_states)


def _advance_by_zero_bytes(states: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    for power in range(int(byte_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(byte_counts >> power & 1)
        states[indices] = _advance_by_power_of_two(states[indices], power)
    return states


def _advance_by_power_of_two(states: np.ndarray, power: int) -> np.ndarray:
    """Advance the CRC states by 2**power zero bytes."""
    table0, table1, table2, table3 = _get_lookup_tables(power)
    low = table0.take(states & 255) ^ table1.take(states >> 8 & 255)
    return low ^ table2.take(states >> 16 & 255) ^ table3.take(states >> 24)


@cache
def _get_lookup_tables(power: int) -> np.ndarray:
    states = np.arange(256, dtype=np.uint32) << np.array(
        [[0], [8], [16], [24]], np.uint32
    )
    if power:
        return _advance_by_power_of_two(
            _advance_by_power_of_two(states, power - 1), power - 1
        )
    for _ in range(8):
        states = states >> 1 ^ (states & 1) * _POLYNOMIAL
    return states
