"""HyperLogLog sketches as rows of one-byte registers. Union is an element-wise max, so it can run in chunks.

The sketches match Apache DataSketches, so Spark's `hll_*` functions set the same registers and can read them.
"""

import numpy as np
import pyarrow as pa

_MURMUR_SEED = 9001
_HEADER_DTYPE = np.dtype(
    [
        ("kind", "u1", 8),
        ("unused", "<f8"),
        ("sums", "<f8", 2),
        ("empty", "<i4"),
        ("overflows", "<i4"),
    ]
)
_ROWS_PER_BATCH = 256


def build_hll_registers(
    row_indices: np.ndarray, ids: np.ndarray, num_sketches: int, bits: int
) -> np.ndarray:
    """Build `num_sketches` sketches of 2^`bits` registers, adding `ids[i]` to sketch `row_indices[i]`."""
    index_hashes, rank_hashes = _murmur3(ids)
    for shift in (1, 2, 4, 8, 16, 32):
        rank_hashes |= rank_hashes >> shift
    registers = np.zeros(num_sketches << bits, np.uint8)
    np.maximum.at(
        registers,
        (row_indices << bits) + (index_hashes % 2**bits).astype(np.int64),
        65 - np.bitwise_count(rank_hashes | 3),
    )
    return registers.reshape(num_sketches, -1)


def serialize_sketches(registers: np.ndarray) -> pa.Array:
    """Serialize each row of registers to the binary format expected by `hll_sketch_estimate`."""
    num_sketches, num_registers = registers.shape
    headers = np.zeros(num_sketches, _HEADER_DTYPE)
    inverse_powers = 0.5 ** np.arange(64)
    # Preamble length, serial version, family ID, lgK, no aux table, out-of-order flag, zero offset, and HLL_8 mode.
    headers["kind"] = 10, 1, 7, num_registers.bit_length() - 1, 0, 16, 0, 10
    headers["empty"] = num_registers - np.count_nonzero(registers, axis=1)
    for start in range(0, num_sketches, _ROWS_PER_BATCH):
        headers["sums"][start : start + _ROWS_PER_BATCH, 0] = inverse_powers.take(
            registers[start : start + _ROWS_PER_BATCH]
        ).sum(axis=1)
    serialized = np.hstack(
        [headers.view(np.uint8).reshape(num_sketches, -1), registers]
    )
    return pa.array(map(bytes, serialized), pa.binary(), size=num_sketches)


def _murmur3(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return both halves of the 128-bit MurmurHash3 of each 64-bit ID."""
    k1 = ids.astype(np.int64, copy=False).view(np.uint64) * 0x87C37B91114253D5
    initial_state = _MURMUR_SEED ^ 8
    h1 = (
        ((k1 << 31) | (k1 >> 33)) * 0x4CF5AD432745937F ^ initial_state
    ) + initial_state
    h1, h2 = _mix(h1), _mix(h1 + initial_state)
    return h1 + h2, h1 + 2 * h2


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> 33)) * 0xFF51AFD7ED558CCD
    hashes = (hashes ^ (hashes >> 33)) * 0xC4CEB9FE1A85EC53
    return hashes ^ (hashes >> 33)
