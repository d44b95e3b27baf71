"""Wavelet matrix (Claude and Navarro, 2012): an id sequence stored as bit planes supporting rank and select."""

from __future__ import annotations

from functools import cached_property

import numpy as np

BLOCK_BITS = 512

_BLOCK_BYTES = BLOCK_BITS // 8
_PREFIX_MASKS = np.packbits(
    np.tri(BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
).view("<u8")
_QUERY_BATCH_SIZE = 1 << 14
# Ids are reordered in chunks that fit in the CPU cache. Positions within a chunk use wrapping uint16 arithmetic.
_CHUNK_SIZE = 1 << 16
_CHUNK_POSITIONS = np.arange(_CHUNK_SIZE, dtype=np.uint16)


class BitPlane:
    """A bit vector of ``size`` bits in 512-bit blocks, indexed only by the number of ones before each block."""

    def __init__(self, packed: np.ndarray, size: int) -> None:
        self.packed, self.size = packed, size

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Pack an array of booleans."""
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(
                packed, (0, (len(bits) // BLOCK_BITS + 1) * _BLOCK_BYTES - len(packed))
            ),
            len(bits),
        )

    @property
    def zeros(self) -> int:
        """The number of zeros."""
        return self.size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits."""
        return np.unpackbits(self.packed, count=self.size, bitorder="little").view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the ones before each position."""
        blocks, offsets = np.divmod(positions, BLOCK_BITS)
        ones_in_block = np.bitwise_count(
            self._blocks[blocks] & _PREFIX_MASKS[offsets]
        ).sum(axis=1, dtype=np.int64)
        return self._ones_before[blocks] + ones_in_block

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        ones_before = self._ones_before[:-1]
        block_ranks = (
            ones_before
            if bit
            else np.arange(len(ones_before)) * BLOCK_BITS - ones_before
        )
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(blocks, return_inverse=True)
        positions = np.flatnonzero(
            np.unpackbits(self._blocks[unique_blocks].view(np.uint8), bitorder="little")
            == bit
        )
        first_in_block = np.searchsorted(positions, inverse * BLOCK_BITS)
        return (
            blocks * BLOCK_BITS
            + positions[first_in_block + ranks - block_ranks[blocks]] % BLOCK_BITS
        )

    @property
    def _blocks(self) -> np.ndarray:
        return self.packed.reshape(-1, _BLOCK_BYTES).view("<u8")

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.concatenate(
            [[0], np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64).cumsum()]
        )


class WaveletMatrix:
    """One plane per id bit, most significant first. After each plane, ids are stably partitioned, zero bits first."""

    def __init__(self, planes: list[BitPlane]) -> None:
        self.planes, self.size = planes, planes[0].size

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build the matrix with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            if shift:
                ids = np.concatenate(
                    [
                        ids[chunk].compress(mask[chunk])
                        for mask in (~bits, bits)
                        for chunk in _chunk_slices(len(ids))
                    ]
                )
        return cls(planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``, using one rank query per plane."""
        ids = np.zeros(len(positions), np.int64)
        for start in range(0, len(positions), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            level_positions = positions[batch]
            for plane in self.planes:
                bits = plane.access(level_positions)
                ids[batch] = ids[batch] << 1 | bits
                level_positions = _next_level_positions(plane, bits, level_positions)
        return ids.astype(np.uint32)

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, stop)`` without enumerating them."""
        low, high = self._bottom_range(
            token, start, self.size if stop is None else stop
        )
        return int(high - low)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order, using one select query per plane."""
        positions = np.arange(*self._bottom_range(token, 0, self.size))
        for shift, plane in enumerate(reversed(self.planes)):
            positions = (
                plane.select(1, positions - plane.zeros)
                if token >> shift & 1
                else plane.select(0, positions)
            )
        return positions

    def decode(self) -> np.ndarray:
        """Reconstruct all ids by inverting each plane's permutation from the bottom up."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            ids = _interleave(
                plane.bits(), ids[: plane.zeros], ids[plane.zeros :] | 1 << shift
            )
        return ids.astype(np.uint32)

    def _bottom_range(self, token: int, start: int, stop: int) -> np.ndarray:
        if token >> len(self.planes):
            return np.zeros(2, np.int64)
        bounds = np.array([start, stop])
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            bounds = _next_level_positions(plane, token >> shift & 1, bounds)
        return bounds


def _chunk_slices(size: int) -> list[slice]:
    return [
        slice(start, start + _CHUNK_SIZE) for start in range(0, size + 1, _CHUNK_SIZE)
    ]


def _interleave(bits: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Merge two arrays, taking the next element from ``zeros`` for each 0 bit and from ``ones`` for each 1 bit."""
    ids = np.empty(len(bits), zeros.dtype)
    for chunk in _chunk_slices(len(bits)):
        is_one = bits[chunk].astype(np.uint16)
        n_ones = int(np.count_nonzero(bits[chunk]))
        n_zeros = len(is_one) - n_ones
        ranks = is_one.cumsum(dtype=np.uint16)
        zero_idx = _CHUNK_POSITIONS[: len(is_one)] - ranks
        one_idx = ranks + (n_zeros - 1) % _CHUNK_SIZE
        ids[chunk] = np.concatenate([zeros[:n_zeros], ones[:n_ones]]).take(
            zero_idx + is_one * (one_idx - zero_idx)
        )
        zeros, ones = zeros[n_zeros:], ones[n_ones:]
    return ids


def _next_level_positions(
    plane: BitPlane, bits: np.ndarray | int, positions: np.ndarray
) -> np.ndarray:
    ones_before = plane.rank(positions)
    return np.where(bits, plane.zeros + ones_before, positions - ones_before)
