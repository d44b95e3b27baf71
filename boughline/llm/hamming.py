"""Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012), as column expressions."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, combinations
from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64
_VALUE_BITS = 32


@dataclass(frozen=True)
class MultiIndex:
    """Splits fingerprints into ``segments`` to find all pairs within a Hamming ``distance``.

    The sum of ``radius + 1`` over the segments equals ``distance + 1``. By the pigeonhole principle, two
    fingerprints within ``distance`` bits are within the radius of at least one segment. Each lookup key
    is a long with the segment index in the high bits and the segment value in the low bits.
    """

    distance: int
    segments: int

    def __post_init__(self) -> None:
        if not (2 <= self.segments <= BITS and 0 <= self.distance < BITS):
            raise ValueError(
                f"Choose 2 to {BITS} segments and a distance of 0 to {BITS - 1} bits."
            )

    def keys(self, fingerprint_col: str) -> Column:
        """Return an array of the fingerprint's lookup keys, one per searched segment."""
        shifts = accumulate((width for width, _ in self._layout()), initial=0)
        key_exprs = (
            f"(shiftrightunsigned({fingerprint_col}, {shift}) & {(1 << width) - 1}L) | {segment_index << _VALUE_BITS}L"
            for segment_index, ((width, _), shift) in enumerate(
                zip(self._layout(), shifts, strict=False)
            )
        )
        return F.expr(f"array({', '.join(key_exprs)})")

    def flips(self, key_col: str) -> Column:
        """Return an array of XOR masks that map a lookup key to every key in its Hamming ball, including itself."""
        segment_masks = (
            ", ".join(f"{mask}L" for mask in _hamming_ball_masks(width, radius))
            for width, radius in self._layout()
        )
        return F.array(*(F.expr(f"array({masks})") for masks in segment_masks))[
            F.shiftright(key_col, _VALUE_BITS).cast("int")
        ]

    def search_cost(self, num_fingerprints: int, probe_cost: float) -> float:
        """Estimate the cost of one search in distance checks, assuming uniformly distributed fingerprints."""
        return sum(
            comb(width, num_flips) * (probe_cost + num_fingerprints / 2**width)
            for width, radius in self._layout()
            for num_flips in range(radius + 1)
        )

    def _layout(self) -> list[tuple[int, int]]:
        """Return the width and radius of each segment that has to be searched."""
        allocations = zip(
            _split_evenly(BITS, self.segments),
            _split_evenly(self.distance + 1, self.segments),
            strict=True,
        )
        return [
            (width, distance_budget - 1)
            for width, distance_budget in allocations
            if distance_budget
        ]


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _hamming_ball_masks(width: int, radius: int) -> list[int]:
    bits = [1 << bit for bit in range(width)]
    return [
        sum(flipped_bits)
        for num_flips in range(radius + 1)
        for flipped_bits in combinations(bits, num_flips)
    ]
