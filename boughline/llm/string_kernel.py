"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and a support vector machine that uses it.

The SVM is trained on the Nyström approximation of the kernel (Williams and Seeger, 2001). Its landmarks
are then combined into one weight per subsequence, so scoring cost does not depend on the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from boughline.llm.tasks import concat_ranges, slices_within_budget

# Each feature is packed into a 64-bit sort key: subsequence hash, then string index, then gap count.
_STRING_BITS, _GAP_BITS = 14, 3
_CHARACTER_BATCH_SIZE = 1 << _STRING_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NEWTON_STEPS = 50


class SparseFeatures(NamedTuple):
    """The non-zero entries of unit-norm feature vectors, sorted by ``keys``, the 47-bit subsequence hashes."""

    keys: np.ndarray
    owners: np.ndarray
    values: np.ndarray


class Example(NamedTuple):
    """A training string's target decision value, whose sign is its class, and the cost of a margin violation."""

    margin: float
    cost: float


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity over subsequences of the lengths in ``orders``, including start and end markers.

    Each occurrence is weighted by a factor of ``decay`` per skipped character and may skip at most
    ``most_gaps`` characters. This limit keeps the cost linear in the string length.
    """

    orders: tuple[int, ...] = (3, 4)
    most_gaps: int = 2
    decay: float = 0.8

    def __post_init__(self) -> None:
        if not 0 <= self.most_gaps < 1 << _GAP_BITS:
            raise ValueError(f"Choose fewer than {1 << _GAP_BITS} gaps.")

    def features(self, strings: Sequence[str]) -> SparseFeatures:
        """Return the explicit feature vectors of up to 16,384 strings."""
        if len(strings) > 1 << _STRING_BITS:
            raise ValueError(f"Pass at most {1 << _STRING_BITS} strings at once.")
        code_points = np.frombuffer(
            "".join(f"\2{string}\3" for string in strings).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        string_ids = np.repeat(
            np.arange(len(strings), dtype=np.uint64) << _GAP_BITS, _lengths(strings)
        )
        low_bits = _STRING_BITS + _GAP_BITS
        occurrences = []
        for order in self.orders:
            for shifts in combinations(range(1, order + self.most_gaps), order - 1):
                max_shift = max(shifts, default=0)
                count = max(len(code_points) - max_shift, 0)
                hashes = code_points[:count] * _HASH_MULTIPLIER
                for shift in shifts:
                    hashes = (
                        hashes + code_points[shift : shift + count]
                    ) * _HASH_MULTIPLIER
                packed = (
                    hashes >> low_bits << low_bits
                    | string_ids[:count]
                    | max_shift + 1 - order
                )
                occurrences.append(
                    packed[
                        string_ids[:count] == string_ids[max_shift : max_shift + count]
                    ]
                )
        packed = np.sort(np.concatenate(occurrences))

        entry_keys = (packed >> _GAP_BITS).view(np.int64)
        is_first = np.diff(entry_keys, prepend=-1) != 0
        weights = (self.decay ** np.arange(1 << _GAP_BITS))[
            packed.view(np.int64) & (1 << _GAP_BITS) - 1
        ]
        values = np.bincount(np.cumsum(is_first) - 1, weights)
        entry_keys = entry_keys[is_first]
        string_ids = entry_keys & (1 << _STRING_BITS) - 1
        return SparseFeatures(
            entry_keys >> _STRING_BITS,
            string_ids,
            values / np.sqrt(np.bincount(string_ids, values**2))[string_ids],
        )

    def matrix(self, strings: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per string and one column per landmark."""
        right = self.features(landmarks)
        result = np.zeros((len(strings), len(landmarks)))
        for chunk in slices_within_budget(
            _lengths(strings), _CHARACTER_BATCH_SIZE // 16
        ):
            left = self.features(strings[chunk])
            starts = np.searchsorted(right.keys, left.keys)
            counts = np.searchsorted(right.keys, left.keys, "right") - starts
            match_indices = concat_ranges(starts, counts)
            flat_indices = (
                np.repeat(left.owners, counts) * len(landmarks)
                + right.owners[match_indices]
            )
            products = np.repeat(left.values, counts) * right.values[match_indices]
            result[chunk] = np.bincount(
                flat_indices, products, result[chunk].size
            ).reshape(-1, len(landmarks))
        return result


@dataclass(frozen=True)
class StringKernelSVM:
    """A linear decision function over subsequence features, with intercept -1 and ``weights`` for the sorted ``keys``.

    The fixed intercept places a string that resembles no training example on the margin of the negative class.
    """

    kernel: SubsequenceKernel
    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def combining(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        coefficients: np.ndarray,
    ) -> StringKernelSVM:
        """Build a model that sums a string's kernel values with the landmarks, weighted by ``coefficients``."""
        features = kernel.features(landmarks)
        keys, key_indices = np.unique(features.keys, return_inverse=True)
        return cls(
            kernel,
            keys,
            np.bincount(
                key_indices, features.values * coefficients[features.owners], len(keys)
            ),
        )

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        examples: dict[str, Example],
        landmarks: Sequence[str],
    ) -> StringKernelSVM:
        """Minimise the squared hinge loss of the examples within the span of the landmarks."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
            eigenvalues[eigenvalues > 1e-8]
        )
        features = kernel.matrix(list(examples), landmarks) @ whitening
        return cls.combining(
            kernel,
            landmarks,
            whitening
            @ _solve_primal_svm(features, *np.array(list(examples.values())).T),
        )

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        """Return the decision value of each string."""
        result = np.full(len(strings), -1.0)
        for chunk in slices_within_budget(_lengths(strings), _CHARACTER_BATCH_SIZE):
            features = self.kernel.features(strings[chunk])
            starts = np.searchsorted(features.keys, self.keys)
            counts = np.searchsorted(features.keys, self.keys, "right") - starts
            match_indices = concat_ranges(starts, counts)
            products = features.values[match_indices] * np.repeat(self.weights, counts)
            result[chunk] += np.bincount(
                features.owners[match_indices], products, chunk.stop - chunk.start
            )
        return result


def _lengths(strings: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, strings), int, len(strings)) + 2


def _solve_primal_svm(
    features: np.ndarray, margins: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal problem by Newton's method with backtracking (Keerthi and DeCoste, 2005)."""
    labels = np.sign(margins)

    def compute_slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(labels * (margins + 1 - features @ weights), 0)

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ compute_slack(weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        slack = compute_slack(weights)
        gradient = weights - features.T @ (labels * costs * slack)
        if np.linalg.norm(gradient) < 1e-6:
            break
        support_vectors = features[slack > 0] * np.sqrt(costs[slack > 0, None])
        step = np.linalg.solve(
            np.eye(len(weights)) + support_vectors.T @ support_vectors, gradient
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return weights
