"""Weighted Jaccard similarity and LSH band keys based on improved consistent weighted sampling (ICWS).

See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). The probability that two vectors
produce the same sample equals their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from siltworks.llm.characters import mix64

_ROW_BITS = 12
_FEATURE_BATCH_SIZE = 256


class Vector(NamedTuple):
    """Sparse vector of 64-bit ``features``, sorted ascending, and their ``weights``.

    ``private`` is the total weight of the features unique to this vector. Similarity and sampling only need that total.
    """

    features: np.ndarray
    weights: np.ndarray
    private: float

    @property
    def shared(self) -> float:
        return float(self.weights.sum(dtype=np.float64))

    def pack(self) -> bytes:
        return (
            np.float64(self.private).tobytes()
            + self.features.tobytes()
            + self.weights.tobytes()
        )

    @classmethod
    def unpack(cls, packed: bytes) -> Vector:
        num_features = (len(packed) - 8) // 12
        features = np.frombuffer(packed, np.uint64, num_features, offset=8)
        weights = np.frombuffer(
            packed, np.float32, num_features, offset=8 + features.nbytes
        )
        return cls(features, weights, float(np.frombuffer(packed, np.float64, 1)[0]))

    def similarity(self, other: Vector) -> float:
        """Return the weighted Jaccard similarity: the sum of element-wise minima divided by the sum of maxima."""
        indices = np.minimum(
            np.searchsorted(other.features, self.features), len(other.features) - 1
        )
        is_match = other.features[indices] == self.features
        intersection = float(
            np.minimum(self.weights, other.weights[indices])[is_match].sum(
                dtype=np.float64
            )
        )
        return intersection / (
            self.shared + other.shared - intersection + self.private + other.private
        )


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters.

    A pair with similarity s collides in at least one band with probability ``1 - (1 - s ** rows) ** bands``, which is
    0.9998 for s = 0.8 with the defaults.
    """

    bands: int = 36
    rows: int = 7
    seed: int = 0


class MinHashSampler:
    """Draws ``bands * rows`` weighted MinHash samples from a vector.

    A feature must get the same random values in every vector. They are looked up in four precomputed tables, each
    indexed by a different bit range of the feature, giving 2 ** 48 combinations.
    """

    def __init__(self, banding: LshBanding):
        self._banding = banding
        rng = np.random.default_rng(banding.seed)
        shape = (1 << _ROW_BITS, banding.bands * banding.rows)
        # The two exponential variates sum to the Gamma(2, 1) variate that the paper calls c.
        self._tables = [
            rng.standard_gamma(2, shape).astype(np.float32),
            rng.random(shape, np.float32),
            rng.standard_exponential(shape).astype(np.float32),
            rng.standard_exponential(shape).astype(np.float32),
        ]

    def samples(
        self, features: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected feature's index and level (its quantized log weight) for each sample."""
        columns = np.arange(self._tables[0].shape[1])
        min_score = np.full(len(columns), np.inf, np.float32)
        selected_idx = np.zeros(len(columns), np.int64)
        selected_level = np.zeros(len(columns), np.int64)
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            batch = slice(start, start + _FEATURE_BATCH_SIZE)
            bits = features[batch].view(np.int64)
            step, shift, exp1, exp2 = (
                table[bits >> (i * _ROW_BITS) & (len(table) - 1)]
                for i, table in enumerate(self._tables)
            )
            level = np.floor(
                np.log(weights[batch], dtype=np.float32)[:, None] / step + shift
            )
            score = np.log(exp1 + exp2) - step * (level - shift + 1)
            best = score.argmin(axis=0)
            updated = np.flatnonzero(score[best, columns] < min_score)
            min_score[updated], selected_level[updated] = (
                score[best[updated], updated],
                level[best[updated], updated],
            )
            selected_idx[updated] = start + best[updated]
        return selected_idx, selected_level

    def band_keys(
        self, vector: Vector, private_feature: np.uint64 | None
    ) -> np.ndarray:
        """Return one key per band, omitting bands that sample the private weight, as they cannot match another vector.

        ``private_feature`` is any one of the private features, used to represent them all, or None if there are none.
        """
        features = vector.features
        weights = vector.weights
        if private_feature is not None:
            features = np.append(features, private_feature)
            weights = np.append(weights, vector.private)
        selected_idx, level = self.samples(features, weights)
        sample_hashes = mix64(
            features[selected_idx]
            ^ mix64((level << 32 | np.arange(len(level))).view(np.uint64))
        )
        keys = sample_hashes.reshape(self._banding.bands, -1).sum(axis=1).view(np.int64)
        return keys[
            (selected_idx < len(vector.features))
            .reshape(self._banding.bands, -1)
            .all(axis=1)
        ]
