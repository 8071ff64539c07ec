"""Vectorised tokenization and n-gram hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The golden-ratio multiplier, and the two multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values, so any subset of bits can be used as a hash."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group id of each item, where group ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_ids_to_offsets(sorted_group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Convert sorted group ids to offsets. Inverse of :func:`offsets_to_group_ids`."""
    return np.searchsorted(sorted_group_ids, np.arange(num_groups + 1))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of equal non-zero values. The last value must be zero."""
    boundaries = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    nonzero_runs = np.flatnonzero(values[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def hash_ngrams(
    hashes: np.ndarray, group_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and group id of every n-gram of ``length`` items that lies within a single group."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count]
    for step in range(1, length):
        combined = combined * _HASH_BASE + hashes[step : step + count]
    in_same_group = group_ids[:count] == group_ids[length - 1 : length - 1 + count]
    return mix64(combined[in_same_group]), group_ids[:count][in_same_group]


class CodePointBatch:
    """A batch of texts stored as a single array of code points, with a newline after each text."""

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        self.joined = "\n".join([*strings, ""])
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in strings)])
        self._sums: np.ndarray | None = None

    def test(self, predicate: np.ufunc) -> np.ndarray:
        """Return a mask of the code points that satisfy a predicate such as ``np.strings.isupper``."""
        return predicate(
            np.arange(self.codes.max(initial=0) + 1, dtype=np.uint32).view("U1")
        )[self.codes]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each alphanumeric run."""
        return find_runs(self.test(np.strings.isalnum))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be in ascending order."""
        return offsets_to_group_ids(np.searchsorted(positions, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit polynomial hash of each span, computed from prefix sums. It depends only on the content."""
        size = len(self.codes)
        if self._sums is None:
            self._powers = np.full(size + 1, _HASH_BASE, np.uint64).cumprod()
            self._sums = np.zeros(size + 1, np.uint64)
            np.cumsum((self.codes + 1) * self._powers[:-1], out=self._sums[1:])
        inverse_powers = self._powers[size - starts] * pow(_HASH_BASE, -size, 1 << 64)
        return mix64((self._sums[ends] - self._sums[starts]) * inverse_powers)
