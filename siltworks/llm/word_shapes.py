"""Tokenization and word-shape features for sequence tagging."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from siltworks.llm.characters import CodePointBatch, mix64

FEATURE_BITS = 18

_SPACE, _SIGN, _LETTER, _DIGIT = range(4)
_MAX_NUMBER_LENGTH = 20
_NUM_FEATURE_TEMPLATES = 10


def _classify_characters(characters: np.ndarray) -> np.ndarray:
    non_space = ~np.strings.isspace(characters)
    return (
        non_space.view(np.uint8)
        + np.strings.isalnum(characters)
        + np.strings.isdigit(characters)
    )


class TokenBatch:
    """A batch of texts tokenized into letter runs, digit runs and single symbols. Each line is a separate sequence."""

    def __init__(self, texts: pa.Array):
        self.characters = characters = CodePointBatch(texts)
        char_classes = characters.test(_classify_characters)
        boundary = np.concatenate(
            (
                [True],
                (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == _SIGN),
            )
        )
        non_space = char_classes != _SPACE
        self.starts = np.flatnonzero(boundary & non_space)
        self.ends = np.flatnonzero(boundary[1:] & non_space[:-1]) + 1
        self._kinds = char_classes.take(self.starts)
        self._numbers, self._signs = np.flatnonzero(
            self._kinds == _DIGIT
        ), np.flatnonzero(self._kinds == _SIGN)
        self._number_lengths = self.ends[self._numbers] - self.starts[self._numbers]
        self._sign_codes = characters.codes[self.starts[self._signs]]
        line_ends = np.searchsorted(
            self.starts, np.flatnonzero(characters.codes == ord("\n"))
        )
        self.line_bounds = np.unique(np.append(0, line_ends))

    def _shapes(self, is_adjacent: np.ndarray) -> np.ndarray:
        """Encode each token's shape as an integer.

        Symbols use their code point, numbers their length, and words their capped length and the case of their first
        and last letters. The shape also encodes whether the token directly adjoins the previous and next tokens.
        """
        is_upper = self.characters.test(np.strings.isupper)
        capped_length = np.minimum(self.ends - self.starts, 4).astype(np.uint32)
        base_shape = (
            capped_length * 2 + is_upper.take(self.starts)
        ) * 2 + is_upper.take(self.ends - 1)
        base_shape[self._numbers] = np.minimum(self._number_lengths, _MAX_NUMBER_LENGTH)
        base_shape[self._signs] = self._sign_codes
        return (
            ((base_shape * 4 + self._kinds) * 2 + is_adjacent) * 2
            + np.roll(is_adjacent, -1)
        ).astype(np.uint64)

    def _chunk_shapes(self, is_adjacent: np.ndarray) -> np.ndarray:
        """Encode capped counts of digits, inner dots, at signs and words in each token's whitespace-delimited chunk."""
        chunk_ids = np.cumsum(~is_adjacent) - 1
        is_inner = np.roll(is_adjacent, -1)[self._signs]
        count_specs = (
            (np.repeat(self._numbers, self._number_lengths), 12, 4),
            (self._signs[(self._sign_codes == ord(".")) & is_inner], 4, 1),
            (self._signs[self._sign_codes == ord("@")], 1, 1),
            (self._kinds == _LETTER, 1, 1),
        )
        shapes = np.zeros(np.count_nonzero(~is_adjacent), np.uint16)
        for selector, max_count, bucket_size in count_specs:
            counts = np.bincount(chunk_ids[selector], minlength=len(shapes))
            shapes = (
                shapes * 8
                + np.minimum(counts, max_count).astype(np.uint16) // bucket_size
            )
        return shapes.take(chunk_ids).astype(np.uint64)

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Return the previous token's value for each token, or 0 at the start of a line."""
        shifted = np.roll(values, 1)
        shifted[self.line_bounds[:-1]] = 0
        return shifted

    def _after(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[self.line_bounds[1:] - 1] = 0
        return shifted

    def _templates(self) -> Iterator[np.ndarray]:
        """Yield the values of one feature template at a time to limit memory use."""
        is_adjacent = self.starts == np.append(-1, self.ends)[:-1]
        shape = self._shapes(is_adjacent)
        chunk_shape = self._chunk_shapes(is_adjacent)
        prev_shape = self._before(shape)
        next_shape = self._after(shape)
        yield np.zeros(1, np.uint64)
        yield self._before(prev_shape)
        yield prev_shape
        yield shape
        yield next_shape
        yield self._after(next_shape)
        yield (prev_shape << 40) + (shape << 20) + next_shape
        yield chunk_shape * 2 + is_adjacent
        yield (chunk_shape << 32) + shape
        yield self._before(self.characters.hashes(self.starts, self.ends))

    def features(self) -> np.ndarray:
        """Return hashed feature indices, with one row per template and one column per token.

        The templates cover the shapes of the token and its neighbours (individually and combined), the shape of its
        chunk, and the text of the previous token, which may be a cue such as a title.
        """
        hashed = np.empty((_NUM_FEATURE_TEMPLATES, len(self.starts)), np.int32)
        multipliers = (
            mix64(np.arange(1, _NUM_FEATURE_TEMPLATES + 1, dtype=np.uint64)) | 1
        )
        for row, values, multiplier in zip(
            hashed, self._templates(), multipliers, strict=True
        ):
            row[:] = (values + 1) * multiplier >> (64 - FEATURE_BITS)
        return hashed
