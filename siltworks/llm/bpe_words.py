r"""Pre-tokenization for byte-level BPE: split texts into words that are encoded independently.

Split points are computed for a whole batch from the classes of adjacent characters, and match this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_OTHER, _WHITE_SPACE, _LETTER, _NUMBER = range(4)
_CONTRACTIONS = re.compile(r"'(?:s|t|re|ve|m|ll|d)")


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup[code_points] = 1
    unique_code_points = np.flatnonzero(lookup)
    characters = pa.array(map(chr, unique_code_points), pa.string())
    lookup[unique_code_points] = np.select(
        [
            pc.match_substring_regex(characters, r"[\x09-\x0D\x85\p{Z}]").to_numpy(
                False
            ),
            pc.utf8_is_alpha(characters).to_numpy(False),
            pc.utf8_is_numeric(characters).to_numpy(False),
        ],
        [_WHITE_SPACE, _LETTER, _NUMBER],
        _OTHER,
    )
    return lookup[code_points]


def split_words(
    texts: list[str], is_special: list[bool]
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as UTF-8 and the word offsets of each text. Texts flagged in ``is_special`` are not split."""
    joined = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    classes = _classify_code_points(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True

    # Split off the last whitespace character before a word. If it is a space, it becomes the word's prefix.
    is_word_boundary = is_text_boundary.copy()
    class_changes = (classes[1:] != classes[:-1]) & ~is_text_boundary[1:-1]
    is_word_boundary[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
    is_word_boundary[:-2] |= class_changes & (classes[:-1] == _WHITE_SPACE)
    for start, end in (match.span() for match in _CONTRACTIONS.finditer(joined)):
        if is_word_boundary[start] and not is_text_boundary[start + 1 : end].any():
            is_word_boundary[start + 1], is_word_boundary[end] = False, True
    for text_idx in np.flatnonzero(is_special):
        is_word_boundary[text_offsets[text_idx] + 1 : text_offsets[text_idx + 1]] = (
            False
        )

    encoded = joined.encode()
    start_mask = np.append(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80, True)
    start_mask[start_mask] = is_word_boundary
    offsets = np.flatnonzero(start_mask).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(encoded)],
    )
    return words, np.searchsorted(np.flatnonzero(is_word_boundary), text_offsets)
