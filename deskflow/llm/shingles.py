"""Hashed word shingles of whole batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Texts whose words are held at once.
_AT_ONCE = 500


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of ``width`` words.

    Words are separated by ASCII white space, A-Z are lower-cased. A text of fewer
    words is one shingle, a text without words or null has none.
    """
    for start in range(0, len(texts), _AT_ONCE):
        yield from _shingle_sets(texts.slice(start, _AT_ONCE), width)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    filled = pc.greater(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
    lists = pc.ascii_split_whitespace(trimmed)
    words = lists.flatten().dictionary_encode()
    if not len(words):
        yield from [np.zeros(0, np.uint64)] * len(texts)
        return
    each = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    h = each[words.indices.to_numpy()]
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    several = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for k in range(width):
        several = several * _STEP + h[k : k + len(several)]
    several = mixed(several)
    for has_words, start, end in zip(filled, offsets[:-1], offsets[1:], strict=True):
        if not has_words:
            yield np.zeros(0, np.uint64)
        elif end - start >= width:
            yield np.unique(several[start : end - width + 1])
        else:
            whole = np.array([end - start], np.uint64)
            for k in range(start, end):
                whole = whole * _STEP + h[k]
            yield mixed(whole ^ _STEP)
