"""Extract byte n-gram feature ids from a batch of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pennantry.llm.ragged import Ragged, sanitize_texts

NGRAM_SIZES = (2, 3, 4)
# Bigrams map directly to feature ids. Longer n-grams share as many buckets via Knuth's hash.
NUM_BYTE_PAIRS = 2**16
NUM_FEATURES = 2 * NUM_BYTE_PAIRS
HASH_FACTOR = np.uint32(2654435761)
WINDOWS_PER_BATCH = 2**15
SPACE = ord(" ")
# Only padding windows between texts start with two spaces. All their features are set to this id.
BLANK = SPACE << 8 | SPACE
NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)


class NgramWindows(NamedTuple):
    """``features`` indexed by n-gram size and window; ``starts`` has each row's first window."""

    rows: slice
    starts: np.ndarray
    features: np.ndarray


def ngrams(texts: pa.Array) -> Iterator[NgramWindows]:
    """Yield the n-gram features of the lowercased words in batches of bounded size."""
    normalized = _normalize_word_spacing(texts)
    padded = normalized.values.tobytes() + b"   "
    windows = np.ndarray(len(normalized.values), "<u4", padded, strides=(1,))
    for start in range(0, len(windows), WINDOWS_PER_BATCH):
        window_batch = windows[start : start + WINDOWS_PER_BATCH].copy()
        features = np.stack([window_batch & 256**size - 1 for size in NGRAM_SIZES])
        features[1:] = NUM_BYTE_PAIRS + (features[1:] * HASH_FACTOR >> 16)
        features[:, np.flatnonzero(features[0] == BLANK)] = BLANK
        first, last = normalized.offsets.searchsorted(
            [start, start + len(window_batch) - 1], "right"
        )
        rows = slice(first - 1, last)
        yield NgramWindows(
            rows, np.maximum(normalized.offsets[rows] - start, 0), features
        )


def _normalize_word_spacing(texts: pa.Array) -> Ragged:
    """Lowercase each text, with one space before each word and three trailing spaces."""
    lowercased = Ragged.from_arrow(pc.utf8_lower(sanitize_texts(texts)))
    padded = lowercased.prepend_to_rows(SPACE).append_to_rows(SPACE)
    data = np.frombuffer(
        padded.values.tobytes().translate(NON_LETTERS_TO_SPACES), np.uint8
    )
    is_extra_space = data == SPACE
    is_extra_space[1:] &= data[:-1] == SPACE
    is_extra_space[padded.starts] = False
    offsets = padded.offsets - np.flatnonzero(is_extra_space).searchsorted(
        padded.offsets
    )
    data = np.insert(data[~is_extra_space], np.repeat(offsets[1:], 2), SPACE)
    return Ragged.of_lengths(data, np.diff(offsets) + 2)
