"""Word splitting as a column expression, and word and n-gram hashing for use inside tasks."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, split

from pennantry.llm.ragged import Ragged, enumerate_rows

ASCII_WHITESPACE = r"\x20\x09-\x0D"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class WordHashes(NamedTuple):
    """One row of word hashes per text, with each word's start and stop byte offsets in the batch."""

    hashes: Ragged
    starts: np.ndarray
    stops: np.ndarray


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace. A null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{ASCII_WHITESPACE}]"), "")


def is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hash_words(
    column: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space
) -> WordHashes:
    """Compute a 64-bit hash of each ASCII-lowercased run of bytes matching ``is_word_byte``."""
    texts = Ragged.from_arrow(pc.ascii_lower(column))
    word_mask = is_word_byte(texts.values)
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    stops = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    words = (
        Ragged.of_lengths(texts.values[word_mask], stops - starts)
        .to_binary()
        .dictionary_encode()
    )
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    hashes_by_text = Ragged(
        hashes[words.indices.to_numpy()], np.searchsorted(starts, texts.offsets)
    )
    return WordHashes(hashes_by_text, starts, stops)


def hash_ngrams(words: Ragged, ngram_size: int) -> Ragged:
    """Hash each word n-gram. A non-empty row shorter than ``ngram_size`` yields one n-gram."""
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(ngram_size - words.lengths, 0), 0
    )
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    ngrams = Ragged.of_lengths(padded.copy(), words.lengths + pad_lengths)
    for step in range(1, ngram_size):
        ngrams.values[:-step] *= GOLDEN_RATIO_64
        ngrams.values[:-step] += padded[step:]
    is_complete = np.ones(len(padded), bool)
    row_index, offset_from_end = enumerate_rows(
        np.minimum(ngrams.lengths, ngram_size - 1)
    )
    is_complete[ngrams.offsets[row_index + 1] - 1 - offset_from_end] = False
    lengths = np.maximum(ngrams.lengths - ngram_size + 1, 0)
    return Ragged.of_lengths(mix_bits(ngrams.values[is_complete]), lengths)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        values = values ^ (values >> shift)
        values *= multiplier
    return values ^ (values >> 31)
