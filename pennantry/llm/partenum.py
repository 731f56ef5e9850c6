"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for sets of 64-bit hashes.

The Hamming distance between two similar sets has an upper bound that depends only on their size
band. For each band, the hash range is split into enough partitions that at least one contains at
most ``spare`` differences. Each partition is split into ``parts``, and every subset that omits
``spare`` parts yields a signature: the hash of the set's elements in those parts. At least one
subset contains no differences, so similar sets always share a signature.
"""

import math
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pennantry.llm.ragged import Ragged, enumerate_rows, lengths_to_offsets
from pennantry.llm.words import GOLDEN_RATIO_64, hash_ngrams, hash_words, mix_bits

# Use more partitions than the bound requires. Nearly all sets can then skip their empty
# signatures, which collide across unrelated sets, and similar sets share many signatures.
HEADROOM = 1.25


class SetSignatures(NamedTuple):
    """Each set's signatures and the minimum number it shares with any similar set."""

    signatures: Ragged
    needed: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for ``width``-word shingle sets with Jaccard similarity of at least ``percent``."""

    percent: int = 75
    width: int = 5
    parts: int = 3
    spare: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and self.width > 0 and 0 <= self.spare < self.parts
        ):
            raise ValueError(f"Impossible parameters: {self}")

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingle hashes in ascending order."""
        shingles = hash_ngrams(hash_words(texts).hashes, self.width)
        for row in shingles:
            row.sort()
        is_distinct = np.ones(len(shingles.values), bool)
        is_distinct[1:] = shingles.values[1:] != shingles.values[:-1]
        is_distinct[shingles.starts] = True
        return shingles.where(is_distinct)

    def sign(self, sets: Ragged) -> SetSignatures:
        """Compute each set's signatures for its size band and any higher band that may hold a match."""
        max_match_size = sets.lengths * 100 // self.percent
        first_band, last_band = self.bands(sets.lengths)
        num_bands = np.where(sets.lengths > 0, last_band - first_band + 1, 0)
        set_index, band_offset = enumerate_rows(num_bands)
        band_max_size = 1 << (first_band[set_index] + band_offset)
        band_distance = self._distance(band_max_size, band_max_size)
        max_distance = self._distance(
            sets.lengths[set_index],
            np.minimum(band_max_size, max_match_size[set_index]),
        )
        margin = 1 + (band_distance * (HEADROOM - 1) / 2).astype(np.int64)
        num_partitions = np.ceil(
            HEADROOM * (band_distance + 1) / (self.spare + 1)
        ).astype(np.int64)
        part_hashes = self._hash_parts(sets.take(set_index), num_partitions)

        # A partition's strength is the number of differences needed to change all its non-empty
        # signatures. Each unit of strength above the max distance guarantees one shared signature, so
        # a set needs only a prefix of its partitions, and empty signatures only if it has no surplus.
        strength = np.minimum(
            sum(part_hash != 0 for part_hash in part_hashes), self.spare + 1
        )
        entry_index, partition_index = enumerate_rows(num_partitions)
        cumulative_strength = lengths_to_offsets(strength)
        strength_offsets = cumulative_strength[lengths_to_offsets(num_partitions)]
        surplus = np.diff(strength_offsets) - max_distance
        in_prefix = (
            cumulative_strength[:-1]
            < (strength_offsets[:-1] + max_distance + margin)[entry_index]
        )

        subsets = list(combinations(part_hashes, self.parts - self.spare))
        subset_hashes = np.stack([sum(subset) for subset in subsets], axis=1)
        salt = mix_bits(
            (band_max_size[entry_index] << 32 | partition_index).astype(np.uint64)
        )
        signatures = (
            subset_hashes
            + salt[:, None]
            + np.arange(len(subsets), dtype=np.uint64) * GOLDEN_RATIO_64
        )
        emit_mask = in_prefix[:, None] & (
            (subset_hashes != 0) | (surplus <= 0)[entry_index, None]
        )
        offsets = lengths_to_offsets(num_partitions)[
            lengths_to_offsets(num_bands)
        ] * len(subsets)
        min_shared = np.where(num_bands > 0, np.iinfo(np.int64).max, 1)
        np.minimum.at(min_shared, set_index, np.clip(surplus, 1, margin))
        return SetSignatures(
            Ragged(signatures.ravel(), offsets).where(emit_mask.ravel()), min_shared
        )

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the size band of each set and of its largest possible match."""
        return _size_band(sizes), _size_band(sizes * 100 // self.percent)

    def sign_within(self, sets: Ragged, max_distance: int) -> tuple[np.ndarray, int]:
        """Return a (signature, set) byte matrix and the most signatures one difference can change.

        Uses enough signatures that sets within ``max_distance`` share two thirds of them, while
        sets that are much farther apart do not.
        """
        num_partitions = math.ceil(
            3 * (max_distance + 1) * (self.parts - self.spare) / self.parts
        )
        part_hashes = self._hash_parts(sets, np.full(len(sets), num_partitions)).astype(
            np.uint8
        )
        subsets = combinations(part_hashes, self.parts - self.spare)
        codes = np.concatenate(
            [sum(subset).reshape(len(sets), -1).T for subset in subsets]
        )
        return np.ascontiguousarray(codes), math.comb(self.parts - 1, self.spare)

    def _distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets of these sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def _hash_parts(self, sets: Ragged, num_partitions: np.ndarray) -> np.ndarray:
        """Sum the elements in each bucket of the hash range, indexed by part and partition."""
        bucket_offsets = lengths_to_offsets(num_partitions * self.parts)
        num_buckets = np.repeat(np.diff(bucket_offsets).astype(np.uint64), sets.lengths)
        bucket_ids = ((sets.values >> 32) * num_buckets >> 32).view(np.int64)
        bucket_ids += np.repeat(bucket_offsets[:-1], sets.lengths)
        sums = np.zeros(bucket_offsets[-1], np.uint64)
        np.add.at(sums, bucket_ids, sets.values)
        return sums.reshape(-1, self.parts).T


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return each size's band ``j``, where ``2 ** (j - 1) < size <= 2 ** j``."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)
