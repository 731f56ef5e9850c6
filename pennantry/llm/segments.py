"""Segment-level tokenization, with a per-worker cache to avoid re-encoding repeated segments."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pennantry.llm.memory import BATCH_BYTES
from pennantry.llm.ragged import Ragged, lengths_to_offsets, slice_by_value_count

TOKEN_DTYPE = np.dtype("<u4")
# Limits on the number and byte length of the segments in each worker's token id cache.
MAX_CACHED_SEGMENTS = 600_000
MAX_CACHED_SEGMENT_BYTES = 32
SEGMENTS_PER_BATCH = 2**18
# A tokenizer library's memory overhead per segment in a batch, in equivalent bytes of text.
SEGMENT_OVERHEAD = 64


class SegmentedTexts(NamedTuple):
    """Dictionary-encoded texts: segment indices per text (``numbers``) and ``ids`` per segment."""

    numbers: Ragged
    ids: Ragged

    def counts(self) -> np.ndarray:
        return Ragged(
            self.ids.lengths[self.numbers.values], self.numbers.offsets
        ).sums()

    def tokens(self) -> Ragged:
        counts = self.counts()
        segment_indices = self.numbers.values
        chunks = np.array_split(
            segment_indices, len(segment_indices) // SEGMENTS_PER_BATCH + 1
        )
        return Ragged.of_lengths(
            np.concatenate([self.ids.take(c).values for c in chunks]), counts
        )


class SegmentEncoder:
    """A caching encoder that passes only uncached segments to ``encode_batch``."""

    def __init__(self, encode_batch: Callable[[list[bytes]], Iterable[Sequence[int]]]):
        self._encode_batch = encode_batch
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: Ragged, split_mask: np.ndarray, batch_bytes: int = BATCH_BYTES
    ) -> SegmentedTexts:
        """Split before each byte marked in ``split_mask``, and encode ``batch_bytes`` at a time."""
        offsets = segment_offsets(texts, split_mask)
        segments = Ragged(texts.values, offsets).to_binary().dictionary_encode()
        ids = []
        sizes = Ragged.from_arrow(segments.dictionary).lengths + SEGMENT_OVERHEAD
        for chunk in slice_by_value_count(lengths_to_offsets(sizes), batch_bytes):
            ids += self._look_up(
                segments.dictionary[chunk].to_numpy(zero_copy_only=False)
            )
        return SegmentedTexts(
            Ragged(
                segments.indices.to_numpy(), np.searchsorted(offsets, texts.offsets)
            ),
            Ragged.from_arrow(pa.array(ids, pa.large_binary()), TOKEN_DTYPE),
        )

    def _look_up(self, segments: np.ndarray) -> list[bytes]:
        cache = self._known
        encoded = list(map(cache.get, segments))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        batch = segments[miss_indices].tolist()
        for index, segment, ids in zip(miss_indices, batch, self._encode_batch(batch)):
            encoded[index] = np.asarray(ids, TOKEN_DTYPE).tobytes()
            if (
                len(cache) < MAX_CACHED_SEGMENTS
                and len(segment) <= MAX_CACHED_SEGMENT_BYTES
            ):
                cache[segment] = encoded[index]
        return encoded


def segment_offsets(texts: Ragged, split_mask: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    is_boundary = np.append(split_mask, True)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each byte and the preceding byte into an unsigned 16-bit integer."""
    pairs = data.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    return pairs


def build_byte_pair_mask(strings: Iterable[bytes]) -> np.ndarray:
    """Return a boolean mask of the byte pairs that occur in any of the strings."""
    rows = Ragged.from_arrow(pa.array(strings, pa.binary()))
    mask = np.zeros(2**16, bool)
    mask[np.delete(byte_pairs(rows.values), rows.starts)] = True
    return mask
