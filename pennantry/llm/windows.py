"""Encode long spans with no safe split boundary, such as genomes, in overlapping windows.

A token sequence is a valid BPE output if and only if every adjacent pair is (Berglund and van der
Merwe, 2023), and the split pattern looks only a few characters ahead. Two windows can therefore be
stitched together if the second starts at a token of the first and reproduces the tokens from there.
"""

import numpy as np
import tokenizers

from pennantry.llm.ragged import lengths_to_offsets
from pennantry.llm.segments import TOKEN_DTYPE

WINDOW_BYTES = 2**16
# Minimum byte overlap of adjacent windows. Their tokens must match over the first half of it.
OVERLAP_FRACTION = 1 / 8
# If two windows can't be stitched, encoding restarts with the window size multiplied by this.
WINDOW_GROWTH_FACTOR = 4


class WindowEncoder:
    """Sliding-window encoder for byte-level tokenizers that only apply BPE merges."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._widths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._widths[token_id] = len(added_token.content.encode())

    def encode(self, text: str, window_bytes: int = WINDOW_BYTES) -> np.ndarray:
        """Return the same token ids as encoding the full text in one call."""
        data = np.frombuffer(text.encode(), np.uint8)
        while (ids := self._join_windows(data, window_bytes)) is None:
            window_bytes *= WINDOW_GROWTH_FACTOR
        return ids

    def _join_windows(
        self, remaining: np.ndarray, window_bytes: int
    ) -> np.ndarray | None:
        chunks = []
        ids = self._encode_window(remaining[:window_bytes])
        overlap = OVERLAP_FRACTION * window_bytes
        while len(remaining) > window_bytes:
            starts = lengths_to_offsets(self._widths[ids])[:-1]
            is_char_boundary = remaining[starts] & 0xC0 != 0x80
            split_points = starts[
                is_char_boundary
                & (overlap <= starts)
                & (starts <= window_bytes - overlap)
            ]
            if not len(split_points):
                return None
            match_start, match_stop = starts.searchsorted(
                [split_points[-1], split_points[-1] + overlap / 2]
            )
            remaining = remaining[split_points[-1] :]
            next_ids = self._encode_window(remaining[:window_bytes])
            if not np.array_equal(
                ids[match_start:match_stop], next_ids[: match_stop - match_start]
            ):
                return None
            chunks.append(ids[:match_start])
            ids = next_ids
        return np.concatenate([*chunks, ids])

    def _encode_window(self, data: np.ndarray) -> np.ndarray:
        """Encode one window, leaving a truncated trailing UTF-8 character to the next window."""
        text = data.tobytes().decode(errors="ignore")
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_DTYPE)
