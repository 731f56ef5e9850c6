"""Find where a text can be split without changing a byte-level tokenizer's token ids.

The pre-tokenizer splits text into words: runs of letters, digits or other symbols, each with its
leading space, with English contractions split off. A token never spans two words, or a byte pair
that does not occur in any vocabulary entry.
"""

import numpy as np
import tokenizers

from pennantry.llm.ragged import Ragged
from pennantry.llm.segments import byte_pairs, build_byte_pair_mask, segment_offsets

# Segments longer than this many bytes after the ASCII fast path get a full split point search.
LONG_SEGMENT = 256
WINDOW_BYTES = 2**18
UNCLASSED, LETTER, DIGIT, SIGN, APOSTROPHE, SPACE, BROKEN = range(7)
# A character takes the class of the probe that the pre-tokenizer groups it with.
CLASS_PROBES = {LETTER: "a", DIGIT: "1", SIGN: "!"}
# Multi-letter contractions in the pre-tokenizer's split pattern.
CONTRACTIONS = [b"'re", b"'ve", b"'ll"]
ESCAPED_BYTES = slice(0xDC80, 0xDD00)


class SafeSplitFinder:
    """Find safe split points for a tokenizer, probing it lazily for each character's class."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._classes = np.zeros(0x110000, np.uint8)
        self._classes[ord("'")], self._classes[ESCAPED_BYTES] = APOSTROPHE, BROKEN
        special_tokens = tokenizer.get_added_tokens_decoder().values()
        self._in_special_token = build_byte_pair_mask(
            [token.content.encode() for token in special_tokens]
        )
        self._may_merge = _mergeable_pairs(tokenizer)

    def find(self, texts: Ragged) -> np.ndarray:
        """Return a mask that is true for each byte the text can be split before."""
        split_mask = _find_ascii_split_points(texts.values)
        offsets = segment_offsets(texts, split_mask)
        for segment in np.flatnonzero(np.diff(offsets) > LONG_SEGMENT):
            segment_start, segment_stop = offsets[segment : segment + 2]
            for start in range(segment_start, segment_stop, WINDOW_BYTES):
                window = texts.values[start : min(start + WINDOW_BYTES, segment_stop)]
                split_mask[start + self._by_class(window)] = True
        return split_mask

    def _by_class(self, data: np.ndarray) -> np.ndarray:
        text = data.tobytes().decode(errors="surrogateescape")
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        classes = self._classify(points)
        byte_widths = np.where(
            classes == BROKEN, 1, np.digitize(points, [0, 0x80, 0x800, 0x10000])
        )
        positions = np.cumsum(byte_widths[:-1])
        pairs = byte_pairs(data)[positions]
        left = classes[:-1]
        right = classes[1:]
        continues_word = (left == SIGN) & (right == APOSTROPHE) | (right == BROKEN)
        is_boundary = np.where(left == right, ~self._may_merge[pairs], ~continues_word)
        return positions[(left <= SIGN) & is_boundary & ~self._in_special_token[pairs]]

    def _classify(self, points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            points[self._classes[points] == UNCLASSED]
        ).tolist():
            words = {
                kind: self._split(probe + chr(code_point))
                for kind, probe in CLASS_PROBES.items()
            }
            self._classes[code_point] = next(
                (kind for kind in words if len(words[kind]) == 1), SPACE
            )
        return self._classes[points]


def byte_alphabet() -> str:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to U+0100 and up."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    )


def follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is guaranteed not to be whitespace.

    In UTF-8, all non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    """
    prev_bytes = data[positions - 1]
    is_non_whitespace = prev_bytes > 0x20
    multibyte = np.flatnonzero(prev_bytes >= 0x80)
    second_last, third_last = (
        data.take(positions[multibyte] - offset, mode="clip") for offset in (2, 3)
    )
    is_non_whitespace[multibyte] = (second_last != 0xC2) & (
        (third_last < 0xE1) | (third_last > 0xE3)
    )
    return is_non_whitespace


def is_plain_byte_bpe(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether the model is merge-only BPE covering every UTF-8 byte, so words can be split."""
    model = tokenizer.model
    unsupported_options = (
        "ignore_merges",
        "fuse_unk",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    utf8_alphabet = byte_alphabet()[:0xC0] + byte_alphabet()[0xC2:0xF5]
    return (
        isinstance(model, tokenizers.models.BPE)
        and not any(getattr(model, name) for name in unsupported_options)
        and None not in map(model.token_to_id, utf8_alphabet)
    )


def _mergeable_pairs(tokenizer: tokenizers.Tokenizer) -> np.ndarray:
    if not is_plain_byte_bpe(tokenizer):
        return np.ones(2**16, bool)
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
    decoded_tokens = (token.translate(char_to_byte) for token in tokenizer.get_vocab())
    return build_byte_pair_mask(
        [
            *CONTRACTIONS,
            *(token.encode("latin-1", "replace") for token in decoded_tokens),
        ]
    )


def _find_ascii_split_points(data: np.ndarray) -> np.ndarray:
    """Mark splits before whitespace that follows a word, and between a letter and a period or comma.

    Also mark a split after a single newline between two words.
    """
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    spaces = spaces[follows_non_whitespace(data, spaces)]
    line_starts = spaces[data[spaces] == ord("\n")] + 1
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    split_mask = np.zeros(len(data), bool)
    for positions in (
        spaces,
        line_starts[_is_letter(data, line_starts)],
        punctuation[_is_letter(data, punctuation - 1)],
    ):
        split_mask[positions] = True
    return split_mask


def _is_letter(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    lower = data.take(positions, mode="clip") | 0x20
    return (lower >= ord("a")) & (lower <= ord("z"))
