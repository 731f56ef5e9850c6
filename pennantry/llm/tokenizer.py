"""Batch tokenization with Hugging Face and SentencePiece tokenizers.

Most tokenizers never merge two words into one token. Texts are split at these safe boundaries, and
the backend encodes each distinct segment once. This produces the same ids as encoding the full
text, but is several times faster and uses less memory.

For byte-level tokenizers, text in any script is split. A long span without a safe boundary, such as
repeated digits or whitespace, is encoded in windows, which grow only if two can't be stitched
together. Text is split at spaces for SentencePiece models, and not at all for other tokenizers.
A backend uses up to 150 bytes of memory per byte of unsplit input.
"""

import codecs
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import groupby
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from pennantry.llm.boundaries import (
    SafeSplitFinder,
    byte_alphabet,
    follows_non_whitespace,
    is_plain_byte_bpe,
)
from pennantry.llm.memory import BATCH_BYTES, release_freed_memory
from pennantry.llm.ragged import Ragged
from pennantry.llm.segments import SegmentedTexts, SegmentEncoder
from pennantry.llm.windows import WINDOW_BYTES, WindowEncoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# UTF-8 Latin or Cyrillic letters with an optional leading space. Pre-tokenization never splits these.
PLAIN_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]|\xC3[^\x97\xB7]|[\xC4-\xC8\xD0\xD1].){1,64}"
)

Loaded = TypeVar("Loaded")


class BroadcastTokenizerFile(Generic[Loaded]):
    """A small file (a few MB) that is broadcast and loaded once per worker.

    Relative paths are resolved against the TOKENIZER_DIR environment variable, if set.
    """

    def __init__(
        self,
        spark: SparkSession,
        file: str | os.PathLike,
        load: Callable[[bytes], Loaded],
    ):
        self._load = load
        content = Path(os.environ.get("TOKENIZER_DIR", ""), file).read_bytes()
        # Workers reuse broadcast values across tasks, so this dict also caches the loaded object.
        self._state = spark.sparkContext.broadcast({"content": content})

    @property
    def loaded(self) -> Loaded:
        state = self._state.value
        if "loaded" not in state:
            state["loaded"] = self._load(state["content"])
            release_freed_memory()
        return state["loaded"]


class Tokenizer:
    """A tokenizer for Spark tasks, loaded from Hugging Face ``.json`` or SentencePiece ``.model``.

    No special tokens are added, and texts are not truncated or padded. Special token strings
    inside a text get the backend's default handling.
    """

    def __init__(
        self, spark: SparkSession, file: str | os.PathLike = DEFAULT_TOKENIZER
    ):
        backends = {".json": _HuggingFaceBackend, ".model": _SentencePieceBackend}
        if Path(file).suffix not in backends:
            raise ValueError(f"Expected a tokenizer's .json or .model file, not {file}")
        self._file = BroadcastTokenizerFile(spark, file, backends[Path(file).suffix])

    @property
    def vocabulary_size(self) -> int:
        return self._file.loaded.size

    def encode(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Ragged:
        """Return one row of token ids per text. A null text yields an empty row."""
        return self._encode_segments(texts, batch_bytes).tokens()

    def count(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Return the token count of each text without materializing its id sequence."""
        return self._encode_segments(texts, batch_bytes).counts()

    def _encode_segments(self, texts: pa.Array, batch_bytes: int) -> SegmentedTexts:
        backend = self._file.loaded
        return backend.segments.encode(
            *backend.cut(Ragged.from_arrow(texts)), batch_bytes
        )


class _HuggingFaceBackend:
    """Backend that splits texts only for byte-level tokenizers with the standard split pattern."""

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = model = tokenizers.Tokenizer.from_buffer(content)
        model.no_truncation()
        model.no_padding()
        self.size = model.get_vocab_size()
        added_tokens = model.get_added_tokens_decoder().values()
        self.keeps_words_apart = (
            model.normalizer is None
            and isinstance(model.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and model.pre_tokenizer.use_regex
            and not model.pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or token.lstrip or token.single_word
                for token in added_tokens
            )
            and all(
                re.fullmatch(r"[<\[][^ \n.,]*", token.content) for token in added_tokens
            )
        )
        self.boundaries = SafeSplitFinder(model) if self.keeps_words_apart else None
        self.has_windows = self.keeps_words_apart and is_plain_byte_bpe(model)
        self.merge = model.model.tokenize
        self.alphabet = byte_alphabet()
        self.segments = SegmentEncoder(self._encode_batch)

    def cut(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        if not self.keeps_words_apart:
            return texts, np.zeros(len(texts.values), bool)
        return texts, self.boundaries.find(texts)

    @cached_property
    def _windows(self) -> WindowEncoder:
        return WindowEncoder(self.model)

    def _encode_batch(self, segments: list[bytes]) -> Iterator[Sequence[int]]:
        for is_long, group in groupby(
            segments, lambda segment: len(segment) > WINDOW_BYTES
        ):
            if is_long and self.has_windows:
                yield from map(self._windows.encode, _decode_segments(group))
            else:
                yield from self._encode_whole(list(group))

    def _encode_whole(self, segments: list[bytes]) -> Iterator[list[int]]:
        """Encode without windowing. Plain words skip pre-tokenization, which dominates runtime."""
        plain_mask = [
            self.keeps_words_apart and bool(PLAIN_WORD_PATTERN.fullmatch(segment))
            for segment in segments
        ]
        fallback_texts = _decode_segments(
            segment for segment, is_plain in zip(segments, plain_mask) if not is_plain
        )
        encodings = iter(
            self.model.encode_batch_fast(fallback_texts, add_special_tokens=False)
        )
        for segment, is_plain in zip(segments, plain_mask):
            if is_plain:
                byte_level_text = codecs.charmap_decode(segment, None, self.alphabet)[0]
                yield [token.id for token in self.merge(byte_level_text)]
            else:
                yield next(encodings).ids


class _SentencePieceBackend:
    """Backend that splits texts only if the model doesn't normalize and no piece spans two words."""

    def __init__(self, content: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = model.get_piece_size()
        pieces = model.id_to_piece(list(range(self.size)))
        self.keeps_words_apart = model.normalize(" a  \xa0") == "▁▁a▁▁\xa0" and not any(
            "▁" in piece.lstrip("▁") for piece in pieces
        )
        self.segments = SegmentEncoder(self._encode_batch)

    def cut(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Split at interior spaces that follow a word, dropping them since the model prepends one."""
        is_inner_space = (texts.values == ord(" ")) & self.keeps_words_apart
        is_inner_space[texts.starts] = is_inner_space[texts.starts - 1] = False
        spaces = np.flatnonzero(is_inner_space)
        spaces = spaces[follows_non_whitespace(texts.values, spaces)]
        offsets = texts.offsets - np.searchsorted(spaces, texts.offsets)
        is_boundary = np.zeros(offsets[-1], bool)
        is_boundary[spaces - np.arange(len(spaces))] = True
        return Ragged(np.delete(texts.values, spaces), offsets), is_boundary

    def _encode_batch(self, segments: list[bytes]) -> list[list[int]]:
        return self.model.encode(_decode_segments(segments), num_threads=1)


def _decode_segments(segments: Iterable[bytes]) -> list[str]:
    return [segment.decode(errors="replace") for segment in segments]
