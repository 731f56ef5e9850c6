"""Encoding and decoding with a SentencePiece BPE model.

The SentencePiece library loads the model, normalizes texts and decodes ids. Encoding uses a prefix
table, whose time and memory scale with the length of a text regardless of its content.
"""

from os import PathLike

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from sentencepiece import SentencePieceProcessor

from pennantry.llm.frames import with_struct_fields
from pennantry.llm.prefix_table import PrefixTable
from pennantry.llm.ragged import Ragged, slice_by_bytes
from pennantry.llm.segments import (
    TOKEN_DTYPE,
    SegmentEncoder,
    byte_pairs,
    build_byte_pair_mask,
)
from pennantry.llm.tokenizer import BroadcastTokenizerFile

DEFAULT_MODEL = "piece_bpe_32k.model"
DECODE_BATCH_SIZE = 2**16


def encode_pieces(
    docs: DataFrame,
    model: str | PathLike = DEFAULT_MODEL,
    begin: bool = True,
    end: bool = True,
) -> DataFrame:
    """Tokenize each full ``text`` as SentencePiece would, adding ``ids`` and ``n_tokens``.

    ``ids`` holds little-endian 32-bit integers. ``begin`` and ``end`` add the model's BOS and EOS
    ids. No shuffle is needed. A model that isn't pure BPE with byte fallback, such as a unigram
    model, raises an error before any task runs.

    A null or empty text yields only the BOS and EOS ids. As in SentencePiece, invalid UTF-8 bytes
    become replacement characters, and merges with equal scores are applied leftmost first.
    Rows are encoded independently, including duplicates, and empty input gives empty output. Other
    columns pass through, and existing columns with an output column's name are replaced.
    """
    file = BroadcastTokenizerFile(docs.sparkSession, model, PieceEncoder)
    file.loaded.check(begin, end)

    @arrow_udf("ids binary, n_tokens long")
    def encode(texts: pa.Array) -> pa.Array:
        batches = (
            file.loaded.encode(texts[chunk], begin, end)
            for chunk in slice_by_bytes(texts)
        )
        fields = ([ids.to_binary(), ids.lengths] for ids in batches)
        names = ["ids", "n_tokens"]
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(arrays, names) for arrays in fields]
        )

    return with_struct_fields(docs, encode("text"))


def decode_pieces(df: DataFrame, model: str | PathLike = DEFAULT_MODEL) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, without a shuffle.

    BOS and EOS ids produce no text, nor do null or empty ``ids``. An out-of-vocabulary id raises an
    error. All rows, including duplicates, and other columns pass through; ``decoded`` is replaced.
    """
    file = BroadcastTokenizerFile(df.sparkSession, model, _load_model)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        texts = []
        for chunk in slice_by_bytes(ids, DECODE_BATCH_SIZE * TOKEN_DTYPE.itemsize):
            batch = [row.tolist() for row in Ragged.from_arrow(ids[chunk], TOKEN_DTYPE)]
            texts += file.loaded.decode(batch, num_threads=1)
        return pa.array(texts, pa.string())

    return with_struct_fields(df, struct(decode("ids").alias("decoded")))


class PieceEncoder:
    """A worker-side encoder that splits texts between characters never adjacent in any piece."""

    def __init__(self, file: bytes):
        self._model = model = _load_model(file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        tokens = [
            token
            for token in range(len(model))
            if not any(check(token) for check in special_checks)
        ]
        self._ids = dict(zip(model.id_to_piece(tokens), tokens))
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        ranks = {piece: -model.get_score(token) for piece, token in self._ids.items()}
        table = PrefixTable(self._ids, ranks, self._spell)
        self._segments = SegmentEncoder(
            lambda batch: (table.encode(seg.decode()) for seg in batch)
        )
        self._safe_pairs = ~build_byte_pair_mask(
            [piece.encode() for piece in self._ids]
        )
        self._safe_pairs.reshape(256, 256)[:, 0x80:0xC0] = False

    def check(self, begin: bool, end: bool) -> None:
        """Validate the prefix table against SentencePiece on a text containing every piece."""
        if begin and self._model.bos_id() < 0 or end and self._model.eos_id() < 0:
            raise ValueError("The model lacks a begin or an end id")
        probe = "".join(self._ids) + "\U0010fffd"
        if self.encode(pa.array([probe])).values.tolist() != self._model.encode(probe):
            raise ValueError(
                "Expected a model that works by merges and byte fallback alone"
            )

    def encode(self, texts: pa.Array, begin: bool = False, end: bool = False) -> Ragged:
        """Return one row of token ids per text."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized = Ragged.from_arrow(
            pa.array(self._model.normalize(raw_texts), pa.large_binary())
        )
        ids = self._segments.encode(
            normalized, self._safe_pairs[byte_pairs(normalized.values)]
        ).tokens()
        ids = ids.prepend_to_rows(self._model.bos_id()) if begin else ids
        return ids.append_to_rows(self._model.eos_id()) if end else ids

    def _spell(self, character: str) -> list[int]:
        return [self._byte_ids[byte] for byte in character.encode()]


def _load_model(file: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=file)
