"""Pack documents into training sequences with little padding and no unnecessary splits."""

from collections.abc import Iterator
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from pennantry.llm.frames import (
    unit_weight,
    prefix_sums,
    restore_row,
    row_struct,
    with_struct_fields,
)
from pennantry.llm.packing_plan import Run, plan_sequences
from pennantry.llm.ragged import (
    Ragged,
    enumerate_rows,
    lengths_to_offsets,
    iter_text_batches,
)
from pennantry.llm.tokenizer import DEFAULT_TOKENIZER, Tokenizer

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_into_pieces(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer: str | PathLike = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    Returns one row per piece: ``doc_id``, 0-based ``piece``, ``start`` offset in the document,
    ``length`` and token ``ids`` as little-endian 32-bit integers. Only a document's first piece
    can be shorter than ``capacity``.

    Null or empty text yields only the end id. Every row is a document, even with a null or
    duplicate id. Empty input produces no pieces. Extra columns are ignored.
    """
    encoder = Tokenizer(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            tokens = encoder.encode(batch["text"]).append_to_rows(end_id)
            num_splits, remainder = np.divmod(tokens.lengths - 1, capacity)
            row_index, piece_index = enumerate_rows(num_splits + 1)
            stop = remainder[row_index] + 1 + piece_index * capacity
            length = np.minimum(stop, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_index),
                    "piece": piece_index.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": Ragged.of_lengths(tokens.values, length).to_binary(),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    The plan is solved as a configuration linear program over the ``length`` histogram, which has
    at most ``capacity`` rows. Pieces and planned slots are both numbered in length order and
    matched by number. All columns are shuffled in that single sort, so drop ``ids`` first if only
    the layout is needed.

    Every row gets its own slot, including duplicates. Pieces of equal length are ordered by a hash
    of all columns, so the result is deterministic. Lengths must be between 1 and ``capacity``.
    Empty input produces empty output. Output columns overwrite existing columns of the same name.
    """
    keyed = pieces.select(row_struct(), "length", xxhash64("*").alias("draw"))
    numbered = prefix_sums(keyed, ["length", "draw"], {"number": unit_weight()}).rows
    histogram = dict(numbered.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    plan = plan_sequences(histogram, capacity)
    slots_bc = pieces.sparkSession.sparkContext.broadcast(_build_slot_table(plan.runs))

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        length, count, offset, first_sequence, num_sequences = slots_bc.value
        slot_starts = lengths_to_offsets(count * num_sequences)
        slot = np.searchsorted(slot_starts, row_numbers.to_numpy(), "right") - 1
        sequence_index, piece_index = np.divmod(
            row_numbers.to_numpy() - slot_starts[slot], count[slot]
        )
        fields = [
            first_sequence[slot] + sequence_index,
            offset[slot] + piece_index * length[slot],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return restore_row(
        with_struct_fields(numbered, assign_slots("number")), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _build_slot_table(runs: list[Run]) -> np.ndarray:
    """Return slot arrays sorted by length: length, count, offset, first sequence, sequence count."""
    slots, first_sequence = [], 0
    for run in runs:
        offset = 0
        for length, count in run.pieces:
            slots.append((length, count, offset, first_sequence, run.sequences))
            offset += length * count
        first_sequence += run.sequences
    return np.array(sorted(slots), np.int64).reshape(-1, 5).T
