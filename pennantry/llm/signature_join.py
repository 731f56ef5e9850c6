"""Find documents that share PartEnum signatures.

There is nearly one signature per word of the corpus, and most belong to a single document. They
are therefore shuffled in packed blocks, at about five bytes each, and only shared signatures are
expanded into rows. The high bits select a bin and the low 32 bits identify the signature within
it; a hash collision only adds a candidate pair.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    monotonically_increasing_id,
    zeroifnull,
)

from pennantry.functions.draws import uniform
from pennantry.llm.partenum import PartEnum
from pennantry.llm.ragged import Ragged, enumerate_rows, iter_text_batches
from pennantry.llm.words import mix_bits
from pennantry.runtime import (
    materialize_as_table,
    rows_per_task,
    get_shuffle_partitions,
)

SIGNATURES_PER_BIN = 2_000_000
MIN_BINS = 64
# A signature in more documents than this is "crowded": it is counted per document, without pairing.
CROWDED_THRESHOLD = 16
# Expected sample count for a signature frequent enough to fill a task on its own.
SAMPLES_PER_TASK = 200
MAX_HOT_SIGNATURES = 1_000_000

SET_SCHEMA = "doc_id long, n_shingles long, digest binary, needed long, signed long, sample array<long>"
BLOCK_SCHEMA = "bin long, codes binary, doc_ids binary"
MATCH_SCHEMA = "doc_id long, other_id long, shared long"


class SignatureMatches(NamedTuple):
    """``sets`` has one row per input row: ``doc_id``, ``n_shingles``, ``digest`` and ``needed``.

    ``shared`` counts the signatures that ``doc_id`` has in common with a higher ``other_id``. Rows
    with a null ``other_id`` count the document's signatures that exceed ``CROWDED_THRESHOLD``.
    """

    sets: DataFrame
    shared: DataFrame


def match_signatures(texts: DataFrame, scheme: PartEnum) -> SignatureMatches:
    """Match signatures in two passes. The first sizes the join and detects hot signatures."""
    spark = texts.sparkSession
    sample_rate = SAMPLES_PER_TASK / rows_per_task(spark)
    sets = materialize_as_table(_compute_set_stats(texts, scheme, sample_rate))
    n_signatures = sets.agg(zeroifnull(F.sum("signed"))).first()[0]
    n_bins = max(
        math.ceil(n_signatures / SIGNATURES_PER_BIN),
        get_shuffle_partitions(spark),
        MIN_BINS,
    )
    blocks = _build_signature_blocks(texts, scheme, n_bins, _find_hot_signatures(sets))
    shared = (
        blocks.repartition(n_bins, "bin")
        .groupBy("bin")
        .applyInArrow(_match_in_bin, MATCH_SCHEMA)
        .groupBy("doc_id", "other_id")
        .agg(F.sum("shared").alias("shared"))
    )
    return SignatureMatches(sets.drop("signed", "sample"), materialize_as_table(shared))


def _compute_set_stats(
    texts: DataFrame, scheme: PartEnum, sample_rate: float
) -> DataFrame:
    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            sets = scheme.shingles(batch["text"])
            signatures, required_matches = scheme.sign(sets)
            is_sampled = np.repeat(np.asarray(batch["sampled"]), signatures.lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.lengths,
                    "digest": [xxhash.xxh3_128_digest(row) for row in sets],
                    "needed": required_matches,
                    "signed": signatures.lengths,
                    "sample": signatures.where(is_sampled).to_lists(),
                }
            )

    is_sampled = uniform(col("doc_id"), monotonically_increasing_id()) < sample_rate
    return texts.withColumn("sampled", is_sampled).mapInArrow(compute_stats, SET_SCHEMA)


def _find_hot_signatures(sets: DataFrame) -> np.ndarray:
    """Find signatures that would skew their bin. This only balances load; links are unaffected."""
    counts = (
        sets.select(explode("sample").alias("signature")).groupBy("signature").count()
    )
    hot = counts.where(col("count") > SAMPLES_PER_TASK / 2)
    return hot.orderBy(desc("count")).limit(MAX_HOT_SIGNATURES).toArrow()[0].to_numpy()


def _build_signature_blocks(
    texts: DataFrame, scheme: PartEnum, n_bins: int, hot: np.ndarray
) -> DataFrame:
    """Pack signatures into one block per batch and bin.

    Hot signatures are known to exceed ``CROWDED_THRESHOLD``, so only their count per document is
    shuffled. The count is stored in ``codes``, under a negative bin id.
    """
    hot = texts.sparkSession.sparkContext.broadcast(np.sort(hot.view(np.uint64)))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            doc_signatures = scheme.sign(scheme.shingles(batch["text"])).signatures
            signatures = doc_signatures.values
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), doc_signatures.lengths)
            if len(hot.value):
                indices = hot.value.searchsorted(signatures)
                is_hot = hot.value.take(indices, mode="clip") == signatures
                hot_doc_ids, counts = np.unique(doc_ids[is_hot], return_counts=True)
                yield _pack_blocks(
                    mix_bits(hot_doc_ids.view(np.uint64)) % n_bins,
                    counts,
                    hot_doc_ids,
                    -n_bins,
                )
                signatures = signatures[~is_hot]
                doc_ids = doc_ids[~is_hot]
            yield _pack_blocks((signatures >> 32) * n_bins >> 32, signatures, doc_ids)

    return texts.where(col("doc_id").isNotNull()).mapInArrow(build_blocks, BLOCK_SCHEMA)


def _pack_blocks(
    bin_ids: np.ndarray, codes: np.ndarray, doc_ids: np.ndarray, first_bin: int = 0
) -> pa.RecordBatch:
    order = np.argsort(
        bin_ids.astype(np.min_scalar_type(bin_ids.max(initial=0))), kind="stable"
    )
    offsets = _run_offsets(bin_ids[order])
    return pa.record_batch(
        {
            "bin": bin_ids[order[offsets[:-1]]].view(np.int64) + first_bin,
            "codes": Ragged(codes.astype(np.uint32)[order], offsets).to_binary(),
            "doc_ids": Ragged(doc_ids[order], offsets).to_binary(),
        }
    )


def _match_in_bin(blocks: pa.Table) -> pa.Table:
    codes = Ragged.from_arrow(blocks["codes"].combine_chunks(), np.uint32).values
    doc_ids = Ragged.from_arrow(blocks["doc_ids"].combine_chunks(), np.int64).values
    if blocks["bin"][0].as_py() < 0:
        null_ids = pa.nulls(len(codes), pa.int64())
        return pa.table(
            {"doc_id": doc_ids, "other_id": null_ids, "shared": codes.astype(np.int64)}
        )
    sorted_keys = np.sort(
        codes.astype(np.uint64) << 32 | np.arange(len(codes), dtype=np.uint64)
    )
    buckets = Ragged(sorted_keys.astype(np.uint32), _run_offsets(sorted_keys >> 32))
    is_crowded = buckets.lengths > CROWDED_THRESHOLD
    crowded_ids = doc_ids[buckets.take(np.flatnonzero(is_crowded)).values]

    small_buckets = buckets.take(np.flatnonzero(~is_crowded & (buckets.lengths > 1)))
    indices, gaps = enumerate_rows(enumerate_rows(small_buckets.lengths)[1])
    pair_ids = (
        doc_ids[small_buckets.values[indices]],
        doc_ids[small_buckets.values[indices - gaps - 1]],
    )
    matches = [
        pa.table({"doc_id": np.minimum(*pair_ids), "other_id": np.maximum(*pair_ids)}),
        pa.table(
            {"doc_id": crowded_ids, "other_id": pa.nulls(len(crowded_ids), pa.int64())}
        ),
    ]
    by_pair = pa.concat_tables(matches).group_by(
        ["doc_id", "other_id"], use_threads=False
    )
    return by_pair.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "shared"}
    )


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, then the end offset of the last."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
