"""Read and write token ids as flat binary files that a training job can memory-map.

    folder/parts/<name>.bin    token ids of the part's documents, 16- or 32-bit little-endian
    folder/parts/<name>.idx    unsigned 64-bit offsets into the ids: 0, then each document's end
    folder/parts/<name>.docs   per document, a signed 64-bit id and an 8-bit validity flag
    folder/manifest/           Parquet, one row per part: name, dtype, sizes and base offsets

Each task attempt writes to unique file names. Spark commits the manifest last, and it lists only
the files of committed attempts. Unlisted files are not part of the dataset, and each run finishes
by deleting the orphaned files from its own attempts.
"""

import math
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from pennantry.llm.frames import prefix_sums
from pennantry.llm.memory import BATCH_BYTES
from pennantry.llm.ragged import Ragged, slice_by_value_count, iter_text_batches
from pennantry.llm.segments import TOKEN_DTYPE
from pennantry.llm.tokenizer import DEFAULT_TOKENIZER, Tokenizer
from pennantry.operators.sizes import iter_table_sizes
from pennantry.runtime import get_shuffle_partitions

OFFSET_DTYPE = np.dtype("<u8")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?")])
PART_SCHEMA = (
    "slice long, number long, name string, dtype string, n_docs long, n_tokens long"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
FILES_PER_PART = 3
# Upper bound on the average bytes of text that one task sorts and encodes.
RANGE_BYTES = 2**28
# Stored prose is rarely compressed by more than this factor.
COMPRESSION_RATIO = 4


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str | PathLike = DEFAULT_TOKENIZER,
    part_tokens: int = 2**28,
) -> DataFrame:
    """Write each tokenized ``text`` plus ``end_id`` in ``doc_id`` order and return the manifest.

    Documents are range-partitioned and sorted, and each task streams its partition into parts
    capped at roughly ``part_tokens``. Prefix sums over the parts give their ``token_base`` and
    ``doc_base``. ``folder`` must be new, and on a shared mount or in a store PyArrow can write to.

    A null or empty text is written as just ``end_id``. Duplicate rows are kept; rows with the same
    id are ordered by text hash, and null ids sort last. Empty input produces an empty manifest.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = Tokenizer(spark, tokenizer)
    dtype = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
    parts_uri = _resolve_parts_uri(spark, folder)
    run_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"], encoder.encode(batch["text"]).append_to_rows(end_id))
            for batch in iter_text_batches(batches)
        )
        task = TaskContext.get()
        for part_number, first_batch in enumerate(encoded):
            part_key = {"slice": task.partitionId(), "number": part_number}
            name = f"{task.partitionId():06d}-{part_number:03d}-{run_id}-{task.taskAttemptId()}"
            remaining = chain([first_batch], encoded)
            sizes = _write_part(f"{parts_uri}/{name}", remaining, dtype, part_tokens)
            yield pa.RecordBatch.from_pylist(
                [{**part_key, "name": name, "dtype": dtype, **sizes}]
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    parts = _range_partition_and_sort(texts).mapInArrow(write_partition, PART_SCHEMA)
    size_columns = {"doc_base": col("n_docs"), "token_base": col("n_tokens")}
    manifest = prefix_sums(parts, ["slice", "number"], size_columns).rows.drop(
        "slice", "number"
    )
    manifest.write.parquet(f"{folder}/manifest")
    manifest = spark.read.parquet(f"{folder}/manifest")
    _remove_failed_attempts(parts_uri, run_id, manifest)
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers, regardless of the dtype on disk.
    """
    parts_uri = _resolve_parts_uri(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            uri = f"{parts_uri}/{part['name']}"
            yield from _read_part(uri, part["dtype"], part["token_base"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    repartitioned = manifest.repartitionByRange(
        get_shuffle_partitions(spark), "token_base"
    )
    return repartitioned.mapInArrow(read_parts, DOCUMENT_SCHEMA)


def open_part(uri: str, dtype: str) -> tuple[np.ndarray, Ragged]:
    """Return a part's documents and token ids, memory-mapped if local and downloaded otherwise."""
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    open_file = pa.memory_map if fs.type_name == "local" else fs.open_input_file

    def read_array(suffix: str, array_dtype: np.dtype | str) -> np.ndarray:
        with open_file(f"{path}.{suffix}") as file:
            return np.frombuffer(file.read_buffer(), array_dtype)

    return read_array("docs", DOCUMENT_DTYPE), Ragged(
        read_array("bin", dtype), read_array("idx", OFFSET_DTYPE).view(np.int64)
    )


def _range_partition_and_sort(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id`` and text hash.

    Spark chooses the partition count unless the data needs more than the configured shuffle
    partitions. Identical rows are salted with their source partition id, which is stable on retry.
    """
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    min_partitions = math.ceil(_estimate_text_bytes(texts) / RANGE_BYTES)
    partition_args = (
        [min_partitions]
        if min_partitions > get_shuffle_partitions(texts.sparkSession)
        else []
    )
    salted = texts.withColumn("origin", spark_partition_id())
    return salted.repartitionByRange(
        *partition_args, *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)


def _estimate_text_bytes(texts: DataFrame) -> int:
    """Estimate text bytes from file sizes to avoid a scan. Scan only if the size is unknown."""
    stored_bytes = sum(iter_table_sizes(texts))
    if stored_bytes < texts.sparkSession._jconf.defaultSizeInBytes():
        return COMPRESSION_RATIO * stored_bytes
    return texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]


def _resolve_parts_uri(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified PyArrow URI, so that tasks resolve the same location as Spark."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/parts")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return re.sub("^s3a:", "s3:", fs.makeQualified(path).toUri().toASCIIString())


def _write_part(
    uri: str, encoded: Iterator[tuple[pa.Array, Ragged]], dtype: str, part_tokens: int
) -> dict[str, int]:
    """Write batches from ``encoded`` until the part reaches ``part_tokens``; return its sizes."""
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    n_docs = n_tokens = 0
    with (
        fs.open_output_stream(f"{path}.bin") as tokens_file,
        fs.open_output_stream(f"{path}.idx") as offsets_file,
        fs.open_output_stream(f"{path}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, OFFSET_DTYPE))
        for doc_ids, tokens in encoded:
            tokens_file.write(tokens.values.astype(dtype))
            offsets_file.write((n_tokens + tokens.offsets[1:]).astype(OFFSET_DTYPE))
            fields = [np.asarray(doc_ids.fill_null(0)), np.asarray(doc_ids.is_valid())]
            docs_file.write(np.rec.fromarrays(fields, DOCUMENT_DTYPE).tobytes())
            n_docs, n_tokens = n_docs + len(tokens), n_tokens + len(tokens.values)
            if n_tokens >= part_tokens:
                break
    return {"n_docs": n_docs, "n_tokens": n_tokens}


def _remove_failed_attempts(parts_uri: str, mark: str, manifest: DataFrame) -> None:
    """Delete orphaned files, but only those whose names contain this run's random id, ``mark``."""
    fs, path = pyarrow.fs.FileSystem.from_uri(parts_uri)
    all_files = fs.get_file_info(pyarrow.fs.FileSelector(path, allow_not_found=True))
    run_files = [file for file in all_files if mark in file.base_name]
    if len(run_files) > FILES_PER_PART * manifest.count():
        committed_names = set(manifest.select("name").toArrow()["name"].to_pylist())
        for file in run_files:
            if file.base_name.rpartition(".")[0] not in committed_names:
                fs.delete_file(file.path)


def _read_part(uri: str, dtype: str, token_base: int) -> Iterator[pa.RecordBatch]:
    documents, tokens = open_part(uri, dtype)
    for batch_slice in slice_by_value_count(
        tokens.offsets, BATCH_BYTES // TOKEN_DTYPE.itemsize
    ):
        offsets = tokens.offsets[batch_slice.start : batch_slice.stop + 1]
        ids = Ragged(
            tokens.values[offsets[0] : offsets[-1]].astype(TOKEN_DTYPE),
            offsets - offsets[0],
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"][batch_slice].copy(),
                    mask=~documents["has_id"][batch_slice],
                ),
                "start": token_base + offsets[:-1],
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }
        )
