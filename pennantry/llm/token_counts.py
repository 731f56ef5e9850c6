"""Per-document token counts."""

from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, struct, zeroifnull

from pennantry.llm.frames import with_struct_fields
from pennantry.llm.memory import BATCH_BYTES
from pennantry.llm.ragged import slice_by_bytes
from pennantry.llm.tokenizer import DEFAULT_TOKENIZER, Tokenizer


def count_tokens(
    docs: DataFrame,
    tokenizer: str | PathLike = DEFAULT_TOKENIZER,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, without a shuffle.

    An Arrow UDF splits its input into batches of about ``batch_bytes``, so that many short texts
    and a few long ones need the same memory. Texts are split at boundaries that preserve
    tokenization, the segments are encoded in batches of the same size, and only the counts are
    returned to Spark.

    Each row is counted independently, including duplicates. A null text counts as empty, and empty
    input produces empty output. Other columns pass through unless an output column replaces them.
    """
    encoder = Tokenizer(docs.sparkSession, tokenizer)

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in slice_by_bytes(texts, batch_bytes):
            counts[batch_slice] = encoder.count(texts[batch_slice], batch_bytes)
        return pa.array(counts)

    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return with_struct_fields(
        docs, struct(n_bytes.alias("n_bytes"), n_tokens("text").alias("n_tokens"))
    )
