"""Utilities for limiting the executor memory overhead of Python tasks."""

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Maximum bytes of text that a task processes at once.
BATCH_BYTES = 2 * 2**20
# Spark ends a batch only after a row exceeds the limit, so leave headroom for that row.
ARROW_BATCH_BYTES = BATCH_BYTES * 3 // 4


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches that this session sends to Python workers.

    By default a batch holds 10,000 texts, or tens of MB. Each task keeps several buffers of that
    size off-heap and in its Python worker, and their memory pools don't shrink. Operators never
    change the session config, so jobs that own their session should call this.
    """
    if spark._jconf.arrowMaxBytesPerBatch() > ARROW_BATCH_BYTES:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def release_freed_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, since workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
