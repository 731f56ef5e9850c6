"""Spark session configuration and temporary storage."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_CONF = "spark.pennantry.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
OPEN_FILES_PER_TASK = 64
MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
# Smaller scan partitions would produce shuffle blocks that are too small to compress well.
SHARES_PER_SCAN = 4

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # These three reduce the overhead of building and compiling many short queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Table paths owned by each active ``temporary_tables`` scope, innermost first.
_temp_table_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "temporary_tables", default=()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("pennantry")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per group for a single task; larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's part of the folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder, which goes when Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="pennantry-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize ``rows`` as Parquet so the optimizer plans with their actual size.

    A checkpoint inherits its plan's size estimate. That can prevent a small result from being
    broadcast, and iterative self-joins square it until planning takes longer than execution.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "step")
    rows.write.parquet(path)
    if scopes := _temp_table_scopes.get()[1 if lasting else 0 :]:
        scopes[0].append(path)
    return spark.read.schema(rows.schema).parquet(path)


def ensure_repeatable_reads(rows: DataFrame) -> DataFrame:
    """Materialize non-file sources, such as a live database, so every scan sees the same rows."""
    return rows if rows.inputFiles() else materialize_as_table(rows)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this scope on exit.

    Tables marked ``lasting`` belong to the enclosing scope instead, and are kept if there is none.
    """
    token = _temp_table_scopes.set((table_paths := [], *_temp_table_scopes.get()))
    try:
        yield
    finally:
        _temp_table_scopes.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, table_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def external_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name, then drop the table on exit, keeping its files."""
    table_name = f"pennantry_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark configuration value."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def concurrent_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output file writers. Intended for narrow rows.

    Spark would otherwise sort each task's rows by output partition first and spill to disk.
    """
    return setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES_PER_TASK)
    )


def limit_scan_partition_size(
    spark: SparkSession, num_tasks: int
) -> AbstractContextManager[None]:
    """Temporarily limit scan partition size for files holding ``num_tasks`` tasks' worth of rows.

    Spark sizes scans by stored bytes, so one task may read tens of millions of narrow rows. Before
    a shuffle into many partitions, it would buffer them all to sort by partition ID, and spill.
    """
    min_partitions = int(
        spark.conf.get(MIN_SCAN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    return setting(
        spark,
        MIN_SCAN_PARTITIONS_CONF,
        str(max(min_partitions, math.ceil(num_tasks / SHARES_PER_SCAN))),
    )
