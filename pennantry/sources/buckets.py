"""Read and write Parquet tables bucketed by matchup.

Nearly every job starts by joining or grouping the facts by matchup. Bucketed facts are already
partitioned on that key, so the largest shuffle happens once, at write time. Spark keeps bucketing
metadata only in its catalog, so each directory is registered as an external table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pennantry.operators.skew import split_hot_keys
from pennantry.runtime import external_name, setting

BUCKET_KEY = "matchup_id"
MANAGE_PARTITIONS_CONF = "spark.sql.hive.manageFilesourcePartitions"


def write_bucketed(
    df: DataFrame, path: str, num_buckets: int, partition_by: Sequence[str]
) -> None:
    """Write ``df`` with one task per bucket, except for hot keys, which are not repartitioned."""
    split = split_hot_keys(df, [BUCKET_KEY])
    partitioned_df = split.small.repartition(num_buckets, BUCKET_KEY)
    if split.large is not None:
        partitioned_df = partitioned_df.union(split.large)
    writer = partitioned_df.write.bucketBy(num_buckets, BUCKET_KEY)
    with external_name(df.sparkSession) as table_name:
        writer.sortBy(BUCKET_KEY).saveAsTable(
            table_name, "parquet", partitionBy=partition_by, path=path
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_buckets: int,
    partition_by: Sequence[str],
) -> DataFrame:
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    # The catalog entry is dropped immediately, so partitions must be discovered from storage.
    with external_name(spark) as table_name, setting(
        spark, MANAGE_PARTITIONS_CONF, "false"
    ):
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
            f"CLUSTERED BY ({BUCKET_KEY}) INTO {num_buckets:d} BUCKETS LOCATION :path",
            args={"path": path},
        )
        return spark.table(table_name)
