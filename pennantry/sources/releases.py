"""Atomic publishing of Parquet tables.

A job writes its tables to a new numbered directory and commits by writing a manifest. Readers use
the latest directory with a manifest, so a failed job leaves the previous release active until a
rerun supersedes it. Nothing is overwritten or deleted. Concurrent writers to the same output
directory are not supported.

    output/release=000002/manifest.json
    output/release=000002/table=<name>/
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pennantry.runtime import new_scratch_folder
from pennantry.sources.buckets import BUCKET_KEY, read_bucketed, write_bucketed

PREFIX = "release="
MANIFEST = "manifest.json"


@dataclass
class Release:
    """A set of tables written together. ``notes["buckets"]`` enables bucketing by matchup."""

    spark: SparkSession
    path: str
    number: int
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    partitions: dict[str, list[str]] = field(default_factory=dict)

    def location(self, table: str) -> str:
        return f"{self.path}/table={table}"

    def read(self, table: str) -> DataFrame:
        if table not in self.schemas:
            raise LookupError(
                f"{self.path} has no table {table}, only {sorted(self.schemas)}"
            )
        schema = StructType.fromJson(self.schemas[table])
        path = self.location(table)
        if num_buckets := self._buckets(schema):
            df = read_bucketed(
                self.spark, path, schema, num_buckets, self.partitions.get(table, [])
            )
        else:
            df = self.spark.read.schema(schema).parquet(path)
        return df.select(schema.names)

    def write(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Write the tables as concurrent Spark jobs so small ones don't leave the cluster idle.

        ``partition_by`` applies only to tables that contain all of its columns.
        """

        def write_table(table: str) -> None:
            df = tables[table]
            partition_columns = (
                list(partition_by) if set(partition_by) <= set(df.columns) else []
            )
            if num_buckets := self._buckets(df.schema):
                write_bucketed(df, self.location(table), num_buckets, partition_columns)
            else:
                df.write.partitionBy(partition_columns).parquet(self.location(table))
            self.schemas[table], self.partitions[table] = (
                df.schema.jsonValue(),
                partition_columns,
            )

        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_table), table)
                for table in tables
            ]
        for future in futures:
            future.result()

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an unbucketed table already written in this draft."""
        df = df.select(StructType.fromJson(self.schemas[table]).names)
        df.write.parquet(self.location(table), "append", self.partitions[table])

    def _buckets(self, schema: StructType) -> int | None:
        return self.notes.get("buckets") if BUCKET_KEY in schema.names else None


class ReleaseStore:
    """Manages the releases in an output directory on any file system Spark can write to.

    The directory is listed once. Later lookups probe forward from the highest known release
    number, so streaming jobs don't slow down as releases accumulate.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path(str(folder))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.folder = self._files.makeQualified(root).toString()
        self._highest = 0

    def get(self, number: int) -> Release | None:
        """Return the release with the given number, or None if it was not published."""
        manifest_path = self._path(self._release_path(number), MANIFEST)
        if not self._files.exists(manifest_path):
            return None
        with closing(self._files.open(manifest_path)) as stream:
            manifest = json.loads(stream.readAllBytes())
        return Release(self.spark, self._release_path(number), number, **manifest)

    def newest_first(self) -> Iterator[Release]:
        return filter(None, map(self.get, sorted(self._numbers(), reverse=True)))

    def latest(self) -> Release | None:
        return self.get(self._highest_number()) or next(self.newest_first(), None)

    @contextmanager
    def draft(self, **notes: Any) -> Iterator[Release]:
        """Yield a new release to write tables to, and publish it if the block succeeds."""
        number = self._highest_number() + 1
        release = Release(self.spark, self._release_path(number), number, notes=notes)
        yield release
        pending_path = self._path(release.path, f"{MANIFEST}.pending")
        manifest = {
            "schemas": release.schemas,
            "partitions": release.partitions,
            "notes": notes,
        }
        with closing(self._files.create(pending_path, False)) as stream:
            stream.write(json.dumps(manifest).encode())
        if not self._files.rename(pending_path, self._path(release.path, MANIFEST)):
            raise OSError(f"Could not publish {release.path}")

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Sequence[str] = (),
        **notes: Any,
    ) -> Release:
        with self.draft(**notes) as release:
            release.write(tables, partition_by)
        return release

    def read_together(self, table: str, releases: Sequence[Release]) -> DataFrame:
        """Read a table from multiple releases in one scan, adding a ``release`` number column."""
        schema = StructType.fromJson(releases[0].schemas[table]).add(
            "release", "integer"
        )
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(
            *(release.location(table) for release in releases)
        ).select(schema.names)

    def stored_bytes(self, release: Release) -> int:
        return self._files.getContentSummary(self._path(release.path)).getLength()

    def _release_path(self, number: int) -> str:
        return f"{self.folder}/{PREFIX}{number:06d}"

    def _highest_number(self) -> int:
        def is_used(number: int) -> bool:
            return self._files.exists(self._path(self._release_path(number)))

        if not is_used(self._highest):
            self._highest = max(self._numbers(), default=0)
        while is_used(self._highest + 1):
            self._highest += 1
        return self._highest

    def _numbers(self) -> list[int]:
        """List the release numbers in use, including those of abandoned drafts."""
        statuses = self._files.globStatus(self._path(self.folder, f"{PREFIX}*")) or []
        suffixes = (
            status.getPath().getName().removeprefix(PREFIX) for status in statuses
        )
        return [int(suffix) for suffix in suffixes if suffix.isdigit()]


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if set, or a new shared scratch path for an ad hoc run."""
    return str(output) if output else new_scratch_folder(spark, job_name)
