"""Merge-on-read upserts on plain Parquet.

An upsert publishes only the new rows and the keys they replace, so its cost scales with the size
of the change. Reads filter out rows superseded by a later release.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64

from pennantry.operators.sizes import materialize_with_broadcast_hint
from pennantry.operators.skew import join_group_values
from pennantry.runtime import materialize
from pennantry.sources.releases import Release, ReleaseStore


class KeyedTable:
    """A Parquet table that supports upserts by key. A key may have multiple rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        max_layers: int = 16,
    ):
        self.releases = ReleaseStore(spark, folder)
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.max_layers = max_layers

    def exists(self) -> bool:
        return self.releases.latest() is not None

    def note(self, name: str) -> Any:
        """Return the metadata value the last ``replace`` stored under ``name``, or None."""
        latest = self.releases.latest()
        return latest.notes.get(name) if latest else None

    def read(
        self,
        key_filter: Column | None = None,
        only: DataFrame | None = None,
        prune: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``key_filter`` and the keys in ``only``.

        Both filters apply before the layers are joined, so the join cost scales with the selected
        rows. A filter on a partition column enables partition pruning. ``prune`` is a scan-time
        filter that drops rows that cannot match ``only``.
        """

        def apply_filters(rows: DataFrame) -> DataFrame:
            rows = prune(rows if key_filter is None else rows.where(key_filter))
            return (
                rows
                if only is None
                else join_group_values(rows, only, self.keys, "left_semi")
            )

        layers = self.layers()
        if not layers:
            raise FileNotFoundError(f"Nothing is published in {self.releases.folder}")
        return self._combine(layers, apply_filters)

    def append(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Append ``rows``. Like ``replace``, but keeps all existing rows."""
        return self.replace(rows, scope=rows.limit(0), **notes)

    def synchronize(self, rows: DataFrame, group_keys: Sequence[str]) -> None:
        """Update the table to match ``rows`` exactly, replacing only the groups that changed.

        Change detection only scans both sides and compares checksums by ``group_keys``, a subset
        of the key columns.
        """
        if not self.exists():
            self.replace(rows)
            return
        stored_df = self.read()
        checksum = xxhash64(*rows.columns, *map(isnull, rows.columns)).cast(
            "decimal(20)"
        )
        changed_groups = materialize_with_broadcast_hint(
            rows.select(*group_keys, checksum.alias("difference"))
            .union(stored_df.select(*group_keys, -checksum))
            .groupBy(*group_keys)
            .agg(F.sum("difference").alias("difference"))
            .where(col("difference") != 0)
            .select(*group_keys)
        )
        if not changed_groups.isEmpty():
            new_df, old_df = (
                join_group_values(df, changed_groups, group_keys, "left_semi")
                for df in (rows, stored_df)
            )
            new_df = materialize(new_df)
            self.replace(new_df, scope=new_df.unionByName(old_df))

    def replace(
        self, rows: DataFrame, scope: DataFrame | None = None, **notes: Any
    ) -> DataFrame:
        """Atomically upsert ``rows``, replacing all existing rows with the same keys.

        If given, ``scope`` lists every key to replace; those absent from ``rows`` are deleted.
        Returns the new rows, read back from storage.
        """
        layers = self.layers()
        parent_number = layers[0].number if layers else None
        if len(layers) >= self.max_layers:
            parent_number = self._fold(layers).number
        with self.releases.draft(builds_on=parent_number, **notes) as release:
            release.write({"rows": rows}, self.partition_by)
            stored_df = release.read("rows")
            if parent_number:
                replaced_keys = (
                    (stored_df if scope is None else scope).select(self.keys).distinct()
                )
                release.write({"keys": replaced_keys})
        return stored_df

    def layers(self) -> list[Release]:
        """Return the releases that make up the table, newest first. All others are obsolete."""
        layers, release = [], self.releases.latest()
        while release:
            layers.append(release)
            parent_number = release.notes["builds_on"]
            release = self.releases.get(parent_number) if parent_number else None
            if parent_number and not release:
                raise FileNotFoundError(
                    f"{layers[-1].path} needs release {parent_number}, which is gone"
                )
        return layers

    def _combine(
        self,
        layers: Sequence[Release],
        apply_filters: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if len(layers) == 1:
            return apply_filters(layers[0].read("rows"))
        rows = apply_filters(self.releases.read_together("rows", layers)).alias(
            "stored"
        )
        replaced_keys = apply_filters(
            self.releases.read_together("keys", layers[:-1])
        ).alias("later")
        keys_match = [
            col(f"stored.{key}").eqNullSafe(col(f"later.{key}")) for key in self.keys
        ]
        is_older = col("stored.release") < col("later.release")
        return rows.join(replaced_keys, [*keys_match, is_older], "left_anti").drop(
            "release"
        )

    def _fold(self, layers: Sequence[Release]) -> Release:
        """Compact the newer layers into a single release.

        An older layer is included only if it is no larger than the newer ones combined, so a
        stream of small changes doesn't repeatedly rewrite a large table.
        """
        sizes = [self.releases.stored_bytes(layer) for layer in layers]
        num_to_compact = len(layers) // 2 + 1
        while num_to_compact < len(layers) and sizes[num_to_compact] <= sum(
            sizes[:num_to_compact]
        ):
            num_to_compact += 1
        layers_to_compact = layers[:num_to_compact]
        notes = {
            **layers_to_compact[0].notes,
            "builds_on": layers_to_compact[-1].notes["builds_on"],
        }
        with self.releases.draft(**notes) as release:
            release.write({"rows": self._combine(layers_to_compact)}, self.partition_by)
            if notes["builds_on"]:
                replaced_keys = self.releases.read_together(
                    "keys", layers_to_compact
                ).drop("release")
                release.write({"keys": replaced_keys.distinct()})
        return release
