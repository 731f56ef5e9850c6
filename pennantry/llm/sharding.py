"""Size-balanced sharding that keeps groups of rows, such as identical texts, in the same shard."""

import math
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    octet_length,
    sha2,
    unhex,
    zeroifnull,
)

from pennantry.llm.frames import (
    PrefixSums,
    unit_weight,
    prefix_sums,
    restore_row,
    row_struct,
    with_struct_fields,
)

Result = TypeVar("Result")


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def text_group_key() -> Column:
    """Return a hash key that groups identical texts and sorts the corpus pseudorandomly."""
    return unhex(sha2("text", 256))


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous position within its shard.

    Rows are ordered by ``group`` and ``doc_id``, and split at group boundaries to minimize the
    largest shard. That capacity is found by binary search with a greedy feasibility check. Among
    feasible splits, the one nearest an even share of the remaining size is chosen. ``size`` and
    ``group`` default to ``text_size`` and ``text_group_key``. All columns go through a single sort,
    so drop the texts and pass ``size`` and ``group`` if only the layout is needed.

    Null texts form one group, and a null size counts as 0. Duplicate rows each get a slot. A shard
    may be empty if there are few groups or one is much larger than the rest, and all are empty for
    empty input. Existing columns with an output column's name are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = docs.select(
        row_struct(),
        "doc_id",
        zeroifnull(text_size() if size is None else size).cast("long").alias("size"),
        (text_group_key() if group is None else group).alias("group"),
    )
    numbered = prefix_sums(keyed, ["group", "doc_id"], {"number": unit_weight()}).rows
    groups = numbered.groupBy("group").agg(
        F.min("number").alias("first"), F.sum("size").alias("size")
    )
    group_offsets = prefix_sums(
        groups.drop("group"), ["first"], {"rank": unit_weight(), "start": col("size")}
    )
    start_rows = _find_shard_start_rows(
        _PagedGroupOffsets(group_offsets, shards), shards
    )

    @arrow_udf("shard int, slot long")
    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        shard = np.searchsorted(start_rows, row_numbers.to_numpy(), "right") - 1
        fields = [shard.astype(np.int32), row_numbers.to_numpy() - start_rows[shard]]
        return pa.StructArray.from_arrays(fields, ["shard", "slot"])

    return restore_row(
        with_struct_fields(numbered, assign_slots("number")), "shard", "slot"
    )


def write_shards(docs: DataFrame, shards: int, folder: str) -> None:
    """Write the rows as Parquet under a new ``folder``, partitioned by shard."""
    sharded = assign_shards(docs, shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(folder)


class _PagedGroupOffsets:
    """Group start offsets, fetched to the driver in pages on demand.

    The page index holds about ``sqrt(groups * shards)`` offsets, as does one page per shard in
    total. The remaining offsets are never collected.
    """

    def __init__(self, groups: PrefixSums, shards: int):
        self.total = groups.totals["start"]
        self.largest = groups.rows.agg(zeroifnull(F.max("size"))).first()[0]
        self._groups = groups.rows
        self._page_size = max(1, math.isqrt(groups.totals["rank"] // shards))
        index = self._fetch(col("rank") % self._page_size == 0)
        self._page_starts = np.append(index["start"].to_numpy(), self.total)
        self._pages: dict[int, np.ndarray] = {}
        self._missing: set[int] = set()

    def around(self, offset: int) -> tuple[int, int]:
        """Return the floor and ceiling group boundaries of an offset. Call within ``settle``."""
        offset = min(max(offset, 0), self.total)
        page = int(self._page_starts.searchsorted(offset, "right")) - 1
        if page not in self._pages:
            if self._page_starts[page] != offset:
                self._missing.add(page)
            return offset, offset
        starts = self._pages[page]
        before = starts.searchsorted(offset, "right") - 1
        after = starts.searchsorted(offset)
        return int(starts[before]), int(starts[after])

    def settle(self, search: Callable[..., Result], *args: object) -> Result:
        """Rerun a search until it has no page misses, fetching missed pages in one job per run."""
        while True:
            result = search(self, *args)
            if not self._missing:
                return result
            rows = self._fetch(floor(col("rank") / self._page_size).isin(self._missing))
            pages = rows["rank"].to_numpy() // self._page_size
            starts = rows["start"].to_numpy()
            while self._missing:
                page = self._missing.pop()
                page_offsets = starts[slice(*pages.searchsorted([page, page + 1]))]
                self._pages[page] = np.append(page_offsets, self._page_starts[page + 1])

    def first_rows(self, splits: list[int]) -> np.ndarray:
        """Return the first row number after each split, or the int64 maximum if there is none."""
        split_groups = self._groups.where(col("start").isin(splits))
        row_numbers = dict(split_groups.groupBy("start").agg(F.min("first")).collect())
        return np.array(
            [row_numbers.get(split, np.iinfo(np.int64).max) for split in splits]
        )

    def _fetch(self, condition: Column) -> pa.Table:
        return (
            self._groups.where(condition)
            .select("rank", "start")
            .toArrow()
            .sort_by("rank")
        )


def _find_shard_start_rows(boundaries: _PagedGroupOffsets, shards: int) -> np.ndarray:
    target_size = -(-boundaries.total // shards)
    low = max(target_size, boundaries.largest)
    high = target_size + boundaries.largest
    while low < high:
        middle = (low + high) // 2
        if boundaries.settle(_find_earliest_splits, shards, middle)[0] == 0:
            high = middle
        else:
            low = middle + 1
    earliest = boundaries.settle(_find_earliest_splits, shards, low)
    return boundaries.first_rows(
        boundaries.settle(_find_balanced_splits, earliest, low)
    )


def _find_earliest_splits(
    boundaries: _PagedGroupOffsets, shards: int, capacity: int
) -> list[int]:
    """Return shard start offsets, filling greedily from the end. The first is 0 if all rows fit."""
    splits = [boundaries.total]
    for _ in range(shards):
        splits.append(boundaries.around(splits[-1] - capacity)[1])
    return splits[:0:-1]


def _find_balanced_splits(
    boundaries: _PagedGroupOffsets, earliest: list[int], capacity: int
) -> list[int]:
    splits = [0]
    for shard in range(1, len(earliest)):
        target = splits[-1] + -(
            -(boundaries.total - splits[-1]) // (len(earliest) - shard + 1)
        )
        before, after = boundaries.around(target)
        nearest = (
            before
            if before > splits[-1] and target - before <= after - target
            else after
        )
        latest = boundaries.around(splits[-1] + capacity)[0]
        splits.append(min(max(nearest, earliest[shard]), latest))
    return splits
