"""Split a table into balanced JDBC partitions using row counts computed in the database.

The partition predicates are mutually exclusive and exhaustive, even if the counts are inaccurate.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

SplitValue = int | Decimal | datetime

# Histogram buckets per partition, chosen so that most buckets need no further splitting.
BUCKETS_PER_SHARE = 8
MAX_BUCKETS = 128
NULL_BUCKET = -1


class _PredicatePartition(NamedTuple):
    """The subset of a table matching all ``conditions``, with its row count in ``rows``."""

    conditions: tuple[str, ...]
    rows: int

    def sql(self) -> str:
        return " AND ".join(self.conditions) or "1 = 1"


class JdbcPartitioner:
    """Builds partition predicates for ``table``. Each query returns at most about 130 rows."""

    def __init__(
        self,
        run_query: Callable[[str], Sequence[tuple]],
        table: str,
        num_partitions: int,
    ):
        self._ask = run_query
        self._table = table
        self._shares = num_partitions

    def conditions(self, columns: Sequence[str]) -> list[str]:
        """Return one predicate per partition, splitting at quantiles of the first column.

        A value that fills more than half a partition is recursively split by the next column, so
        no partition exceeds 1.5 times the mean size unless many rows are equal in all ``columns``.
        """
        total_rows, *bounds = self._bounds(_PredicatePartition((), 0), columns[0])
        splits = self._cut(
            _PredicatePartition((), total_rows),
            columns,
            total_rows / self._shares / 2,
            bounds,
        )
        predicates_by_partition = defaultdict(list)
        row_offset = 0
        for split in splits:
            midpoint = (row_offset + split.rows / 2) / max(total_rows, 1)
            predicates_by_partition[
                min(int(midpoint * self._shares), self._shares - 1)
            ].append(f"({split.sql()})")
            row_offset += split.rows
        return [
            " OR ".join(predicates) for predicates in predicates_by_partition.values()
        ]

    def _cut(
        self,
        split: _PredicatePartition,
        columns: Sequence[str],
        max_rows: float,
        bounds: Sequence[SplitValue] = (),
    ) -> Iterator[_PredicatePartition]:
        if split.rows <= max(max_rows, 1) or not columns:
            yield split
            return
        min_value, max_value = bounds or self._bounds(split, columns[0])[1:]
        children = (
            []
            if min_value == max_value
            else self._histogram(split, columns[0], min_value, max_value)
        )
        if sum(child.rows > 0 for child, _ in children) < 2:
            yield from self._cut(split, columns[1:], max_rows)
            return
        for child, child_bounds in children:
            yield from self._cut(child, columns, max_rows, child_bounds)

    def _bounds(
        self, split: _PredicatePartition, column: str
    ) -> tuple[int, SplitValue | None, SplitValue | None]:
        [(row_count, min_value, max_value)] = self._ask(
            f"SELECT {_build_stats_sql(column)} FROM {self._table} WHERE {split.sql()}"
        )
        return int(row_count), min_value, max_value

    def _histogram(
        self,
        split: _PredicatePartition,
        column: str,
        min_value: SplitValue,
        max_value: SplitValue,
    ) -> list[tuple[_PredicatePartition, Sequence[SplitValue | None]]]:
        """Return the null bucket, then the non-empty equal-width buckets, each with its bounds."""
        num_buckets = min(BUCKETS_PER_SHARE * self._shares, MAX_BUCKETS)
        edges = sorted(
            {
                min_value + (max_value - min_value) * i // num_buckets
                for i in range(num_buckets)
            }
        )
        when_clauses = " ".join(
            f"WHEN {column} <= {_to_sql_literal(edge)} THEN {i}"
            for i, edge in enumerate(edges)
        )
        bucket_expr = f"CASE WHEN {column} IS NULL THEN {NULL_BUCKET} {when_clauses} ELSE {num_buckets} END"
        stats_rows = self._ask(
            f"SELECT bucket_no, {_build_stats_sql(column)} FROM (SELECT {bucket_expr} AS bucket_no, {column} "
            f"FROM {self._table} WHERE {split.sql()}) numbered GROUP BY bucket_no"
        )
        bucket_stats = {
            int(bucket_id): (int(row_count), bounds)
            for bucket_id, row_count, *bounds in sorted(stats_rows)
        }
        null_count, _ = bucket_stats.pop(NULL_BUCKET, (0, None))
        buckets = [
            (
                _PredicatePartition(
                    (*split.conditions, f"{column} IS NULL"), null_count
                ),
                (None, None),
            )
        ]
        split_points = [
            _to_sql_literal(bounds[1]) for _, bounds in bucket_stats.values()
        ][:-1]
        for (row_count, bounds), *endpoints in zip(
            bucket_stats.values(), [None, *split_points], [*split_points, None]
        ):
            range_predicates = (
                f"{column} {op} {endpoint}"
                for op, endpoint in zip((">", "<="), endpoints)
                if endpoint
            )
            buckets.append(
                (
                    _PredicatePartition(
                        (*split.conditions, *range_predicates), row_count
                    ),
                    bounds,
                )
            )
        return buckets


def _build_stats_sql(column: str) -> str:
    return f"COUNT(*) AS n_rows, MIN({column}) AS lowest, MAX({column}) AS highest"


def _to_sql_literal(value: SplitValue) -> str:
    """Format a SQL literal. Timestamps use JDBC escape syntax, which each driver translates."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    return f"{Decimal(value):f}"
