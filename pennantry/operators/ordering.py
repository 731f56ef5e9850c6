"""Exact ranks, running totals and medians within groups of any size.

A window partitioned by league sends the whole league to one task. Unless the input is tiny, these
operators check group sizes first. Groups that fit in one task use an ordinary window. Larger ones
are range-partitioned into slices, the window runs on each slice, and the results are offset by
the totals of the other slices.

A sort order is a list of expressions that sort ascending, nulls first. Negate a number to sort it
descending.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pennantry.functions.markup import concat_ordered
from pennantry.operators.sizes import (
    broadcast_if_small,
    materialize_with_broadcast_hint,
    has_small_inputs,
)
from pennantry.operators.skew import Split, join_group_values, split_by_size
from pennantry.runtime import materialize, materialize_as_table

SortOrder = Sequence[Column | str]

# Maximum size of a single string value in Spark.
MAX_VALUE_BYTES = 2**31 - 16


class _RangeSlices(NamedTuple):
    """Rows tagged with a ``_slice`` range partition id, which is 0 for groups that fit in one task."""

    split: Split
    group: list[str]
    order: list[str]


def nulls_last(name: str) -> list[Column]:
    """Return a sort order for the column: ascending, nulls last."""
    return [col(name).isNull(), col(name)]


def with_positions(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    weights: Mapping[str, Column] | None = None,
    groups_fit: bool = False,
) -> DataFrame:
    """Add each row's weighted sort position within its group of ``keys``.

    For every weight ``w`` this adds three sums: ``w_before`` over the rows that sort strictly
    earlier, ``w_tied`` over tied rows including the current one, and ``w_total`` over the whole
    group. The default weight ``rows`` is 1, so the rank is ``rows_before + 1``.
    Set ``groups_fit`` to skip the size check when large groups have already been split off.
    """
    weights = weights or {"rows": lit(1)}
    weight_columns = {
        f"_{name}": zeroifnull(weight).cast("long") for name, weight in weights.items()
    }
    slices = _slice(rows.withColumns(weight_columns), keys, order, groups_fit)
    position_columns = [
        f"{name}_{suffix}" for name in weights for suffix in ("before", "tied", "total")
    ]
    # Partition small groups by their keys alone so downstream steps can reuse the partitioning.
    ranked = _add_window_positions(
        slices.split.small, slices.group, slices.order, weights
    )
    ranked = ranked.select(*rows.columns, *position_columns)
    if slices.split.large is None:
        return ranked
    return ranked.union(
        _add_positions_across_slices(slices, weights).select(
            *rows.columns, *position_columns
        )
    )


def with_lag_and_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    groups_fit: bool = False,
) -> DataFrame:
    """Add the lag and lead of ``value`` as ``previous`` and ``following``, null at group boundaries.

    ``order`` must have no ties and ``value`` no nulls. See ``with_positions`` for ``groups_fit``.
    """
    slices = _slice(rows, keys, order, groups_fit)

    def add_lag_lead(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*slices.order)
        lag_lead_columns = {
            "previous": lag(value).over(window),
            "following": lead(value).over(window),
        }
        return df.withColumns(lag_lead_columns)

    small = add_lag_lead(slices.split.small, slices.group).select(
        *rows.columns, "previous", "following"
    )
    if (large := slices.split.large) is None:
        return small
    slice_keys = [*slices.group, "_slice"]
    sort_key = struct(*slices.order)
    slice_window = Window.partitionBy(*slices.group).orderBy("_slice")
    boundaries = large.groupBy(*slice_keys).agg(
        lag(max_by(value, sort_key)).over(slice_window).alias("_before_slice"),
        lead(min_by(value, sort_key)).over(slice_window).alias("_after_slice"),
    )
    boundaries = broadcast_if_small(
        boundaries, slices.split.large_groups + slices.split.large_tasks
    )
    lag_lead = coalesce("previous", "_before_slice"), coalesce(
        "following", "_after_slice"
    )
    return small.union(
        join_group_values(
            add_lag_lead(large, slice_keys), boundaries, slice_keys
        ).select(*rows.columns, *lag_lead)
    )


def weight_after(weight: str = "rows") -> Column:
    """Return the total weight of the rows that sort strictly later. Requires ``with_positions``."""
    return col(f"{weight}_total") - col(f"{weight}_before") - col(f"{weight}_tied")


def value_at(value: str, position: Column, weight: str = "rows") -> Column:
    """Return an aggregate for the value at a 1-based position. Requires ``with_positions``."""
    before = col(f"{weight}_before")
    tied = col(f"{weight}_tied")
    return F.max(when((before < position) & (position <= before + tied), col(value)))


def medians(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    copies: str | None = None,
) -> DataFrame:
    """Compute the exact median of a decimal column per group as column ``name``, ignoring nulls."""
    histogram = (
        rows.where(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg((F.sum(copies) if copies else count("*")).alias("copies"))
    )
    ranked = with_positions(histogram, keys, [value], {"rows": col("copies")})
    return ranked.groupBy(*keys).agg(_midpoint(*_get_middle_values(value)).alias(name))


def with_median(split: Split, keys: Sequence[str], value: str, name: str) -> Split:
    """Add the median of ``value`` per ``keys``, which must nest within the groups of ``split``.

    Groups that fit in one task need no join, and no shuffle if they are already partitioned.
    """

    def add_median_by_window(df: DataFrame) -> DataFrame:
        middle_values = (
            agg.over(Window.partitionBy(*keys)) for agg in _get_middle_values(value)
        )
        ranked = with_positions(df, keys, [value], weights, groups_fit=True)
        return ranked.select(*df.columns, _midpoint(*middle_values).alias(name))

    def add_median_by_join(df: DataFrame) -> DataFrame:
        df = materialize_as_table(df)
        return join_group_values(
            df,
            materialize_with_broadcast_hint(medians(df, keys, value, name)),
            keys,
            "left",
        )

    weights = {"rows": col(value).isNotNull().cast("int")}
    return split.each(add_median_by_window, if_large=add_median_by_join)


def first_rows(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, rank: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in column ``rank``.

    Spark applies the per-group limit before the shuffle, so large groups don't cause skew.
    Here ``order`` may use ``desc`` and explicit null ordering.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn(rank, row_number)
        .where(col(rank) <= limit)
        .withColumn(rank, col(rank).cast("long"))
    )


def concat_ordered_texts(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    texts: Mapping[str, Column],
    separator: str = "",
    counts: Mapping[str, Column] | None = None,
    advice: str = "",
) -> DataFrame:
    """Concatenate the non-null values of each of ``texts`` in order, returning one row per group.

    ``counts`` adds the number of rows that meet each condition. The slices of a large group are
    sorted and concatenated in parallel, so the final task only merges a few strings. Raises a
    ``ValueError`` that includes ``advice`` if a group's text exceeds Spark's string size limit.
    """
    counts = counts or {}
    slices = _slice(rows, keys, order)

    def aggregate_slices(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "_slice").agg(
            *(
                when(
                    count(text) > 0, concat_ordered(slices.order, text, separator)
                ).alias(name)
                for name, text in texts.items()
            ),
            *(count_if(condition).alias(name) for name, condition in counts.items()),
        )

    concatenated = (
        aggregate_slices(slices.split.small).drop("_slice").fillna("", list(texts))
    )
    if (large := slices.split.large) is None:
        return concatenated
    row_bytes = sum(
        zeroifnull(octet_length(text) + len(separator)) for text in texts.values()
    )
    group_sizes = large.groupBy(*keys).agg(
        (F.sum(row_bytes) - len(separator)).alias("bytes")
    )
    if oversized := group_sizes.where(col("bytes") > MAX_VALUE_BYTES).first():
        raise ValueError(
            f"Spark can't hold the text of {oversized.asDict()} in one value. {advice}"
        )
    return concatenated.union(
        aggregate_slices(large)
        .groupBy(*keys)
        .agg(
            *(
                concat_ordered(["_slice"], col(name), separator).alias(name)
                for name in texts
            ),
            *(F.sum(name).alias(name) for name in counts),
        )
    )


def split_groups_by_bytes(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    size: Column,
    piece_bytes: int,
    weights: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Split each group into ordered chunks of about ``piece_bytes``.

    Adds ``piece_no`` (consecutive from 1) and ``piece_count``, along with the position columns for
    any ``weights``. A row of ``size`` bytes is assigned to the chunk that contains its last byte.
    ``order`` must have no ties.
    """
    weights = {**(weights or {}), "bytes": least(zeroifnull(size), lit(piece_bytes))}

    def get_chunk_number(offset: Column) -> Column:
        return greatest(ceil(offset / piece_bytes), lit(1))

    return with_positions(rows, keys, order, weights).withColumns(
        {
            "piece_no": get_chunk_number(col("bytes_before") + col("bytes_tied")),
            "piece_count": get_chunk_number(col("bytes_total")),
        }
    )


def _get_middle_values(value: str) -> tuple[Column, Column]:
    lower = value_at(value, shiftright(col("rows_total") + 1, 1))
    return lower, value_at(value, shiftright("rows_total", 1) + 1)


def _midpoint(lower: Column, upper: Column) -> Column:
    return (lower + upper) * lit(Decimal("0.5"))


def _slice(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, groups_fit: bool = False
) -> _RangeSlices:
    sort_columns = {
        f"_order_{index}": col(column) if isinstance(column, str) else column
        for index, column in enumerate(order)
    }
    group_keys = list(keys) or ["_everything"]
    constant_columns = {
        name: lit(0) for name in (*group_keys, "_slice") if name not in keys
    }
    keyed = rows.withColumns({**sort_columns, **constant_columns})
    if groups_fit or (keys and has_small_inputs(rows)):
        return _RangeSlices(Split(keyed, keyed), group_keys, list(sort_columns))
    split = split_by_size(keyed, group_keys)
    if split.large is not None:
        # Salt with a row hash to spread a long run of tied rows over several slices.
        salt = xxhash64(*rows.columns)
        partitioned = split.large.repartitionByRange(
            split.large_tasks, *group_keys, *sort_columns, salt
        )
        sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
        split = split._replace(large=sliced)
    return _RangeSlices(split, group_keys, list(sort_columns))


def _add_window_positions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name in weights:
        weight_sum = F.sum(f"_{name}")
        columns[f"{name}_before"] = weight_sum.over(window) - weight_sum.over(
            peer_window
        )
        columns[f"{name}_tied"] = weight_sum.over(peer_window)
        columns[f"{name}_total"] = weight_sum.over(full_window)
    return rows.withColumns(columns)


def _add_positions_across_slices(
    slices: _RangeSlices, weights: Sequence[str]
) -> DataFrame:
    """Compute positions within each slice, then offset them by the group's other slices."""
    rows = slices.split.large
    # Slices are ranges, so the number of (group, slice) pairs is roughly groups plus slices, and
    # only a pair's minimum and maximum sort keys can have ties in another slice.
    max_group_slices = slices.split.large_groups + slices.split.large_tasks
    max_boundaries = 2 * max_group_slices
    slice_keys = [*slices.group, "_slice"]
    sort_key = struct(*slices.order)
    boundaries = (
        rows.groupBy(*slice_keys)
        .agg(array(F.min(sort_key), F.max(sort_key)).alias("ends"))
        .select(*slice_keys, inline("ends"))
    )
    boundary_rows = join_group_values(
        rows,
        broadcast_if_small(boundaries, max_boundaries),
        [*slice_keys, *slices.order],
        "left_semi",
    )
    group_offsets = _compute_slice_offsets(rows, slices.group, weights, "group")
    tie_offsets = _compute_slice_offsets(
        boundary_rows, [*slices.group, *slices.order], weights, "tie"
    )

    ranked = _add_window_positions(rows, slice_keys, slices.order, weights)
    ranked = join_group_values(
        ranked, broadcast_if_small(group_offsets, max_group_slices), slice_keys
    )
    ranked = join_group_values(
        ranked,
        broadcast_if_small(tie_offsets, max_boundaries),
        [*slice_keys, *slices.order],
        "left",
    )
    columns = {}
    for name in weights:
        offset = col(f"_{name}_group_earlier") - zeroifnull(f"_{name}_tie_earlier")
        columns[f"{name}_before"] = col(f"{name}_before") + offset
        columns[f"{name}_tied"] = col(f"{name}_tied") + zeroifnull(
            f"_{name}_tie_elsewhere"
        )
        columns[f"{name}_total"] = col(f"{name}_total") + col(
            f"_{name}_group_elsewhere"
        )
    return ranked.withColumns(columns)


def _compute_slice_offsets(
    rows: DataFrame, keys: list[str], weights: Sequence[str], label: str
) -> DataFrame:
    """Sum each weight over the preceding slices and over all other slices, per ``keys`` and slice."""
    window = Window.partitionBy(*keys)
    columns = []
    for name in weights:
        slice_weight = col(f"_{name}")
        preceding_weight = (
            F.sum(slice_weight).over(window.orderBy("_slice")) - slice_weight
        )
        other_slices_weight = F.sum(slice_weight).over(window) - slice_weight
        columns += [
            preceding_weight.alias(f"_{name}_{label}_earlier"),
            other_slices_weight.alias(f"_{name}_{label}_elsewhere"),
        ]
    weight_sums = (F.sum(f"_{name}").alias(f"_{name}") for name in weights)
    return (
        rows.groupBy(*keys, "_slice")
        .agg(*weight_sums)
        .select(*keys, "_slice", *columns)
    )
