"""Exact similarity join for documents with hot signatures, without materializing every pair.

Hot signatures come from large groups of near-duplicates, templates and widely quoted passages.
The shingle sets are sorted to co-locate similar ones, then partitioned into tiles that each fit in
one task, where a second level of PartEnum links them.

Groups that span tiles are linked by cross-tile probes with prefix filtering. With shingles sorted
rarest first, two sets can only overlap from their first shared shingle onward. Only a few *prefix
shingles* can be that first match, so a set probes only the tiles that contain one of them. A
prefix shingle's *anchor* is the largest component among the sets that contain it. Anchor members
don't probe, since the other sets probe their tiles. Each pass covers more tiles, and a set stops
probing once it has merged with the anchor.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pennantry.llm.components import connected_components
from pennantry.llm.families import find_tile_links
from pennantry.llm.frames import prefix_sums, visit_tiles
from pennantry.llm.memory import release_freed_memory
from pennantry.llm.partenum import PartEnum
from pennantry.llm.ragged import slice_by_bytes
from pennantry.operators.skew import join_group_values
from pennantry.runtime import materialize_as_table

# Approximate weight per tile. A set's weight is its shared shingle count plus a fixed overhead,
# which also bounds the number of short sets in a tile.
TILE_WEIGHT = 2**21
SET_WEIGHT = 100
# Tiles shrink by this factor when a task has to return all links between its sets.
LISTING_DIVISOR = 16
# Each probe pass covers this many times as many tiles as all previous passes combined.
PASS_GROWTH_FACTOR = 4
LINK_SCHEMA = "doc_id long, other_id long, jaccard double"


def find_spanning_links(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``(doc_id, other_id)`` links that yield the same connected components as all links."""
    tiles = _TiledSets(texts, scheme, TILE_WEIGHT, every=False)
    links = tiles.link_at_home()
    if tiles.count <= 1:
        return links
    prefixes = _with_anchors(
        materialize_as_table(_relabel_components(tiles.marks(), links, "component"))
    )
    tile_ranks = range(1, 2)
    while not (
        prefixes := materialize_as_table(_filter_unresolved(prefixes, tile_ranks.start))
    ).isEmpty():
        new_links = tiles.visit(
            prefixes, col("turn").between(tile_ranks[0], tile_ranks[-1])
        )
        links = links.union(new_links)
        prefixes = _relabel_components(prefixes, new_links, "component", "anchor")
        tile_ranks = range(
            tile_ranks.stop, PASS_GROWTH_FACTOR * tile_ranks[-1] + tile_ranks.stop
        )
    return links


def find_all_links(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return every similar pair with its ``jaccard``, at least once and in either order."""
    tiles = _TiledSets(texts, scheme, TILE_WEIGHT // LISTING_DIVISOR, every=True)
    links = tiles.link_at_home()
    if tiles.count <= 1:
        return links
    prefixes = tiles.marks().withColumn("anchor", lit(None).cast("long"))
    return links.union(tiles.visit(prefixes, lit(True)))


class _TiledSets:
    """Materialized shingle sets, each assigned a unique ``number`` and a ``tile``."""

    def __init__(self, texts: DataFrame, scheme: PartEnum, weight: int, every: bool):
        self._scheme = scheme
        self._weight = weight
        self._meet = _make_tile_linker(scheme, every)
        sort_keys = {
            "commonest": element_at("shingles", -1),
            "kin": array_min(self._marked()),
        }
        sets = _shared_shingles(texts, scheme).withColumns(sort_keys)
        sets = sets.withColumn("weight", size("shingles").cast("long") + SET_WEIGHT)
        sets, totals = prefix_sums(sets, list(sort_keys), {"number": col("weight")})
        self._sets = sets.drop(*sort_keys).withColumn(
            "tile", expr(f"number div {weight}")
        )
        self.count = math.ceil(totals["number"] / weight)

    def link_at_home(self) -> DataFrame:
        link_tile = self._meet
        sets = self._sets.withColumnRenamed("doc_id", "component")
        tiles = sets.repartition(3 * self.count + 1, "tile").groupBy("tile")
        return materialize_as_table(
            tiles.applyInArrow(lambda tile: link_tile(tile[:0], tile), LINK_SCHEMA)
        )

    def marks(self) -> DataFrame:
        """Return one row per set and prefix shingle.

        ``reach`` is the maximum size of a similar set whose first shared shingle is ``shingle``.
        """
        percent = self._scheme.percent
        overlap = col("weight") - SET_WEIGHT - col("rarer")
        max_match_size = floor(overlap * (100 + percent) / percent) - col("size")
        return (
            self._sets.select("*", posexplode(self._marked()).alias("rarer", "shingle"))
            .withColumns({"reach": max_match_size, "component": col("doc_id")})
            .select("shingle", "number", "tile", "size", "reach", "component")
        )

    def visit(self, prefixes: DataFrame, tile_filter: Column) -> DataFrame:
        """Probe the tiles that match ``tile_filter`` and return the links found.

        The filter can use ``turn``, the tile's rank among those containing a prefix shingle. When
        neither set in a pair belongs to the anchor, the one in the later tile probes the other.
        """
        is_anchored = col("component").eqNullSafe(col("anchor"))
        tile_stats = (
            prefixes.groupBy("shingle", "tile")
            .agg(
                F.min("size").alias("least_size"),
                F.max("reach").alias("most_reach"),
                bool_or(is_anchored).alias("has_anchored"),
            )
            .withColumn(
                "turn", row_number().over(Window.partitionBy("shingle").orderBy("tile"))
            )
            .where(tile_filter)
        )
        target_tile = col("tile")
        source_tile = col("home")
        probes = materialize_as_table(
            join_group_values(
                prefixes.where(~is_anchored).withColumnRenamed("tile", "home"),
                tile_stats,
                ["shingle"],
            )
            .where(
                (col("size") <= col("most_reach")) & (col("least_size") <= col("reach"))
            )
            .where(
                (target_tile < source_tile)
                | ((target_tile > source_tile) & col("has_anchored"))
            )
            .select("number", "tile", "component")
            .distinct()
        )
        build_side = prefixes.select(*probes.columns).distinct()
        build_side, probe_side = (
            self._sets.drop("tile").join(df, "number") for df in (build_side, probes)
        )
        links = visit_tiles(
            build_side, probe_side, self._weight, self._meet, LINK_SCHEMA
        )
        return materialize_as_table(links)

    def _marked(self) -> Column:
        min_overlap = ceil(col("size") * self._scheme.percent / 100)
        return F.slice("shingles", 1, (size("shingles") + 1 - min_overlap).cast("int"))


def _make_tile_linker(
    scheme: PartEnum, every: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def link_tile(build_side: pa.Table, probe_side: pa.Table) -> pa.Table:
        links = find_tile_links(build_side, probe_side, scheme, every)
        release_freed_memory()
        return links

    return link_tile


def _shared_shingles(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return each text's set ``size`` and the ``shingles`` it shares with others, rarest first.

    Texts that share too few shingles to meet the similarity threshold are dropped.
    """

    @arrow_udf("array<long>")
    def extract_shingles(column: pa.Array) -> pa.Array:
        batches = (
            scheme.shingles(column[batch_slice])
            for batch_slice in slice_by_bytes(column)
        )
        return pa.concat_arrays([sets.to_lists() for sets in batches])

    # The hash distinguishes different texts with the same doc_id.
    sets = texts.select(
        "doc_id",
        xxhash64("text").alias("version"),
        extract_shingles("text").alias("shingles"),
    )
    exploded = materialize_as_table(sets).select(
        "doc_id",
        "version",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared = exploded.groupBy("shingle").count().where(col("count") > 1)
    rarest_first = sort_array(collect_list(struct("count", "shingle")))
    return (
        join_group_values(exploded, shared, ["shingle"])
        .groupBy("doc_id", "version", "size")
        .agg(rarest_first["shingle"].alias("shingles"), count("*").alias("shared"))
        .where(100 * col("shared") >= scheme.percent * col("size"))
        .drop("version", "shared")
    )


def _relabel_components(
    prefixes: DataFrame, links: DataFrame, *columns: str
) -> DataFrame:
    """Update the component IDs in ``columns`` to reflect the components merged by ``links``."""
    components = connected_components(links)
    for name in columns:
        prefixes = join_group_values(
            prefixes, components.toDF(name, "joined"), [name], "left"
        )
        prefixes = prefixes.withColumn(name, coalesce("joined", name)).drop("joined")
    return prefixes


def _with_anchors(prefixes: DataFrame) -> DataFrame:
    """Keep prefix shingles that span tiles, adding their tile count (``tiles``) and ``anchor``."""
    with_counts = join_group_values(
        prefixes, prefixes.groupBy("component").count(), ["component"]
    )
    shingle_stats = with_counts.groupBy("shingle").agg(
        count_distinct("tile").alias("tiles"),
        F.max(struct("count", "component"))["component"].alias("anchor"),
    )
    return join_group_values(
        prefixes, shingle_stats.where(col("tiles") > 1), ["shingle"]
    )


def _filter_unresolved(prefixes: DataFrame, next_rank: int) -> DataFrame:
    """Keep prefix shingles that still span multiple components and have tiles left to probe."""
    prefixes = prefixes.where(col("tiles") >= next_rank)
    shingle_status = prefixes.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("open")
    )
    return join_group_values(
        prefixes, shingle_status.where("open"), ["shingle"], "left_semi"
    )
