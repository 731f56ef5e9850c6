"""Inner-product nearest neighbour search using coarse cells and one-bit quantization.

The index is searched in blocks of adjacent cells. Each query is first routed to its home block,
that of its nearest cell, whose results set a score threshold. It is then routed only to blocks
whose cells could reach that threshold. Within a block, the codes bound every inner product, and
only vectors whose bound reaches the query's current top k are scored exactly.

Null and zero vectors, vectors with a null or non-finite component, and rows with a null id are
dropped. Duplicate ids keep the vector that sorts first. Only vectors of the same dimension are
compared. Empty input produces no rows, and extra columns are ignored.
"""

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    size,
    when,
    xxhash64,
)

from pennantry.functions.draws import uniform
from pennantry.llm.bit_codes import Codes, RandomRotation
from pennantry.llm.block_search import SCORED_SCHEMA, as_matrix, search_block
from pennantry.llm.cells import (
    ROWS_PER_BATCH,
    CellLayout,
    CellConfig,
    nearest_centroid,
    normalize,
)
from pennantry.llm.frames import visit_tiles
from pennantry.llm.ragged import Ragged
from pennantry.operators.ordering import first_rows
from pennantry.operators.skew import skew_join_lookup
from pennantry.runtime import materialize_as_table, temporary_tables

# Each task holds an index block of about this many vector components, and as many for queries.
BLOCK_COMPONENTS = 2**20
# Vectors with fewer dimensions count as having this many, since their codes are no smaller.
MIN_WEIGHT = 64
CODE_SCHEMA = "cell long, cosine double, norm double, bits binary, along float, scale float, error float"


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``rows`` with each ``vector``, its cell and code, plus ``centroids`` by dimension."""

    rows: DataFrame
    centroids: dict[int, np.ndarray]
    rotation: RandomRotation


def build_index(
    embeddings: DataFrame,
    rotation: RandomRotation = RandomRotation(),
    cells: CellConfig = CellConfig(),
) -> VectorIndex:
    """Fit centroids on a sample and encode every valid (``vec_id``, ``embedding``) row."""
    with temporary_tables(embeddings.sparkSession):
        vectors = materialize_as_table(_filter_valid_embeddings(embeddings))
        centroids = _fit_centroids(vectors, cells)
        centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

        def make_encoder(dim: int) -> Callable[[pa.RecordBatch], dict]:
            dim_centroids = _get_centroids(centroids_bc.value, dim)
            rotation_matrix = rotation.matrix(dim)
            return functools.partial(
                _encode, centroids=dim_centroids, rotation=rotation_matrix
            )

        rows = materialize_as_table(
            _with_batch_columns(vectors, make_encoder, CODE_SCHEMA), lasting=True
        )
        return VectorIndex(rows, centroids, rotation)


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int,
    confidence: float = 2.5,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    A query never matches its own id, and ties go to the lower id. The quantization bounds are
    ``confidence`` standard errors wide; at 2.5, one in 160 borderline neighbours is missed. This
    is the only approximation, so ``math.inf`` gives exact results.

    On clustered data, a query probes few blocks. If vectors are spread uniformly over many
    dimensions, no cell can be pruned and every query probes every block.
    """
    spark = queries.sparkSession
    rotation = index.rotation
    with temporary_tables(spark):
        candidates = _limit_duplicate_vectors(index.rows, neighbours + 1)
        index_blocks, layouts = _assign_blocks(
            candidates, index.centroids, block_components
        )
        layouts = spark.sparkContext.broadcast(
            {dim: tuple(layout) for dim, layout in layouts.items()}
        )
        centroids_bc = spark.sparkContext.broadcast(index.centroids)

        def score_block(block: pa.Table, query_batch: pa.Table) -> pa.Table:
            dim = len((block or query_batch)["vector"][0])
            quantizer_args = _get_centroids(centroids_bc.value, dim), rotation.matrix(
                dim
            )
            return search_block(
                block, query_batch, *quantizer_args, neighbours, confidence
            )

        def search(query_df: DataFrame) -> DataFrame:
            query_df = query_df.withColumns(
                {"number": col("vec_id"), "weight": _weight()}
            )
            return visit_tiles(
                index_blocks, query_df, block_components, score_block, SCORED_SCHEMA
            )

        def route(
            query_df: DataFrame, find_blocks: Callable[..., dict], schema: str
        ) -> DataFrame:
            def make_router(dim: int) -> Callable[[pa.RecordBatch], dict]:
                return functools.partial(find_blocks, CellLayout(*layouts.value[dim]))

            return _with_batch_columns(query_df, make_router, schema)

        query_df = _filter_valid_embeddings(queries).where(
            size("vector").isin(list(layouts.value))
        )
        query_df = query_df.withColumn("draw", uniform(col("vec_id")))
        query_df = materialize_as_table(
            route(query_df, _find_home_block, "tile long").drop("draw")
        )
        home_scores = materialize_as_table(
            search(query_df.withColumn("floor", lit(-math.inf)))
        )

        kth_score = when(count("*") == neighbours, F.min("score")).alias("floor")
        thresholds = home_scores.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
        query_df = query_df.join(thresholds, "vec_id", "left").fillna(
            -math.inf, "floor"
        )
        other_blocks = explode(array_remove("blocks", col("tile")))
        probes = route(
            query_df, _find_candidate_blocks, "blocks array<long>"
        ).withColumn("tile", other_blocks)
        scored = home_scores.union(search(probes.drop("blocks")))
        top_k = first_rows(
            scored, ["query_id"], [desc("score"), "vec_id"], neighbours, "rank"
        )
        top_k = top_k.select("query_id", col("rank").cast("int"), "vec_id", "score")
        return materialize_as_table(top_k, lasting=True)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("vector")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return (
        embeddings.select(
            col("vec_id").cast("long"),
            col("embedding").cast("array<double>").alias("vector"),
        )
        .where(
            col("vec_id").isNotNull()
            & is_finite
            & exists(vector, lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.min(vector).alias("vector"))
    )


def _weight() -> Column:
    return greatest(size("vector"), lit(MIN_WEIGHT))


def _with_batch_columns(
    rows: DataFrame,
    make_transform: Callable[[int], Callable[[pa.RecordBatch], dict]],
    added_schema: str,
) -> DataFrame:
    """Append columns computed per batch, using one transform for each ``vector`` dimension."""

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_transform = functools.cache(make_transform)
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                for dim, group in _group_by_length(
                    batch[start : start + ROWS_PER_BATCH]
                ):
                    input_columns = dict(zip(group.column_names, group.columns))
                    yield pa.record_batch(input_columns | get_transform(dim)(group))

    return rows.mapInArrow(
        add_columns, f"{rows.schema.toNullable().toDDL()}, {added_schema}"
    )


def _group_by_length(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    dims = np.asarray(pc.list_value_length(rows["vector"]))
    return ((dim, rows.filter(dims == dim)) for dim in np.unique(dims).tolist())


def _fit_centroids(vectors: DataFrame, cells: CellConfig) -> dict[int, np.ndarray]:
    num_rows, num_components = vectors.agg(count("*"), F.sum(size("vector"))).first()
    draw = uniform(col("vec_id"), lit("fit"))
    sample_rate = cells.sample_components / (num_components or 1)
    sample = vectors.where(draw < sample_rate).toArrow().sort_by("vec_id")
    return {
        dim: cells.fit(
            normalize(as_matrix(group["vector"]))[0], len(group) / len(sample), num_rows
        )
        for dim, group in _group_by_length(sample)
    }


def _get_centroids(centroids: dict[int, np.ndarray], length: int) -> np.ndarray:
    """Return the centroids for a dimension, or a single default centroid if it was not sampled."""
    return centroids.get(length, np.eye(1, length))


def _encode(batch: pa.RecordBatch, centroids: np.ndarray, rotation: np.ndarray) -> dict:
    unit_vectors, norms = normalize(as_matrix(batch["vector"]))
    cell_ids = nearest_centroid(unit_vectors, centroids)
    codes = Codes.of(unit_vectors, centroids[cell_ids], rotation)
    bits = Ragged.of_lengths(
        codes.bits.ravel(), np.full(len(batch), codes.bits.shape[1])
    )
    cell_columns = {
        "cell": cell_ids,
        "cosine": (unit_vectors * centroids[cell_ids]).sum(axis=1),
        "norm": norms,
    }
    return cell_columns | codes._replace(bits=bits.to_binary())._asdict()


def _limit_duplicate_vectors(rows: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` lowest ids per vector; other duplicates always lose the tie-break."""
    rows = rows.withColumn("digest", xxhash64("vector"))
    hot_keys = rows.groupBy("digest").count().where(col("count") > max_copies)
    hot_keys = materialize_as_table(hot_keys.select("digest"))
    if hot_keys.isEmpty():
        return rows
    hot_rows, other_rows = (
        skew_join_lookup(rows, hot_keys, ["digest"], how)
        for how in ("left_semi", "left_anti")
    )
    capped_rows = first_rows(hot_rows, ["vector"], ["vec_id"], max_copies, "copy").drop(
        "copy"
    )
    return other_rows.unionByName(materialize_as_table(capped_rows))


def _assign_blocks(
    rows: DataFrame, centroids: dict[int, np.ndarray], block_components: int
) -> tuple[DataFrame, dict[int, CellLayout]]:
    """Lay cells out contiguously and assign each row a block (``tile``) within its cell's range.

    Small cells share a block and large ones span several. Collects one row per cell to the driver.
    """
    rows = rows.withColumn("length", size("vector"))
    aggregations = {
        "least_cosine": F.min("cosine"),
        "least_norm": F.min("norm"),
        "most_norm": F.max("norm"),
        "width": F.sum(_weight()) / block_components,
    }
    cell_stats = rows.groupBy("length", "cell").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    cell_stats = cell_stats.toArrow().sort_by(
        [("length", "ascending"), ("cell", "ascending")]
    )
    layouts, next_block = {}, 0
    for dim in np.unique(cell_stats["length"].to_numpy()).tolist():
        dim_cells = cell_stats.filter(pc.field("length") == dim)
        stats = {name: dim_cells[name].to_numpy() for name in aggregations}
        edges = np.cumsum([next_block, *stats["width"]])
        dim_centroids = _get_centroids(centroids, dim)[dim_cells["cell"].to_numpy()]
        layouts[dim], next_block = (
            CellLayout(dim_centroids, start=edges[:-1], **stats),
            int(edges[-1]) + 1,
        )
    starts = np.concatenate([[], *(layout.start for layout in layouts.values())])
    cell_ranges = cell_stats.select(["length", "cell", "width"]).append_column(
        "start", [starts]
    )
    joined = rows.join(
        broadcast(rows.sparkSession.createDataFrame(cell_ranges)), ["length", "cell"]
    )
    tile = floor(col("start") + uniform(col("vec_id")) * col("width")).alias("tile")
    return (
        joined.select(tile, "vec_id", "vector", "cell", "norm", *Codes._fields),
        layouts,
    )


def _find_home_block(cells: CellLayout, queries: pa.RecordBatch) -> dict:
    unit_vectors, _ = normalize(as_matrix(queries["vector"]))
    return {"tile": cells.home_blocks(unit_vectors, queries["draw"].to_numpy())}


def _find_candidate_blocks(cells: CellLayout, queries: pa.RecordBatch) -> dict:
    unit_vectors, norms = normalize(as_matrix(queries["vector"]))
    return {
        "blocks": cells.blocks_in_reach(
            unit_vectors, norms, queries["floor"].to_numpy()
        ).to_lists()
    }
