"""Tests for nearest-neighbour search against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pennantry.llm import block_search, neighbours
from pennantry.llm.cells import CellConfig
from pennantry.llm.neighbours import build_index, search_index
from tests.llm.corpus import with_clashing_columns
from tests.support import rows

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def make_embeddings_df(spark, data):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in data], SCHEMA)
    return with_clashing_columns(spark.createDataFrame(table))


@pytest.mark.parametrize(
    "length, block_components", [(48, 2**19), (48, 3000), (300, 2**19)]
)
def test_recall_and_exact_scores(spark, length, block_components):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0.1, 1, (1500, length)) * rng.uniform(0.5, 2, (1500, 1))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    actual = rows(
        search_index(
            build_index(embeddings_df),
            queries_df,
            20,
            block_components=block_components,
        )
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores)[:, :20]
    exact_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 1500, 20)
        for vec_id in nearest[query_id]
    }
    assert len(
        exact_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.99 * len(exact_pairs)
    assert [row[3] for row in actual] == pytest.approx(
        [scores[row[0], row[2]] for row in actual]
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))


def test_bounds_prune_most_candidates_before_exact_scoring(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(4000, 64))
    index = build_index(make_embeddings_df(spark, enumerate(vectors)))
    index_table = index.rows.toArrow()
    scored_counts = []
    inner_products = block_search.inner_products

    def inner_products_spy(candidates, row_indices, *args):
        scored_counts.append(len(row_indices))
        return inner_products(candidates, row_indices, *args)

    monkeypatch.setattr(block_search, "inner_products", inner_products_spy)
    query_table = index_table[:10].append_column("floor", [[-math.inf] * 10])
    geometry = index.centroids[64], index.rotation.matrix(64)
    block_search.search_block(
        index_table, query_table, *geometry, neighbours=20, confidence=2.5
    )
    assert sum(scored_counts) < 0.15 * 10 * 4000


@pytest.mark.parametrize(
    "length, spread, share",
    [(32, 0.25, 1 / 3), (3, 100, 1 / 2)],
    ids=["clusters", "no clusters"],
)
def test_exact_search_prunes_most_blocks_with_full_recall(
    spark, monkeypatch, length, spread, share
):
    rng = np.random.default_rng(2)
    probe_counts = []
    visit_tiles = neighbours.visit_tiles
    vectors = rng.choice(rng.normal(size=(40, length)), 4000)
    vectors += rng.normal(0, spread, vectors.shape)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))

    def visit_tiles_spy(index_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return visit_tiles(index_df, probes_df, *args)

    monkeypatch.setattr(neighbours, "visit_tiles", visit_tiles_spy)
    index = build_index(embeddings_df, cells=CellConfig(50))
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    result_df = search_index(
        index, queries_df, 20, confidence=math.inf, block_components=64 * 125
    )
    scores = vectors[::20] @ vectors.T
    scores[range(200), range(0, 4000, 20)] = -np.inf
    assert [row[2] for row in rows(result_df)] == np.argsort(-scores)[
        :, :20
    ].ravel().tolist()
    assert sum(probe_counts) < share * 200 * 32


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [-math.inf, 1]]
    data = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 5]),
        (2, [2, 5]),
        (1, [-1, 0]),
        (None, [9, 9]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*data, (4, [9, 9, 9]), *enumerate(invalid_vectors, 10)]
    )
    # A sample this small contains no vectors of any dimensionality.
    index = build_index(embeddings_df, cells=CellConfig(sample_components=0))
    result_df = search_index(index, embeddings_df.where("vec_id = 0 OR vec_id > 3"), 20)
    assert rows(result_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    embeddings_df = make_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(900)]
    )
    result_df = search_index(
        build_index(embeddings_df), embeddings_df, 3, block_components=300
    )
    assert result_df.count() == 900 * 3
    assert rows(result_df.where("query_id = 1"), "rank", "vec_id") == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_handles_empty_input(spark):
    empty_df = make_embeddings_df(spark, [])
    assert rows(search_index(build_index(empty_df), empty_df, 20)) == []
