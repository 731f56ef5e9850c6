"""Nearest-neighbour search of one vector index block for a batch of queries, run inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pennantry.llm.bit_codes import Codes
from pennantry.llm.cells import normalize
from pennantry.llm.ragged import Ragged, enumerate_rows

SCORED_SCHEMA = "query_id long, vec_id long, score double"
SCORED_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
QUERIES_PER_BATCH = 64
COMPONENTS_PER_BATCH = 2**18
# Candidates scored first per requested neighbour, to raise the pruning threshold for the rest.
SEEDS_PER_NEIGHBOUR = 4


class _Scored(NamedTuple):
    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def best(self, k: int) -> tuple["_Scored", np.ndarray]:
        """Return the top ``k`` results per query and their zero-based ranks."""
        order = np.lexsort((self.vec_id, -self.score, self.query))
        ranks = enumerate_rows(np.bincount(self.query))[1]
        return _Scored(*(column[order[ranks < k]] for column in self)), ranks[ranks < k]


def search_block(
    block: pa.Table,
    query_table: pa.Table,
    centroids: np.ndarray,
    rotation: np.ndarray,
    neighbours: int,
    confidence: float,
) -> pa.Table:
    """Return each query's nearest neighbours in the block that score at least its ``floor``."""
    if not (len(block) and len(query_table)):
        return SCORED_ARROW_SCHEMA.empty_table()
    ids = block["vec_id"].to_numpy()
    norms = block["norm"].to_numpy()
    vectors = as_matrix(block["vector"])
    bits = Ragged.from_arrow(block["bits"].combine_chunks()).values.reshape(
        len(block), -1
    )
    codes = Codes(bits, *(block[name].to_numpy() for name in Codes._fields[1:]))
    cell_ids, cell_indices = np.unique(block["cell"].to_numpy(), return_inverse=True)

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        queries = as_matrix(batch["vector"])
        query_ids = batch["vec_id"].to_numpy()
        min_scores, (unit_queries, query_norms) = batch[
            "floor"
        ].to_numpy().copy(), normalize(queries)
        cosines = (centroids[cell_ids] @ unit_queries.T).astype(np.float32)[
            cell_indices
        ]
        bounds = np.ascontiguousarray(
            codes.upper_bounds(unit_queries @ rotation, cosines, confidence).T
        )
        bounds = bounds * norms * query_norms[:, None]

        def score_candidates(candidate_mask: np.ndarray) -> _Scored:
            query, row = np.divmod(np.flatnonzero(candidate_mask), len(ids))
            scores = inner_products(vectors, row, queries, query)
            is_valid = (ids[row] != query_ids[query]) & (scores >= min_scores[query])
            return _Scored(query[is_valid], ids[row[is_valid]], scores[is_valid])

        cutoff_index = max(len(ids) - SEEDS_PER_NEIGHBOUR * neighbours, 0)
        seed_threshold = np.maximum(
            np.partition(bounds, cutoff_index)[:, cutoff_index], min_scores
        )[:, None]
        seeds, ranks = score_candidates(bounds >= seed_threshold).best(neighbours)
        is_kth = ranks == neighbours - 1
        min_scores[seeds.query[is_kth]] = seeds.score[is_kth]
        remaining = score_candidates(
            (bounds < seed_threshold) & (bounds >= min_scores[:, None])
        )
        top_k, _ = _Scored(*map(np.concatenate, zip(seeds, remaining))).best(neighbours)
        return pa.record_batch(
            [query_ids[top_k.query], top_k.vec_id, top_k.score],
            schema=SCORED_ARROW_SCHEMA,
        )

    return pa.Table.from_batches(
        map(search_batch, query_table.to_batches(QUERIES_PER_BATCH)),
        SCORED_ARROW_SCHEMA,
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def inner_products(
    vectors: np.ndarray, row: np.ndarray, queries: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Compute inner products pair by pair, so identical vectors tie regardless of position."""
    scores = np.empty(len(row))
    batch_size = COMPONENTS_PER_BATCH // vectors.shape[1] + 1
    for start in range(0, len(row), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (vectors[row[batch]] * queries[query[batch]]).sum(axis=1)
    return scores
