"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering built on it.

Each text is represented by its set of distinct five-word shingles, with ASCII letters lowercased;
a shorter text yields one shingle. Documents with identical sets form an equivalence class,
represented by its minimum id. PartEnum signatures generate candidate pairs of classes with no false
negatives, and each candidate is verified against the full texts. Where many classes share
signatures (a dense group), second-level signatures repeat the process within that group.
Shingles are compared by 64-bit hashes.

A null text, or one without words, has an empty set and matches nothing. A row with a null id also
matches nothing, and its class and component are null. Rows that share an id are treated as one
document, which matches if any of its texts does. The threshold is inclusive. Empty input produces
empty results, and other columns may have any name.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from pennantry.llm.components import connected_components
from pennantry.llm.crowds import find_all_links, find_spanning_links
from pennantry.llm.frames import restore_row, row_struct
from pennantry.llm.partenum import PartEnum
from pennantry.llm.ragged import slice_by_bytes
from pennantry.llm.signature_join import match_signatures
from pennantry.operators.bloom import BloomFilter
from pennantry.operators.ordering import first_rows
from pennantry.operators.skew import join_group_values
from pennantry.runtime import materialize_as_table, temporary_tables

PAIR_KEY = ["doc_id", "other_id"]


class JaccardJoinResult(NamedTuple):
    """``links`` has one row per similar pair of classes: ``doc_id``, ``other_id`` and ``jaccard``.

    ``members`` has one row per input row: ``doc_id``, ``n_shingles``, ``class_id``, and
    ``n_links``, the degree of its class in the similarity graph.
    """

    links: DataFrame
    members: DataFrame


class _Candidates(NamedTuple):
    members: DataFrame
    pairs: DataFrame
    crowded_texts: DataFrame
    texts: DataFrame


def jaccard_join(docs: DataFrame, scheme: PartEnum = PartEnum()) -> JaccardJoinResult:
    """Find all similar pairs of distinct sets. For clustering, ``near_duplicates`` is cheaper."""
    candidates = _find_candidates(docs, scheme)
    links = materialize_as_table(
        _verify_candidates(candidates.pairs, candidates.texts, scheme)
        .union(find_all_links(candidates.crowded_texts, scheme))
        .groupBy(
            least(*PAIR_KEY).alias("doc_id"), greatest(*PAIR_KEY).alias("other_id")
        )
        .agg(F.max("jaccard").alias("jaccard"))
    )
    degrees = (
        links.select(explode(array(*PAIR_KEY)).alias("class_id"))
        .groupBy("class_id")
        .count()
    )
    members = join_group_values(candidates.members, degrees, ["class_id"], "left")
    n_links = zeroifnull("count").alias("n_links")
    return JaccardJoinResult(
        links, members.select("doc_id", "n_shingles", "class_id", n_links)
    )


def near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) per row.

    A dense group is verified only until it is connected, and only its spanning links are stored,
    so cost is roughly linear in the number of near duplicates. For texts that are similar but below
    the threshold, such as form letters, cost is linear up to the tile size; beyond that, each text
    is also compared against the other tiles.
    """
    with temporary_tables(docs.sparkSession):
        candidates = _find_candidates(docs, scheme)
        class_links = candidates.members.withColumnRenamed("class_id", "other_id")
        verified_links = _verify_candidates(candidates.pairs, candidates.texts, scheme)
        link_dfs = (
            class_links,
            verified_links,
            find_spanning_links(candidates.crowded_texts, scheme),
        )
        all_links = reduce(DataFrame.union, (df.select(*PAIR_KEY) for df in link_dfs))
        components = connected_components(all_links).toDF("doc_id", "component")
        clusters = join_group_values(
            candidates.members, components, ["doc_id"], "left"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )
        return materialize_as_table(clusters, lasting=True)


def drop_near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Keep one full row for the minimum id of each cluster, plus all rows with a null id.

    Rows that a Bloom filter rules out as duplicates bypass the shuffle, so few texts are shuffled.
    """
    duplicate_ids = materialize_as_table(
        near_duplicates(docs, scheme)
        .groupBy("doc_id", (col("doc_id") == col("component_id")).alias("stays"))
        .count()
        .where(col("doc_id").isNotNull() & (~col("stays") | (col("count") > 1)))
    )
    rows = docs.select(row_struct(), "doc_id")
    rows_with_id = rows.where(col("doc_id").isNotNull())
    bloom_filter = BloomFilter(duplicate_ids, "doc_id")
    retained = bloom_filter.possible(rows_with_id).join(
        duplicate_ids.where(~col("stays")), "doc_id", "left_anti"
    )
    output_dfs = [
        bloom_filter.impossible(rows_with_id),
        first_rows(retained, ["doc_id"], [xxhash64(to_json("row"))], 1, "version"),
        rows.where(col("doc_id").isNull()),
    ]
    return reduce(DataFrame.union, map(restore_row, output_dfs))


def _find_candidates(docs: DataFrame, scheme: PartEnum) -> _Candidates:
    """Generate candidate pairs from shared signature counts.

    Similar sets share a known minimum number of signatures, and only hot (high-frequency) ones can
    go uncounted. A pair is therefore a candidate if, for each side, its shared count plus that
    side's hot signatures reaches the minimum. Documents that reach it on hot signatures alone are
    compared with each other separately.
    """
    all_texts = docs.select(col("doc_id").cast("long"), "text")
    shingle_sets, shared_counts = match_signatures(all_texts, scheme)
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    classes = (
        shingle_sets.where(is_matchable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("lowest"))
    )
    class_id = (
        when(is_matchable, col("lowest")).otherwise(col("doc_id")).alias("class_id")
    )
    members = materialize_as_table(
        join_group_values(shingle_sets, classes, ["digest"], "left").select(
            "doc_id", "n_shingles", "needed", class_id
        )
    )

    hot_signature_counts = shared_counts.where(col("other_id").isNull())
    required_counts = (
        members.where(col("doc_id") == col("class_id"))
        .groupBy("doc_id")
        .agg(F.min("needed").alias("needed"))
        .join(hot_signature_counts, "doc_id", "left")
        .select("doc_id", (col("needed") - zeroifnull("shared")).alias("to_count"))
    )
    pairs = (
        shared_counts.where(col("doc_id") < col("other_id"))
        .join(required_counts, "doc_id")
        .where(col("shared") >= col("to_count"))
        .join(required_counts.toDF("other_id", "other_to_count"), "other_id")
        .where(greatest("to_count", "other_to_count").between(1, col("shared")))
    )
    dense_docs = required_counts.where(col("to_count") <= 0).withColumn(
        "other_id", lit(None)
    )
    candidates = materialize_as_table(
        pairs.select(*PAIR_KEY).union(dense_docs.select(*PAIR_KEY))
    )

    candidate_ids = candidates.select(
        explode(array_compact(array(*PAIR_KEY))).alias("doc_id")
    )
    texts = materialize_as_table(
        BloomFilter(candidate_ids, "doc_id").possible(all_texts).distinct()
    )
    dense_texts = texts.join(
        candidates.where(col("other_id").isNull()), "doc_id", "left_semi"
    )
    return _Candidates(members, candidates.dropna(), dense_texts, texts)


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return pairs that meet the threshold, with ``jaccard``, once per matching pair of texts."""

    @arrow_udf("double")
    def jaccard_if_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        results = []
        for batch_slice in slice_by_bytes(left):
            for left_set, right_set in zip(
                scheme.shingles(left[batch_slice]), scheme.shingles(right[batch_slice])
            ):
                intersection_size = len(
                    np.intersect1d(left_set, right_set, assume_unique=True)
                )
                union_size = len(left_set) + len(right_set) - intersection_size
                is_similar = (
                    intersection_size
                    and 100 * intersection_size >= scheme.percent * union_size
                )
                results.append(intersection_size / union_size if is_similar else None)
        return pa.array(results, pa.float64())

    # The generator blocks predicate pushdown, which would make Spark evaluate the UDF twice.
    jaccard = explode_outer(array(jaccard_if_similar("text", "other_text")))
    return (
        pairs.join(texts, "doc_id")
        .join(texts.toDF("other_id", "other_text"), "other_id")
        .select(*PAIR_KEY, jaccard.alias("jaccard"))
        .dropna()
    )
