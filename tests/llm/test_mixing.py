"""Tests for source mixing: per-source targets and the balanced sampling that meets them."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from pennantry.llm import cube
from pennantry.llm.mixing import MixtureConfig, mix_sources, plan_mix
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
    words,
)
from tests.support import force_large_data_plan, sort_rows, rows


def test_cube_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(60)
    sizes = np.append(rng.integers(0, 500, 40), [7] * 20)
    flights = np.array([cube.fly(probabilities, sizes, rng) for _ in range(2000)])
    np.testing.assert_allclose(flights.sum(axis=1), probabilities.sum())
    np.testing.assert_allclose(flights @ sizes, probabilities @ sizes)
    np.testing.assert_allclose(flights.mean(axis=0), probabilities, atol=0.04)
    assert (
        max(len(cube.undecided_indices(flight)) for flight in flights)
        <= cube.LANDING_UNITS
    )
    samples = np.array([cube.land(flight, sizes, rng) for flight in flights])
    assert set(samples.ravel()) == {0, 1}
    np.testing.assert_allclose(samples.mean(axis=0), probabilities, atol=0.05)


def test_redistributes_shortfall_from_capped_sources(spark):
    # In code point order, the weights are 5, 2, 1 and 5. "B" is capped first, "a" after redistribution.
    sizes = {"B": 10, "a": 70, "é": 400, None: 520}
    data = [(1, "w " * size, None, source) for source, size in sizes.items()]
    targets = dict(
        rows(
            plan_mix(make_documents_df(spark, data), MixtureConfig((5, 2, 1))),
            "source",
            "target",
        )
    )
    assert targets == pytest.approx(
        {"B": 30, "a": 210, "é": 760 / 6, None: 760 * 5 / 6}
    )


def test_targets_match_iterative_capping_and_redistribution(spark):
    sizes = (3 * np.random.default_rng(2).lognormal(0, 1.5, 40)).astype(int).tolist()
    weights, capped, targets = [5, 2, 1] * 14, {}, None
    while targets is None or any(targets[n] > 3 * sizes[n] for n in targets):
        capped |= {n: 3 * sizes[n] for n in targets or () if targets[n] > 3 * sizes[n]}
        uncapped = [n for n in range(40) if n not in capped]
        words_per_weight = Fraction(
            sum(sizes) - sum(capped.values()), sum(weights[n] for n in uncapped)
        )
        targets = {n: words_per_weight * weights[n] for n in uncapped}
    data = [(n, "w " * size, None, f"{n:02d}") for n, size in enumerate(sizes)]
    actual = dict(
        rows(
            plan_mix(make_documents_df(spark, data), MixtureConfig((5, 2, 1))),
            "doc_id",
            "target",
        )
    )
    assert actual == pytest.approx(
        {n: float(target) for n, target in (capped | targets).items()}
    )


def test_meets_word_and_document_targets_regardless_of_row_order_and_partitioning(
    spark,
):
    sizes = np.random.default_rng(1).lognormal(3, 1, 9000).astype(int)
    sources = ["hot"] * 7000 + ["small"] * 1500 + ["unwanted"] * 500
    data = [
        (doc_id, "w " * sizes[doc_id], None, source)
        for doc_id, source in enumerate(sources)
    ]
    mixture = MixtureConfig({"hot": 0.6, "small": 0.4})
    plan_df = plan_mix(make_documents_df(spark, data), mixture)
    assert rows(plan_df) == rows(
        plan_mix(make_documents_df(spark, data[::-1], partitions=7), mixture)
    )
    for source, group in plan_df.toPandas().groupby("source"):
        target = sizes.sum() * mixture.weights.get(source, 0)
        rate = target / group["size"].sum()
        assert (group.copies * group["size"]).sum() == pytest.approx(target, rel=1e-3)
        assert abs(group.copies.sum() - rate * len(group)) < 4
        assert (abs(group.copies - rate) < 1).all()


def test_replicates_edge_case_rows_according_to_plan(spark):
    data = [*make_edge_case_rows(), (10, None, None, "no words")]
    docs_df = with_clashing_columns(make_documents_df(spark, data))
    mixture = MixtureConfig((5, 2, 1))
    plan = rows(plan_mix(docs_df, mixture), "doc_id", "size", "copies")
    assert [row[:2] for row in plan] == sort_rows(
        (row[0], len(words(row[1]))) for row in data
    )
    assert max(copies for *_, copies in plan) == 3
    mixed_df = mix_sources(docs_df, mixture)
    assert mixed_df.columns == docs_df.columns
    copy_counts = Counter(
        (doc_id, len(words(text))) for doc_id, text in rows(mixed_df, "doc_id", "text")
    )
    assert copy_counts == Counter(row[:2] for row in plan for _ in range(row[2]))


def test_spreads_heavily_duplicated_row_across_partitions(spark):
    with force_large_data_plan(spark, rows_per_task=50):
        mixed_df = mix_sources(
            make_documents_df(spark, [(1, "same")] * 600),
            MixtureConfig((1,), epochs=1.5),
        )
        partition_sizes = Counter(rows(mixed_df.select(spark_partition_id())))
    assert partition_sizes.total() == 900 and max(partition_sizes.values()) <= 300


def test_handles_empty_input(spark):
    assert rows(mix_sources(make_documents_df(spark, []), MixtureConfig((1,)))) == []
