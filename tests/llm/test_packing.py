"""Tests that sequence packing preserves all tokens, respects capacity and wastes little space."""

from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from pennantry.llm.configurations import (
    as_configurations,
    find_max_price_configurations,
    solve_configuration_lp,
)
from pennantry.llm.packing import split_into_pieces, assemble_sequences, pack_pieces
from pennantry.llm.packing_plan import best_fit_decreasing, plan_sequences
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    token_ids,
    unpacked,
    with_clashing_columns,
)
from tests.support import sort_rows, rows


def build_packing_plan(histogram, capacity):
    plan = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for run in plan.runs:
        assert sum(length * count for length, count in run.pieces) <= capacity
        for length, count in run.pieces:
            packed_counts[length] += count * run.sequences
    assert packed_counts == histogram
    assert plan.sequences() <= sum(
        run.sequences
        for run in best_fit_decreasing(histogram_to_array(histogram, capacity))
    )
    return plan


def histogram_to_array(histogram, capacity):
    return np.array([histogram.get(length, 0) for length in range(capacity + 1)])


def enumerate_packings(longest, other_lengths, capacity):
    """Return every subset of the other pieces that fits in one sequence with the longest piece."""
    subsets = (
        subset
        for count in range(len(other_lengths) + 1)
        for subset in combinations(other_lengths, count)
    )
    return {subset for subset in subsets if longest + sum(subset) <= capacity}


@cache
def fewest_sequences(lengths, capacity):
    if not lengths:
        return 0
    *other_lengths, longest = lengths
    remainders = (
        Counter(other_lengths) - Counter(subset)
        for subset in enumerate_packings(longest, other_lengths, capacity)
    )
    return 1 + min(
        fewest_sequences(tuple(sorted(remainder.elements())), capacity)
        for remainder in remainders
    )


def test_lp_outperforms_best_fit_decreasing():
    histogram = {1030: 600, 528: 600, 520: 600, 490: 1200}
    best_fit_plan = best_fit_decreasing(histogram_to_array(histogram, 2048))
    solution = solve_configuration_lp(
        histogram_to_array(histogram, 2048),
        as_configurations(run.pieces for run in best_fit_plan),
    )
    assert sum(run.sequences for run in best_fit_plan) == 950
    assert solution.amounts.sum() == pytest.approx(900, rel=0.01)
    assert build_packing_plan(histogram, 2048).sequences() == 900
    for num_singletons in (60, 61, 140):
        singletons = dict.fromkeys(range(1900, 1900 + num_singletons), 1)
        assert (
            build_packing_plan(histogram | singletons, 2048).sequences()
            == 900 + num_singletons
        )


def test_pricing_finds_max_price_configuration_for_each_length():
    rng = np.random.default_rng(0)
    for _ in range(50):
        lengths, prices = sorted(rng.integers(1, 14, 11).tolist()), rng.uniform(
            -1, 9, 25
        )
        configurations = find_max_price_configurations(
            histogram_to_array(Counter(lengths), 24), prices
        )
        for longest, configuration in zip(
            sorted(set(lengths)), configurations, strict=True
        ):
            other_lengths = [length for length in lengths if length <= longest][:-1]
            feasible_packings = enumerate_packings(longest, other_lengths, 24)
            first, *rest = np.repeat(*configuration.T).tolist()
            assert first == longest and tuple(rest[::-1]) in feasible_packings
            max_price = max(
                prices[list(packing)].sum() for packing in feasible_packings
            )
            assert prices[rest].sum() == pytest.approx(max_price)


def test_small_plans_match_brute_force_optimum():
    rng = np.random.default_rng(0)
    for _ in range(60):
        lengths = tuple(sorted(rng.integers(15, 60, 11).tolist()))
        assert build_packing_plan(
            Counter(lengths), 100
        ).sequences() == fewest_sequences(lengths, 100)


def test_lp_packs_triplets_with_hundreds_of_distinct_lengths():
    lengths = np.random.default_rng(0).integers(560, 801, 20_000)
    plan = build_packing_plan(Counter(lengths.tolist()), 2048)
    assert plan.sequences() < 1.01 * lengths.sum() / 2048
    assert sum(run.sequences for run in plan.residue) < 0.05 * plan.sequences()


@pytest.mark.parametrize(
    "capacity, copies", [(2048, 1), (2048, 10**9), (1000, 3), (7, 2), (1, 5)]
)
def test_sequence_count_is_close_to_lower_bound(capacity, copies):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(capacity / 4), 1, 5000).astype(int)
    )
    counts = Counter((lengths % capacity + 1).tolist())
    histogram = {length: copies * count for length, count in counts.items()}
    lower_bound = sum(length * count for length, count in histogram.items()) / capacity
    assert (
        build_packing_plan(histogram, capacity).sequences() <= 1.002 * lower_bound + 1
    )


def test_packs_every_document_and_splits_only_when_necessary(spark):
    data = make_edge_case_rows() + [(n, make_prose(n, n)) for n in range(10, 150)]
    pieces_df = split_into_pieces(
        with_clashing_columns(make_documents_df(spark, data)), 512, end_id=0
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS offset", "'mine' AS number"), 512
    )

    expected = []
    for doc_id, text, *_ in data:
        ids = [*token_ids(text), 0]
        for piece, stop in enumerate(reversed(range(len(ids), 0, -512))):
            start = max(stop - 512, 0)
            expected.append((doc_id, piece, start, ids[start:stop]))
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    layout = rows(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    assert sort_rows(expected) == sort_rows(
        (*piece, unpacked(sequences[sequence_id])[offset : offset + length])
        for *piece, sequence_id, offset, length in layout
    )
    lengths = [len(unpacked(ids)) for ids in sequences.values()]
    assert max(lengths) == 512 and len(lengths) <= 1.01 * sum(lengths) / 512
    assert sum(lengths) == sum(len(ids) for *_, ids in expected)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.sql("SELECT 9L AS length"), 8)


def test_handles_empty_input(spark):
    assert (
        rows(pack_pieces(split_into_pieces(make_documents_df(spark, []), 8, 0), 8))
        == []
    )
