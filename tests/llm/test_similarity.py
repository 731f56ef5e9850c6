"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pennantry.llm import crowds, queries, signature_join
from pennantry.llm.components import connected_components
from pennantry.llm.families import CandidateGroup, find_tile_links
from pennantry.llm.partenum import PartEnum
from pennantry.llm.ragged import Ragged
from pennantry.llm.similarity import drop_near_duplicates, jaccard_join, near_duplicates
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    form_letter,
    make_edge_case_rows,
    make_prose,
    run_reference_sql,
    unpacked,
    with_clashing_columns,
)
from tests.support import force_large_data_plan, sort_rows, rows

TEXT_GENERATORS = {
    "one edit": lambda seed: mutate_text(make_prose(1, 200), 1, seed),
    "three edits": lambda seed: mutate_text(make_prose(2, 150), 3, seed),
    "four edits": lambda seed: mutate_text(make_prose(3, 150), 4, seed),
    "form letters": form_letter,
    "quotes": lambda seed: f"{make_prose(4, 110)} {make_prose(seed + 10, 5 + seed % 40)}",
}


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_similar_pairs(data):
    """Return all pairs with Jaccard similarity >= 0.75, using integer bitsets for speed."""
    bit_positions, bitsets = {}, []
    for doc_id, text, *_ in data:
        if doc_id is not None:
            bitsets.append(
                (
                    doc_id,
                    sum(
                        1 << bit_positions.setdefault(s, len(bit_positions))
                        for s in shingles(text)
                    ),
                )
            )
    return [
        (left_id, right_id, intersection / union)
        for (left_id, left), (right_id, right) in combinations(bitsets, 2)
        if (intersection := (left & right).bit_count())
        and 100 * intersection >= 75 * (union := (left | right).bit_count())
    ]


def expected_components(data):
    labels = {doc_id: doc_id for doc_id, *_ in data}
    links = brute_force_similar_pairs(data)
    while any(labels[left] != labels[right] for left, right, _ in links):
        for left, right, _ in links:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return sort_rows(
        (doc_id, len(shingles(text)), labels[doc_id]) for doc_id, text, *_ in data
    )


def build_tile(data):
    """Build a task's input table from the shingle sets that can reach the similarity threshold."""
    shingle_sets = (
        PartEnum().shingles(pa.array(dict(data).values())).to_lists().to_pylist()
    )
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets for shingle in shingle_set
    )
    candidates = []
    for (doc_id, _), shingle_set in zip(data, shingle_sets):
        shared = sorted(
            (shingle for shingle in shingle_set if doc_freq[shingle] > 1),
            key=doc_freq.get,
        )
        if 4 * len(shared) >= 3 * len(shingle_set):
            candidates.append(
                {"component": doc_id, "size": len(shingle_set), "shingles": shared}
            )
    return pa.Table.from_pylist(candidates)


@pytest.fixture(scope="module")
def corpus():
    original = make_prose(1, 120)
    passage = make_prose(2, 60)
    words = make_prose(3, 400).split()
    texts = [
        *(mutate_text(original, seed % 6, seed) for seed in range(5, 165)),
        *(f"{passage} {make_prose(seed, seed % 40)}" for seed in range(200, 300)),
        *(
            mutate_text(make_prose(n, n - 290), edits, edits)
            for n in range(300, 400)
            for edits in (0, 2)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 12)),
        *["a b c d e f g", "A B C D E F G H", "a b c d e f g h i j"],
        *["Éa b", "éa b", "éa\tB\n", "b"],
    ]
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(50), PartEnum(90, parts=5, spare=2)]
)
def test_similar_sets_share_guaranteed_number_of_signatures(scheme):
    rng = np.random.default_rng(0)
    for overlap in [*range(1, 140), 700, 3000] * 5:
        distance = overlap * 100 // scheme.percent - overlap
        elements = rng.integers(1, 2**64, overlap + distance, np.uint64)
        split = overlap + rng.choice([0, distance // 2, rng.integers(distance + 1)])
        pair = np.sort(elements[:split]), np.sort(
            np.delete(elements, slice(overlap, split))
        )
        signed = scheme.sign(
            Ragged.of_lengths(np.concatenate(pair), list(map(len, pair)))
        )
        assert len(np.intersect1d(*signed.signatures)) >= signed.needed.max() >= 1


@pytest.mark.parametrize("rows_per_task", [60, 500_000])
def test_components_match_brute_force(spark, corpus, rows_per_task):
    data = corpus + make_edge_case_rows()
    with force_large_data_plan(spark, rows_per_task):
        assert rows(
            near_duplicates(with_clashing_columns(make_documents_df(spark, data)))
        ) == expected_components(data)


def test_jaccard_join_finds_all_links_between_distinct_sets(spark, corpus, monkeypatch):
    monkeypatch.setattr(crowds, "TILE_WEIGHT", 10_000 * crowds.LISTING_DIVISOR)
    links_df, members_df = jaccard_join(make_documents_df(spark, corpus))
    class_ids = {frozenset(shingles(text)): doc_id for doc_id, text in reversed(corpus)}
    expected = brute_force_similar_pairs(
        [row for row in corpus if row[0] in class_ids.values()]
    )
    assert rows(links_df) == expected
    assert 0.75 in [jaccard for *_, jaccard in expected]
    for (doc_id, text), member in zip(corpus, rows(members_df), strict=True):
        class_id = class_ids[frozenset(shingles(text))]
        n_links = sum(class_id in link[:2] for link in expected)
        assert member == (doc_id, len(shingles(text)), class_id, n_links)


@pytest.mark.parametrize("scheme", [PartEnum(), PartEnum(90, parts=5, spare=2)])
def test_second_level_signature_mismatches_are_bounded(scheme):
    rng = np.random.default_rng(0)
    for distance in range(60):
        elements = rng.integers(1, 2**64, distance + rng.integers(50), np.uint64)
        pair = elements[distance // 2 :], np.delete(
            elements, slice(distance // 2, distance)
        )
        sets = Ragged.of_lengths(np.concatenate(pair), list(map(len, pair)))
        codes, codes_per_difference = scheme.sign_within(sets, 59)
        assert (
            (codes[:, 0] != codes[:, 1]).sum()
            <= codes_per_difference * distance
            < len(codes) / 3
        )


@pytest.mark.parametrize("family", TEXT_GENERATORS)
def test_find_tile_links_prunes_most_pairs(family, monkeypatch):
    data = list(enumerate(map(TEXT_GENERATORS[family], range(1200))))
    pair_counts = []
    original_check = CandidateGroup.check

    def check_spy(self, compared, row, candidates):
        pair_counts.append(len(candidates))
        return original_check(self, compared, row, candidates)

    monkeypatch.setattr(CandidateGroup, "check", check_spy)
    tile = build_tile(data)
    links = find_tile_links(tile[:0], tile, PartEnum(), every=False).to_pydict()
    expected = [
        (doc_id, component)
        for doc_id, _, component in expected_components(data)
        if component != doc_id
    ]
    assert list(zip(links["doc_id"], links["other_id"])) == expected != []
    assert sum(pair_counts) < len(data) ** 2 / 2 / 4


def test_near_duplicate_groups_spanning_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(crowds, "TILE_WEIGHT", 8000)
    data = list(
        enumerate(
            generate(seed)
            for seed in range(250)
            for generate in TEXT_GENERATORS.values()
        )
    )
    assert rows(near_duplicates(make_documents_df(spark, data))) == expected_components(
        data
    )


def test_tile_probing_stops_early_for_near_duplicates_and_skips_quotes(
    spark, monkeypatch
):
    original = make_prose(1, 200)
    passage = make_prose(2, 160)
    probes_by_round = []
    visit_tiles = crowds.visit_tiles
    copies = [(seed, mutate_text(original, 1, seed)) for seed in range(1200)]
    quotes = [(seed, f"{passage} {make_prose(seed, 40)}") for seed in range(1200, 1600)]

    def visit_tiles_spy(build_df, probe_df, *args):
        probes_by_round.append(rows(probe_df, "doc_id"))
        return visit_tiles(build_df, probe_df, *args)

    monkeypatch.setattr(crowds, "visit_tiles", visit_tiles_spy)
    monkeypatch.setattr(crowds, "TILE_WEIGHT", 12_000)
    links_df = crowds.find_spanning_links(
        make_documents_df(spark, copies + quotes), PartEnum()
    )
    assert rows(connected_components(links_df)) == [
        (doc_id, 0) for doc_id in range(1, 1200)
    ]
    assert (
        not any(probes_by_round[1:])
        and len(probes_by_round[0]) < 3 * 1200
        and max(probes_by_round[0]) < (1200,)
    )
    assert links_df.count() < 2 * 1200


@pytest.mark.parametrize("rows_per_task", [5, 10_000])
def test_connected_components(spark, rows_per_task):
    chain = random.Random(1).sample(range(10, 40), 30)
    links = [*zip(chain, chain[1:]), (2, 1), (1, 2), (3, 3), (4, None)]
    with force_large_data_plan(spark, rows_per_task):
        components_df = connected_components(
            spark.createDataFrame(links, "one long, other long")
        )
        assert rows(components_df) == [(2, 1), *((node, 10) for node in range(11, 40))]


def test_heavily_duplicated_row_shuffles_one_count_per_batch(spark):
    texts_df = make_documents_df(
        spark, [(1, make_prose(1, 200))] * 900, partitions=3
    ).select("doc_id", "text")
    scheme = PartEnum()
    hot_signatures = scheme.sign(
        scheme.shingles(pa.array([make_prose(1, 200)]))
    ).signatures.values
    blocks_df = signature_join._build_signature_blocks(
        texts_df, scheme, 64, hot_signatures
    )
    counts = [
        count for (codes,) in rows(blocks_df, "codes") for count in unpacked(codes)
    ]
    assert len(counts) == 3 and sum(counts) == 900 * len(hot_signatures)


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [*make_edge_case_rows(), (7, make_prose(5, 80).upper().lower())]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == sort_rows(
        {row[:1] for row in make_edge_case_rows()}
    )


def test_empty_input(spark):
    assert rows(near_duplicates(make_documents_df(spark, []))) == []


def test_duplicate_groups_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.001"
    assert rows(queries.duplicate_groups(spark, folder)) == run_reference_sql(
        folder, "duplicate_groups"
    )
