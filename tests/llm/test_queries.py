"""Tests comparing query results, using production parameters, with pure-Python references."""

from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from pennantry.llm import queries
from pennantry.llm.__main__ import main
from pennantry.llm.packing_plan import plan_sequences
from tests.llm.corpus import make_documents_df, token_ids, words
from tests.support import rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        rows(queries.read_documents(spark, folder).fillna(""), "doc_id", "text")
    )


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def select_rows(df, expected_columns):
    assert df.columns == expected_columns.split()
    return rows(df)


def test_shard_layout(spark, folder, texts):
    layout_df = queries.shard_layout(spark, folder)
    actual = select_rows(layout_df, "doc_id size text_crc32 law shard slot grown_shard")
    encoded = ((doc_id, text.encode()) for doc_id, text in texts.items())
    expected = [
        (doc_id, len(text) + 1, crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert [row[:4] for row in actual] == expected
    shard_sizes = Counter(row[4] for row in actual)
    expected_slots = [
        (shard, slot, None) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert sorted(row[4:] for row in actual) == expected_slots


def test_held_out_documents(spark, folder, texts):
    expected = [(doc_id, crc32(str(doc_id).encode()) % 3 == 1) for doc_id in texts]
    assert (
        rows(queries.document_languages(spark, folder), "doc_id", "held_out")
        == expected
    )


def test_sequence_layout_packs_expected_pieces_near_optimally(spark, folder, texts):
    layout_df = queries.sequence_layout(spark, folder)
    expected = []
    actual = select_rows(
        layout_df, "doc_id piece start length ids_crc32 sequence_id offset"
    )
    for doc_id, text in texts.items():
        ids = [*token_ids(text), 0]
        for piece, stop in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(stop - 2048, 0)
            expected.append(
                (doc_id, piece, start, stop - start, checksum(ids[start:stop]))
            )
    assert [row[:5] for row in actual] == expected
    lengths = [row[3] for row in actual]
    assert len({row[5] for row in actual}) < sum(lengths) / 2048 + 2
    assert len(plan_sequences(Counter(lengths), 2048).residue) < 5


def test_license_notices(spark, folder, texts):
    notices_df = queries.license_notices(spark, folder)
    actual = select_rows(
        notices_df, "doc_id license coverage span_start span_end matched_text"
    )
    assert {row[0] for row in actual} == texts.keys() and any(row[1] for row in actual)
    assert all(
        texts[doc_id][start:stop] == text
        for doc_id, license_id, _, start, stop, text in actual
        if license_id
    )


def test_source_mix_meets_word_targets(spark, folder, texts):
    mix_df = queries.source_mix(spark, folder)
    shortfalls = {}
    actual = select_rows(mix_df, "doc_id size source_size target taken source copies")
    assert [row[:2] for row in actual] == [
        (doc_id, len(words(text))) for doc_id, text in texts.items()
    ]
    for _, size, _, target, sampled_words, source, copies in actual:
        assert sampled_words == copies * size <= 3 * size
        shortfalls[source] = shortfalls.get(source, target) - sampled_words
    for source, shortfall in shortfalls.items():
        assert abs(shortfall) <= max(row[1] for row in actual if row[5] == source)


def test_stored_tokens(spark, folder, texts):
    actual = select_rows(
        queries.stored_tokens(spark, folder), "doc_id start n_tokens ids_crc32"
    )
    ids = [[*token_ids(text), 2] for text in texts.values()]
    starts = accumulate(map(len, ids), initial=0)
    assert actual == list(zip(texts, starts, map(len, ids), map(checksum, ids)))


def test_token_counts(spark, folder, texts):
    actual = select_rows(
        queries.document_tokens(spark, folder), "doc_id n_bytes n_tokens over_limit"
    )
    counts = [
        (doc_id, len(text.encode()), len(token_ids(text)))
        for doc_id, text in texts.items()
    ]
    assert actual == [(*row, row[2] > 512) for row in counts]


def test_every_twentieth_embedding_gets_twenty_neighbours(spark, folder):
    actual = rows(queries.nearest_embeddings(spark, folder), "query_id", "rank")
    assert actual == [
        (query_id, rank) for query_id in range(0, 500, 20) for rank in range(1, 21)
    ]


def test_cli_saves_query_result(spark, tmp_path, output):
    make_documents_df(spark, [(7, "Hello world")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["document_tokens", "--source", str(tmp_path), "--save", output])
    assert rows(spark.read.parquet(output)) == [(7, 11, 2, False)]
