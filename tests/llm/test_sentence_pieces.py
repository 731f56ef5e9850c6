"""Tests for prefix table encoding against naive BPE merging and the SentencePiece library."""

import math
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pennantry.llm import queries
from pennantry.llm.prefix_table import PrefixTable
from pennantry.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_tokenizer_path,
    unpacked,
    make_cjk_text,
    with_clashing_columns,
)
from tests.support import sort_rows, rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,;=-*▁\xa0é中\U0001fae0\0",
    "  ",
    " " * 7,
    " " * 15,
    "<s>",
    "<0x41>",
    "the",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(Path(get_tokenizer_path(DEFAULT_MODEL)).read_bytes())


def reference_bpe_merge(text, ranks):
    parts = list(text)
    while True:
        pairs = [
            (ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(pairwise(parts))
        ]
        rank, pos = min(pairs, default=(math.inf, 0))
        if rank == math.inf:
            return parts
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 5), max_size=25
    ),
    st.text("aaabbb?", max_size=24),
)
def test_every_prefix_matches_reference_bpe_with_tied_and_arbitrary_ranks(ranks, text):
    vocab = {piece: token_id for token_id, piece in enumerate(["a", "b", *ranks])}
    table = PrefixTable(vocab, ranks, lambda character: [-1])
    assert table.encode(text) == [
        vocab.get(part, -1) for part in reference_bpe_merge(text, ranks)
    ]
    last_pieces = [
        reference_bpe_merge(text[:length], ranks)[-1]
        for length in range(1, len(text) + 1)
    ]
    assert table.last_tokens(text)[1:] == [
        (vocab[piece], len(piece)) if piece in vocab else None for piece in last_pieces
    ]


def test_edge_case_token_ids_match_sentencepiece(library, encoder):
    pieces = st.integers(0, len(library) - 1).map(library.id_to_piece)
    fragments = (
        st.sampled_from(EDGE_CASE_FRAGMENTS) | pieces | st.characters(codec="utf-8")
    )

    @settings(max_examples=600, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(fragments, max_size=12).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        actual = encoder.encode(pa.array(texts, pa.string()))
        assert [ids.tolist() for ids in actual] == [
            library.encode(text or "") for text in texts
        ]

    assert_ids_match()


def test_long_runs_cjk_and_invalid_utf8_match_sentencepiece(library, encoder):
    runs = [f"a{char * count}b" for char in " =x" for count in (*range(70), 5000)]
    # The last two are deliberately malformed UTF-8: invalid start bytes or truncated sequences.
    texts = [
        *map(str.encode, [*runs, make_cjk_text(1, 50_000)]),
        b"ka \xff\xe2\x82 ri",
        b"\xf0",
    ]
    actual = encoder.encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == list(map(library.encode, texts))


@pytest.mark.parametrize("begin, end", [(True, True), (False, False)])
def test_edge_case_rows_round_trip(spark, library, begin, end):
    docs_df = with_clashing_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).selectExpr("*", "1 AS ids", "2 AS decoded")
    result_df = decode_pieces(encode_pieces(docs_df, begin=begin, end=end))
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    actual = rows(result_df, "doc_id", "text", "ids", "n_tokens", "decoded")
    assert [row[:2] for row in actual] == sort_rows(
        row[:2] for row in make_edge_case_rows()
    )
    for _, text, ids, n_tokens, decoded in actual:
        expected = library.encode(text or "", add_bos=begin, add_eos=end)
        assert (unpacked(ids), n_tokens, decoded) == (
            expected,
            len(expected),
            text or "",
        )


def test_handles_null_ids_and_empty_input(spark):
    assert rows(decode_pieces(spark.sql("SELECT binary(NULL) AS ids"))) == [(None, "")]
    assert rows(decode_pieces(encode_pieces(make_documents_df(spark, [])))) == []


def test_rejects_model_with_incompatible_encoding(spark, monkeypatch):
    monkeypatch.setattr(SentencePieceProcessor, "encode", lambda *_: [0])
    with pytest.raises(ValueError, match="merges and byte fallback"):
        encode_pieces(make_documents_df(spark, []))


def test_round_trip_query_digests_match_sentencepiece(spark, data_dir, library):
    folder, expected = data_dir / "sf0.01", []
    for doc_id, text in rows(queries.read_documents(spark, folder), "doc_id", "text"):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert rows(queries.piece_round_trip(spark, folder)) == expected
