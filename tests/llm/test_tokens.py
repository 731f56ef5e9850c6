"""Test token counts and token files against the tokenizer libraries' encoding of unsplit text."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from pennantry.llm import boundaries, token_files
from pennantry.llm.ragged import Ragged
from pennantry.llm.segments import segment_offsets
from pennantry.llm.token_counts import count_tokens
from pennantry.llm.token_files import read_token_files, write_token_files
from pennantry.llm.tokenizer import Tokenizer
from pennantry.runtime import get_shuffle_partitions
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    token_ids,
    get_tokenizer_path,
    unpacked,
    make_cjk_text,
    with_clashing_columns,
)
from tests.support import sort_rows, rows
from tests.support import settings as spark_settings

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'×ßéЖ7▁\xa0\x85 　\x1c中",
    "  ",
    "a",
    "The",
    "'s",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += [
    *"!?の。、ー一国٣²ǅ\u0301\u200d\U0001f600",
    "'re",
    "'ll",
    "re",
    "q",
    "zx",
    "''",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    model = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: model.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_cutting_a_text_changes_no_token(spark, name):
    tokenizer = Tokenizer(spark, name)
    reference_encode = load_reference_encoder(name)

    @settings(max_examples=600, deadline=None, database=None)
    @given(st.lists(st.none() | TEXTS, max_size=6))
    def assert_matches_reference(texts):
        expected = [reference_encode(text or "") for text in texts]
        text_array = pa.array(texts, pa.string())
        assert [
            ids.tolist() for ids in tokenizer.encode(text_array, batch_bytes=8)
        ] == expected
        assert tokenizer.count(text_array).tolist() == list(map(len, expected))

    assert_matches_reference()


@pytest.mark.parametrize("window_bytes", [7, 1000])
def test_splitting_between_char_classes_and_unmergeable_bytes_preserves_tokens(
    spark, monkeypatch, window_bytes
):
    monkeypatch.setattr(boundaries, "LONG_SEGMENT", 1)
    monkeypatch.setattr(boundaries, "WINDOW_BYTES", window_bytes)
    test_cutting_a_text_changes_no_token(spark, "byte_bpe_50k.json")


@pytest.mark.parametrize(
    "text",
    [
        make_cjk_text(1, 150_000),
        make_cjk_text(2, 150_000, ""),
        "ภาษาไทยที่ยาว" * 9000,
        '{"a":[1,2]}' * 9000,
    ],
    ids=["with signs", "letters only", "thai", "minified"],
)
def test_long_text_without_spaces_is_split_into_short_segments(spark, text):
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json")
    )
    text_bytes = Ragged.from_arrow(pa.array([text]))
    offsets = segment_offsets(
        text_bytes, boundaries.SafeSplitFinder(hf_tokenizer).find(text_bytes)
    )
    assert np.diff(offsets).max() <= boundaries.LONG_SEGMENT
    assert Tokenizer(spark).encode(pa.array([text])).values.tolist() == token_ids(text)


def test_count_tokens_handles_edge_case_rows(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    counts_df = count_tokens(docs_df, batch_bytes=1000)
    assert set(counts_df.columns) == {*docs_df.columns, "n_bytes"}
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        (doc_id, len((text or "").encode()), len(token_ids(text)))
        for doc_id, text, *_ in make_edge_case_rows()
    )


@pytest.mark.parametrize("end_id, dtype", [(2, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_ids_in_order(spark, tmp_path, end_id, dtype):
    data = make_edge_case_rows() + [
        (doc_id, make_prose(doc_id, 30)) for doc_id in range(10, 60)
    ]
    output_dir = str(tmp_path / "token files")
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        manifest_df = write_token_files(
            with_clashing_columns(make_documents_df(spark, data)), output_dir, end_id
        )
    stored_rows = rows(
        read_token_files(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
    )

    expected = sort_rows(
        (doc_id, [*token_ids(text), end_id]) for doc_id, text, *_ in data
    )
    assert (
        sort_rows((doc_id, unpacked(ids)) for _, doc_id, _, ids in stored_rows)
        == expected
    )
    starts, doc_ids, lengths, ids = zip(*stored_rows)
    assert list(doc_ids) == [doc_id for doc_id, _ in expected]
    assert list(starts) == np.cumsum([0, *lengths[:-1]]).tolist()

    manifest_rows = rows(manifest_df, "token_base", "name")
    parts = [
        (token_base, Path(output_dir, "parts", name))
        for token_base, name in manifest_rows
    ]
    assert len(parts) > 1
    flat_ids = np.concatenate(
        [np.memmap(f"{path}.bin", dtype, "r") for _, path in parts]
    )
    assert flat_ids.tolist() == unpacked(b"".join(ids))
    offsets = [
        token_base + np.memmap(f"{path}.idx", "<u8", "r")[:-1]
        for token_base, path in parts
    ]
    assert np.concatenate(offsets).tolist() == list(starts)


def test_large_partition_writes_multiple_parts_and_orphan_files_are_ignored(
    spark, output
):
    data = [(doc_id, "word " * 250_000) for doc_id in range(3)]
    assert (
        write_token_files(
            make_documents_df(spark, data), output, 2, part_tokens=10
        ).count()
        == 3
    )
    # Simulate a partial file left by a failed task.
    Path(output, "parts", "000000-000-lost.bin").write_bytes(b"half")
    stored_rows = rows(read_token_files(spark, output), "doc_id", "start")
    assert stored_rows == [(doc_id, doc_id * 250_002) for doc_id in range(3)]


@pytest.mark.parametrize("is_stored", [True, False])
def test_range_partition_count_scales_with_input_bytes_beyond_shuffle_partitions(
    spark, tmp_path, monkeypatch, is_stored
):
    docs_df = make_documents_df(
        spark, [(doc_id, make_prose(doc_id, 100)) for doc_id in range(60)]
    )
    docs_df.write.parquet(input_dir := str(tmp_path / "texts"))
    docs_df = spark.read.parquet(input_dir)
    if not is_stored:
        docs_df = spark.createDataFrame(docs_df.collect(), docs_df.schema)
    monkeypatch.setattr(token_files, "RANGE_BYTES", 2000)
    partitioned_df = token_files._range_partition_and_sort(docs_df).selectExpr(
        "doc_id", "spark_partition_id()"
    )
    doc_ids, partition_ids = zip(*rows(partitioned_df))
    assert doc_ids == tuple(range(60)) and list(partition_ids) == sorted(partition_ids)
    assert len(set(partition_ids)) > get_shuffle_partitions(spark)


def test_heavily_duplicated_rows_are_distributed_across_parts(spark, output):
    data = [(doc_id, make_prose(doc_id, 5)) for doc_id in range(200)] + [
        (70, "the same")
    ] * 400
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        manifest_df = write_token_files(
            make_documents_df(spark, data, partitions=16), output, 2
        )
    assert max(rows(manifest_df, "n_docs")) < (
        2 * len(data) / get_shuffle_partitions(spark),
    )
    _, doc_ids, ids = zip(
        *rows(read_token_files(spark, output), "start", "doc_id", "ids")
    )
    expected = sorted((doc_id, [*token_ids(text), 2]) for doc_id, text in data)
    assert (
        list(doc_ids) == sorted(doc_ids)
        and sorted(zip(doc_ids, map(unpacked, ids))) == expected
    )


def test_write_cleans_up_only_files_from_its_own_failed_attempts(
    spark, output, monkeypatch
):
    original_write_part = token_files._write_part

    def write_then_fail_first_attempt(*args):
        sizes = original_write_part(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A made-up loss of an executor")
        return sizes

    monkeypatch.setattr(token_files, "_write_part", write_then_fail_first_attempt)
    unrelated_file = Path(output, "parts", "000000-000-foreign-0.bin")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_bytes(b"half")
    data = [(doc_id, make_prose(doc_id, 30)) for doc_id in range(5)]
    manifest_df = write_token_files(make_documents_df(spark, data), output, 2)

    part_names = [name for (name,) in rows(manifest_df, "name")]
    manifest_files = {
        f"{name}.{suffix}" for name in part_names for suffix in ("bin", "idx", "docs")
    }
    assert {file.name for file in unrelated_file.parent.iterdir()} == {
        *manifest_files,
        unrelated_file.name,
    }
    stored_rows = rows(read_token_files(spark, output), "doc_id", "ids")
    assert [unpacked(ids) for _, ids in stored_rows] == [
        [*token_ids(text), 2] for _, text in data
    ]


def test_empty_input_produces_empty_output(spark, output):
    assert rows(count_tokens(make_documents_df(spark, []))) == []
    assert rows(write_token_files(make_documents_df(spark, []), output, 2)) == []
    assert rows(read_token_files(spark, output)) == []
