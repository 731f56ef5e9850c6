"""End-to-end tests for the corpus pipeline."""

from pathlib import Path

import corpus_pipeline
from pennantry.runtime import materialize_as_table, get_shared_folder
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    make_edge_case_rows,
    make_prose,
    token_ids,
    unpacked,
    with_clashing_columns,
)
from tests.support import rows


def test_every_stage_takes_effect_and_keeps_clean_documents(spark):
    langs = ["north", "south"]
    clean_rows = [
        (n, make_prose(n, n, langs[n % 2]), langs[n % 2], "abc"[n % 3])
        for n in range(100, 160)
    ]
    # A synthetic low-quality document, plus an exact duplicate and a near-duplicate of a clean one.
    low_quality_row = (
        200,
        " ".join(f"{word}$$$" for word in make_prose(1, 99).split()),
        "north",
        "a",
    )
    duplicates = [
        (201, clean_rows[0][1], "north", "b"),
        (202, mutate_text(clean_rows[0][1], 1, 1), "north", "c"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [*clean_rows, low_quality_row, *duplicates, *make_edge_case_rows()]
        )
    )

    dropped_ids, columns = [], docs_df.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize_as_table(stage(spark, docs_df, ""))
        assert docs_df.columns == columns
        dropped_ids.append(
            {
                row[0]
                for row in set(rows(input_df, "doc_id")) - set(rows(docs_df, "doc_id"))
            }
        )
    assert {1, 2, 3, 4} <= dropped_ids[0] and 200 in dropped_ids[1]
    assert dropped_ids[0] | dropped_ids[1] == {1, 2, 3, 4, 9, -(2**62), 200}
    assert dropped_ids[2] == {201, 202}
    assert (
        docs_df.count() > docs_df.distinct().count()
        and docs_df.where("lang IS NULL").isEmpty()
    )

    packed_df = corpus_pipeline.pack(spark, docs_df, "")
    total_tokens = sum(len(token_ids(text)) + 1 for (text,) in rows(docs_df, "text"))
    assert sum(length for (length,) in rows(packed_df, "length")) == total_tokens
    pieces = rows(packed_df, "doc_id", "piece", "copy")
    assert len(set(pieces)) == len(pieces) and max(copy for *_, copy in pieces) in (
        1,
        2,
    )


def test_cli_writes_token_ids_and_cleans_up_intermediate_stages(spark, tmp_path):
    data = [(n, make_prose(n, 100 + 300 * n), "north", "a") for n in range(5)]
    make_documents_df(spark, data).write.parquet(f"{tmp_path}/documents.parquet")
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_dirs = set(scratch_dir.glob("step-*"))
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences", "--ids"])
    assert len(set(scratch_dir.glob("step-*")) - existing_dirs) == 1
    output_df = spark.read.parquet(f"{tmp_path}/sequences")
    sequences = [unpacked(ids) for (ids,) in rows(output_df, "ids")]
    assert sorted(sum(sequences, [])) == sorted(
        sum(([*token_ids(row[1]), 0] for row in data), [])
    )
    assert max(map(len, sequences)) == 2048


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    docs_df = make_documents_df(spark, [(1, "kari"), (2, "42"), (3, None)])
    assert rows(corpus_pipeline.keep_identified(spark, docs_df, ""), "doc_id") == [(1,)]


def test_handles_empty_input(spark, output):
    make_documents_df(spark, []).write.parquet(f"{output}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, output)) == []
