"""Test the fill-in-the-middle transformation against a list-slicing reference implementation."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pennantry.llm import queries
from pennantry.llm.infilling import (
    CHARACTER_PATTERN,
    LINE_PATTERN,
    WORD_PATTERN,
    InfillingConfig,
    UnitSplitter,
    fill_in_middle,
    restore_text,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import sort_rows, rows

RESULT_COLUMNS = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]


def reference_infill(doc_id, text, config):
    units = re.findall(config.unit, text)
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    contains_marker = any(marker in text for marker in config.markers)
    if not text or contains_marker or draws[2] % 100 >= config.percent:
        return doc_id, len(units), "plain", None, None, text
    start, stop = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = ["".join(part) for part in (units[:start], units[stop:], units[start:stop])]
    marked_parts = dict(zip("psm", map("".join, zip(config.markers, parts))))
    form = "spm" if draws[3] % 100 < config.spm_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        len(parts[0]),
        len(parts[2]),
        "".join(map(marked_parts.get, form)),
    )


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(seed=7),
        InfillingConfig(WORD_PATTERN, 1, 50, 20),
        InfillingConfig(CHARACTER_PATTERN, markers=("«", "»", "§")),
    ],
)
def test_output_matches_reference_and_round_trips(spark, infilling):
    edge_cases = [
        "\n",
        "\n\n\n",
        "a\r\nb c\n",
        "<P",
        "x\n<\nS>\n<M\n>",
        "a\n<M>\nb",
        "«\U0001f600\n",
    ]
    texts = [
        *edge_cases * 5,
        *(make_prose(seed, seed, "east").replace(". ", ".\n") for seed in range(90)),
    ]
    data = [*make_edge_case_rows(), *enumerate(texts, 10)]
    docs = with_clashing_columns(make_documents_df(spark, data)).selectExpr(
        "*", "1 AS n", "'mine' AS digest"
    )
    result = fill_in_middle(docs, infilling)
    expected = sort_rows(
        reference_infill(doc_id, text or "", infilling) for doc_id, text, *_ in data
    )
    assert rows(result, *RESULT_COLUMNS) == expected
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert sorted(result.columns) == sorted({*docs.columns, *RESULT_COLUMNS})
    restored = restore_text(col("output"), col("form"), infilling)
    for text, restored_text, digest in rows(result.select("text", restored, "digest")):
        assert (restored_text, digest) == (text or "", "mine")


@settings(deadline=None, database=None)
@given(
    st.text("ab \n\r", max_size=30),
    st.sampled_from([LINE_PATTERN, WORD_PATTERN, CHARACTER_PATTERN]),
)
def test_chunked_matching_finds_same_boundaries(text, pattern):
    expected = [0, *(match.end() for match in re.finditer(pattern, text))]
    assert (
        list(UnitSplitter(pattern).boundaries(text))
        == list(UnitSplitter(pattern, 3).boundaries(text))
        == expected
    )


def test_splits_text_with_too_many_lines_for_single_match():
    assert UnitSplitter(LINE_PATTERN).cut(b"\n" * 12_000_000, 5, 11_000_000)[:3] == (
        12_000_000,
        5,
        10_999_995,
    )


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "a*"},
        {"markers": ("<P>", "<P>", "<M>")},
        {"markers": ("ab", "bc", "d")},
    ],
)
def test_rejects_ambiguous_config(options):
    with pytest.raises(ValueError):
        InfillingConfig(**options)


def test_raises_when_units_do_not_cover_text():
    with pytest.raises(ValueError, match="don't cover"):
        UnitSplitter(r"\w+").boundaries("two words")


def test_empty_input_returns_no_rows(spark):
    assert rows(fill_in_middle(make_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    assert rows(queries.infilled_documents(spark, folder)) == run_reference_sql(
        folder, "infilled_documents"
    )
