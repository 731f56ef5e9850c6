"""Tests for the quality rules against a pure-Python reference implementation."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pennantry.llm import quality, queries, references
from pennantry.llm.quality import (
    assess_quality,
    drop_low_quality,
    build_language_references,
)
from pennantry.llm.text_profile import COUNT_COLUMNS
from pennantry.runtime import materialize_as_table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    with_clashing_columns,
    words,
)
from tests.support import force_large_data_plan, get_executed_plan, sort_rows, rows


def counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * len(repeated) > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def distance(p, q):
    probs = np.array([p, q]) / np.sum([p, q], axis=1, keepdims=True)
    mixture = np.broadcast_to(probs.mean(axis=0), probs.shape)
    return np.sqrt(
        (probs[probs > 0] * np.log2(probs[probs > 0] / mixture[probs > 0])).sum() / 2
    )


def make_corrupted_prose(lang):
    """Return deliberately corrupted variants of synthetic prose."""
    tokens = make_prose(1, 300, lang).split()
    return [
        " ".join(f"{word}###" for word in tokens),
        " ".join(word for word in tokens if len(word) > 4),
        " ".join(tokens).upper(),
        " ".join(map(str, range(300))),
    ]


@pytest.fixture(scope="module")
def clean():
    langs = ["north", "south", "east"]
    return [
        (n, make_prose(n, 50 + n % 300, langs[n % 3]), langs[n % 3])
        for n in range(100, 700, 7)
    ]


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng, alphabet = random.Random(1), [*"abA#|<>&*$%\U0001f600\xa0\r\t", *"     \n\n"]
    unique_words = [f"w{n}" for n in range(39)]
    texts = ["".join(rng.choices(alphabet, k=length)) for length in range(0, 900, 9)]
    texts += [
        "a a a a",
        "a a a",
        "a\n \n \na\na\r",
        " ".join(unique_words + unique_words[:13]),
    ]
    data = [*make_edge_case_rows(), *enumerate(texts, 10)]
    assessed_df = assess_quality(with_clashing_columns(make_documents_df(spark, data)))
    expected = sort_rows((doc_id, *counts(text)) for doc_id, text, *_ in data)
    assert rows(assessed_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    assert assessed_df.where(
        "kept IS NULL OR base_failed AND kept OR words <> 'mine'"
    ).isEmpty()


def test_jensen_shannon_distances_and_reference_tie_breaking(spark):
    class_freqs = [0.9, 0.0, 0.05, 0.05, 0.0, 0.0]
    word_freqs = [0.3, 0.2, 0.1, 0.4]
    identical_profiles = [
        (lang, 1, class_freqs, ["a", "of"], word_freqs) for lang in "yxz"
    ]
    references_df = spark.createDataFrame(
        identical_profiles, ["lang", "texts", "classes", "words", "shares"]
    )
    assessed_df = assess_quality(
        make_documents_df(spark, [(1, "a a of Big, 12 # ~ whale")]), references_df
    )
    [actual] = rows(assessed_df, "char_distance", "word_distance", "nearest_lang")
    assert actual[0] == pytest.approx(distance([18, 1, 1, 1, 2, 1], class_freqs))
    assert actual[1] == pytest.approx(distance([2, 1, 4, 1], word_freqs))
    assert actual[2] == "x"


def test_rejects_corrupted_text_and_keeps_prose_regardless_of_label(spark, clean):
    mislabelled = [
        (10, make_prose(10, 99), "south"),
        (11, make_prose(11, 99, "east"), None),
    ]
    data = [
        *clean,
        *mislabelled,
        *((n, text, "north") for n, text in enumerate(make_corrupted_prose("north"))),
    ]
    assessed_df = assess_quality(make_documents_df(spark, data))
    assert rows(assessed_df.where("NOT kept"), "doc_id", "base_failed") == [
        (n, False) for n in range(4)
    ]
    assert rows(assessed_df.where("doc_id IN (10, 11)"), "nearest_lang") == [
        ("east",),
        ("north",),
    ]


def test_rejects_only_corrupted_text_in_low_resource_languages(spark, clean):
    sizes = {f"lang{n}": 1 + n % 5 for n in range(300)} | {"west": 9}
    valid_rows = [
        (make_prose(seed, 100, lang), lang)
        for lang, size in sizes.items()
        for seed in range(size)
    ]
    corrupted_rows = [
        *((text, "west") for text in make_corrupted_prose("west")),
        (make_corrupted_prose("lone")[0], "lone"),
    ]
    corrupted_rows += [
        (make_corrupted_prose(f"lang{n}")[0], f"lang{n}") for n in range(10)
    ]
    data = [*clean, *((-n, *row) for n, row in enumerate(corrupted_rows + valid_rows))]
    rejected_df = assess_quality(make_documents_df(spark, data)).where("NOT kept")
    assert rows(rejected_df, "text", "lang") == sorted(corrupted_rows)


def test_duplicated_corrupted_text_does_not_skew_reference(spark, clean):
    assessed_df = assess_quality(
        make_documents_df(
            spark, clean + [(1, make_corrupted_prose("north")[0], "north")] * 200
        )
    )
    assert rows(assessed_df.where("kept"), "doc_id", "nearest_lang") == [
        row[::2] for row in clean
    ]


def test_filter_splits_once_without_python_udfs_or_materializing_text(
    spark, clean, output, monkeypatch
):
    data = [*clean, *[(1, make_corrupted_prose("north")[1], "north")] * 2, (2, None)]
    make_documents_df(spark, data).write.parquet(output)
    docs_df = spark.read.parquet(output)
    plans = []
    materialized_schemas = []
    references_df = build_language_references(docs_df)

    def materialize_spy(df, **options):
        plans.append(get_executed_plan(df))
        materialized_schemas.append(df.schema.simpleString())
        return materialize_as_table(df, **options)

    for module in (quality, references):
        monkeypatch.setattr(module, "materialize_as_table", materialize_spy)
    filtered_df = drop_low_quality(docs_df, references_df)
    assert rows(filtered_df, "doc_id", "text", "lang") == clean
    plans.append(get_executed_plan(filtered_df))
    assert not re.search(
        "Python|Arrow|Pandas", "".join(plans)
    ) and "text:" not in "".join(materialized_schemas)
    assert "".join(plans).count(r"[\x20\x09-\x0D], -1") == 1
    assert "hashpartitioning" not in plans[0] + plans[-1]
    monkeypatch.undo()
    with force_large_data_plan(spark, rows_per_task=1000):
        assert rows(drop_low_quality(docs_df, references_df)) == rows(filtered_df)


def test_handles_empty_input(spark):
    assert rows(assess_quality(make_documents_df(spark, []))) == []


def test_predictions_match_quality_labels(spark, data_dir):
    folder = data_dir / "sf0.01"
    assessed_df = queries.document_quality(spark, folder).where("NOT base_failed")
    labelled_df = assessed_df.join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    assert (
        np.mean(
            [
                prediction == label
                for prediction, label in rows(labelled_df, "kept", "quality")
            ]
        )
        > 0.99
    )
