"""Test language identification on unseen texts."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pennantry.llm import queries
from pennantry.llm.language import (
    identify_language,
    make_codewords,
    train_language_model,
)
from pennantry.llm.ngrams import NUM_FEATURES, HASH_FACTOR, NUM_BYTE_PAIRS
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    make_cjk_text,
    with_clashing_columns,
)
from tests.support import rows


def make_labelled_rows(seeds, num_words):
    return [
        (seed, make_prose(seed, num_words, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


def features(text):
    words = re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    padded = b" " + b" ".join(words) + b"   "
    counts = Counter()
    for start in range(len(padded) - 3):
        bigram, *longer_ngrams = (
            int.from_bytes(padded[start : start + n], "little") for n in (2, 3, 4)
        )
        counts.update(
            [
                bigram,
                *(
                    NUM_BYTE_PAIRS + (ngram * int(HASH_FACTOR) % 2**32 >> 16)
                    for ngram in longer_ngrams
                ),
            ]
        )
    return np.bincount(list(counts), list(counts.values()), NUM_FEATURES)


@pytest.fixture(scope="module")
def model(spark):
    data = make_labelled_rows(range(100, 160), 100) + make_edge_case_rows()
    return train_language_model(
        with_clashing_columns(make_documents_df(spark, data)), per_language=30
    )


def test_short_unseen_texts_are_identified(spark, model):
    predictions = identify_language(
        make_documents_df(spark, make_labelled_rows(range(200, 250), 6)), model
    )
    assert all(
        lang == predicted for lang, predicted in rows(predictions, "lang", "lang_pred")
    )
    assert predictions.where("ambiguous OR score NOT BETWEEN 0.9 AND 1").isEmpty()


def test_margins_match_ngram_count_reference(spark):
    data = sorted(make_labelled_rows([1], 200), key=lambda row: row[2])
    model = train_language_model(make_documents_df(spark, data))
    frequencies = np.array(
        [counts / counts.sum() for counts in (features(row[1]) for row in data)]
    )
    smoothing = 0.02 * (frequencies.max(axis=0) + 1 / NUM_FEATURES)
    texts = [
        "Ka, 12  bo!",
        make_prose(2, 9000, "east"),
        "ä",
        f"{make_prose(3, 9)} {make_prose(4, 9, 'west')}",
    ]
    for counts, margins in zip(map(features, texts), model.measure(pa.array(texts))[0]):
        for bit, margin in zip(model.codewords.T, margins):
            log_pos, log_neg = (
                np.log(frequencies[bit == sign].max(axis=0) + smoothing)
                for sign in (1, -1)
            )
            expected = counts @ (log_pos - log_neg) / np.sqrt(counts.sum())
            assert margin == pytest.approx(expected, rel=1e-3, abs=1e-2)


def test_identifies_300_languages_and_enforces_max_languages(spark):
    languages = [f"lang{i}" for i in range(300)]
    train_df = make_documents_df(
        spark, [(1, make_prose(1, 300, lang), lang) for lang in languages]
    )
    test_df = make_documents_df(
        spark, [(2, make_prose(2, 60, lang), lang) for lang in languages]
    )
    predictions = identify_language(test_df, train_language_model(train_df))
    assert predictions.where("ambiguous OR lang <> lang_pred").isEmpty()
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(train_df, max_languages=299)


def test_unseen_script_is_ambiguous(spark):
    latin_rows = [row for row in make_labelled_rows(range(20), 100) if row[2] != "east"]
    texts = [
        *(make_prose(seed, 100, "east") for seed in range(40)),
        make_cjk_text(1, 300),
    ]
    model = train_language_model(make_documents_df(spark, latin_rows))
    predictions = identify_language(make_documents_df(spark, enumerate(texts)), model)
    assert predictions.where(
        "NOT ambiguous OR score > 0.2 OR lang_pred = 'und'"
    ).isEmpty()


def test_duplicate_training_texts_do_not_change_model(spark, model):
    data = make_labelled_rows(range(100, 160), 100) + make_edge_case_rows()
    duplicates = [(doc_id, *data[0][1:]) for doc_id in range(500)] + data * 2
    retrained = train_language_model(
        make_documents_df(spark, data + duplicates), per_language=30
    )
    assert np.array_equal(retrained.weights, model.weights)
    assert np.array_equal(retrained.trust, model.trust)


def test_prediction_uses_full_text(spark, model):
    text = f"{make_prose(1, 20_000, 'west')} {make_prose(2, 60_000, 'east')}"
    assert rows(
        identify_language(make_documents_df(spark, [(1, text)]), model), "lang_pred"
    ) == [("east",)]


def test_decode_corrects_single_bit_errors_and_gives_ties_low_margin(model):
    for language, codeword in zip(model.languages, model.codewords):
        for error_mask in np.eye(len(codeword)):
            assert model.decode(5 * codeword * (1 - 2 * error_mask))[0] == language
    assert model.decode(5.0 * (model.codewords[0] + model.codewords[1]))[2] < 0.1


@pytest.mark.parametrize("languages", [4, 5, 6, 40, 250, 700])
def test_codewords_meet_minimum_hamming_distance(languages):
    pairs = combinations(make_codewords(languages), 2)
    assert min((left != right).sum() for left, right in pairs) > 3


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    predictions = identify_language(docs, model)
    assert set(predictions.columns) == {*docs.columns, "lang_pred", "ambiguous"}
    assert predictions.count() == len(make_edge_case_rows())
    undetermined = rows(
        predictions.where("lang_pred = 'und'"), "doc_id", "score", "ambiguous"
    )
    assert undetermined == [(doc_id, 0.0, True) for doc_id in (1, 2, 3, 4)]


@pytest.mark.parametrize(
    "training, expected", [([], "und"), ([(1, "kari", "north")], "north")]
)
def test_handles_zero_or_one_training_language(spark, training, expected):
    model = train_language_model(make_documents_df(spark, training))
    predictions = identify_language(make_documents_df(spark, [(1, "bolo")]), model)
    assert rows(predictions, "lang_pred") == [(expected,)]
    assert rows(identify_language(make_documents_df(spark, []), model)) == []


def test_held_out_accuracy(spark, data_dir):
    folder = data_dir / "sf0.01"
    predictions = queries.document_languages(spark, folder).where("held_out")
    pairs = rows(
        predictions.join(queries.read_documents(spark, folder), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert np.mean([lang == predicted for lang, predicted in pairs]) > 0.99
