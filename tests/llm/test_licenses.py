"""Tests for detecting licence notices embedded in synthetic text."""

import random
import re
from functools import cache

import numpy as np
import pytest

from pennantry.llm.license_templates import TEMPLATES, LicenseTemplate
from pennantry.llm.licenses import WINNOW_WINDOW, scan_licenses, winnow
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    with_clashing_columns,
)
from tests.support import rows

# The longest template text for each licence.
HEADERS = {
    template.license: template.text
    for template in sorted(TEMPLATES, key=lambda t: len(t.text))
}


def detect_notices(spark, *texts, **options):
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(texts)), **options)
    return [notices for _, notices in rows(scanned_df, "doc_id", "notices")]


def words(text):
    return re.findall(r"(?:[a-z0-9]|(?<=\d)\.(?=\d))+", text.lower())


def reference_alignment(template, text):
    """Return the best local alignment's score and match count. A deciding phrase counts as one step."""
    marked, text_words = " ".join(words(template.text)), words(text)
    for phrase in map(words, template.deciding):
        marked = marked.replace(" ".join(phrase), "_".join(phrase), 1)
    steps = [step.split("_") for step in marked.split()]
    required_steps = [index for index, step in enumerate(steps) if len(step) > 1]

    @cache
    def align_from(index, pos):
        candidates = [(0, 0) if index > required_steps[-1] else (-np.inf, 0)]
        if index < len(steps) and pos < len(text_words):
            size = len(steps[index])
            if text_words[pos : pos + size] == steps[index]:
                score, matched = align_from(index + 1, pos + size)
                candidates.append((score + 2 * size, matched + size))
            for template_skip, text_skip in [(0, 1), (1, 0), (1, 1)][
                : 3 if size == 1 else 1
            ]:
                score, matched = align_from(index + template_skip, pos + text_skip)
                candidates.append((score - 1, matched))
        return max(candidates)

    return max(
        align_from(index, pos)
        for index in range(required_steps[0] + 1)
        for pos in range(len(text_words))
    )


def test_detects_every_template_with_full_coverage_and_correct_span(spark):
    prefix = f"\U0001f600 {make_prose(1, 40, 'east')}\n"
    texts = [f"{prefix}{template.text}\n{make_prose(2, 9)}" for template in TEMPLATES]
    for template, text, [notice] in zip(
        TEMPLATES, texts, detect_notices(spark, *texts)
    ):
        assert (notice["license"], notice["coverage"]) == (template.license, 1)
        assert text[notice["span_start"] : notice["span_end"]] == notice["matched_text"]
        assert notice["matched_text"] == template.text.rstrip(".:")


def test_edited_and_commented_header_has_partial_coverage(spark):
    edited = (
        HEADERS["MIT"]
        .replace("free of charge, ", "")
        .replace("person", "nice human", 1)
    )
    commented = "# " + edited.upper().replace(", ", ",\n# ").replace('"', "“")
    [[notice], truncated_notices] = detect_notices(
        spark, f"{make_prose(1, 30_000)}\n{commented}", HEADERS["MIT"][:200]
    )
    assert (notice["license"], notice["coverage"]) == (
        "MIT",
        pytest.approx(63 / (67 + 1)),
    )
    assert notice["matched_text"] == commented[2:-1]
    assert truncated_notices == []


def test_distinguishes_related_licenses_and_versions(spark):
    gnu_notice = (
        " * This library is free software; you can redistribute it and/or\n * modify it under the "
        "terms of the GNU {} Public\n * License as published by the Free Software Foundation; "
        "either\n * version {} of the License, or (at your option) any later version."
    )
    cc_notice = "This work is licensed under a Creative Commons {} License."
    expected = {
        gnu_notice.format("General", "2"): ["GPL-2.0"],
        gnu_notice.format("General", "3"): ["GPL-3.0"],
        gnu_notice.format("Lesser General", "2.1"): ["LGPL-2.1"],
        gnu_notice.format("Lesser General", "3"): ["LGPL-3.0"],
        gnu_notice.format("Affero General", "3"): ["AGPL-3.0"],
        gnu_notice.format("Greater General", "3"): [],
        gnu_notice.format("General", "2.1"): [],
        HEADERS["BSD-2-Clause"] + " THIS SOFTWARE IS PROVIDED AS IS": ["BSD-2-Clause"],
        HEADERS["BSD-3-Clause"].replace("the copyright holder", "Kari Ltd"): [
            "BSD-3-Clause"
        ],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "// SPDX-License-Identifier: MIT-0": [],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        cc_notice.format("Attribution-NonCommercial 4.0 International"): [
            "CC-BY-NC-4.0"
        ],
        cc_notice.format("Attribution-NonCommercial-NoDerivs 3.0 Unported"): [
            "CC-BY-NC-ND-3.0"
        ],
    }
    actual = [
        [notice["license"] for notice in notices]
        for notices in detect_notices(spark, *expected)
    ]
    assert dict(zip(expected, actual)) == expected


def test_edited_notices_match_unbanded_reference_alignment(spark):
    rng, texts = random.Random(0), []
    templates = [t for t in TEMPLATES if 30 <= len(words(t.text)) <= 70]
    for template in templates * 2:
        tokens = words(template.text)
        for pos in rng.sample(range(len(tokens)), rng.randrange(8)):
            tokens[pos] = rng.choice(
                ["", "ka", f"{tokens[pos]} ri", f"{tokens[pos]} mi mi mi mi"]
            )
        texts.append(
            f"{make_prose(len(texts), 5)} {' '.join(tokens)} {make_prose(0, 5)}"
        )
    results = detect_notices(spark, *texts, templates=templates, min_coverage=0.6)
    assert 0.3 < np.mean(list(map(len, results))) < 1
    for text, notices in zip(texts, results):
        alignments = [
            (len(words(t.text)), *reference_alignment(t, text), t.license)
            for t in templates
        ]
        candidates = [
            entry for entry in alignments if entry[1] > 0 and entry[2] >= 0.6 * entry[0]
        ]
        best = sorted(candidates, key=lambda entry: entry[0] - entry[1] - entry[2])[:1]
        assert [notice["license"] for notice in notices] == [entry[3] for entry in best]
        for notice, (size, _, matched, _) in zip(notices, best):
            assert notice["coverage"] <= matched / max(
                size, len(words(notice["matched_text"]))
            )


def test_fuzzy_matching_of_short_templates_is_opt_in(spark):
    templates = [LicenseTemplate("own", "Do what you like with it")]
    text = "Do what you like with this"
    assert detect_notices(spark, text, templates=templates) == [[]]
    [[notice]] = detect_notices(spark, text, templates=templates, verbatim_below=0)
    assert notice["coverage"] == pytest.approx(5 / 6)


def test_returns_multiple_and_repeated_notices_in_order(spark):
    text = (
        "All rights reserved. " * 3
        + "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0."
    )
    [notices] = detect_notices(spark, text)
    expected = [*["All-Rights-Reserved"] * 3, "CC-BY-NC-4.0", "CC-BY-4.0"]
    assert [notice["license"] for notice in notices] == expected


def test_ignores_near_matches_of_short_notices(spark):
    assert detect_notices(spark, "Released under the Moon License.", "All rights") == [
        [],
        [],
    ]


def test_custom_template_ties_resolve_to_first_template(spark):
    templates = [
        LicenseTemplate(name, "Do what you like") for name in ("first", "second")
    ]
    [[notice]] = detect_notices(spark, "Do what you like!", templates=templates)
    assert notice["license"] == "first"


def test_winnowing_selects_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(0).integers(0, 50, 1000))
    assert (
        np.diff([-1, *positions, 1000]).max() <= WINNOW_WINDOW and len(positions) < 600
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    scanned_df = scan_licenses(
        with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    )
    assert rows(scanned_df, "notices", "size") == [([], "mine")] * len(
        make_edge_case_rows()
    )
    assert detect_notices(spark) == []
