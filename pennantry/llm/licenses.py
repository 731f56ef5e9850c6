"""Detect licence notices in documents, even if they are rewrapped, commented out or edited.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects fingerprints from each template's
three-word shingles. Every document shingle is looked up in an inverted index of these. Where
enough of a template's fingerprints match, a banded alignment computes the coverage and span.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type

from pennantry.llm.alignment import BEGINS, CONTINUES, FREE, Alignment, align
from pennantry.llm.frames import with_struct_fields
from pennantry.llm.license_templates import TEMPLATES, LicenseTemplate
from pennantry.llm.ragged import Ragged, slice_by_bytes, lengths_to_offsets
from pennantry.llm.words import hash_ngrams, hash_words

SHINGLE_WORDS = 3
# Every window of this many consecutive template shingles contains a fingerprint.
WINNOW_WINDOW = 3
PREFILTER_BITS = 20
# Detects when a matched name is only the prefix of a longer one, as in MIT-0.
NAME_CONTINUATION_PATTERN = re.compile(rb"-\w")

NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "span_start": pa.int64(),
        "span_end": pa.int64(),
        "matched_text": pa.string(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
    verbatim_below: int = 16,
    max_drift: int = 64,
) -> DataFrame:
    """Add ``notices``: every licence notice in the full ``text``, in order. Needs no shuffle.

    Each notice has ``license``, ``coverage``, ``span_start`` and ``span_end`` (zero-based code
    point offsets), and the ``matched_text`` between them. Matching ignores punctuation, whitespace
    and ASCII case. Where notices overlap, the best match is kept, with ties going to the earlier
    template.

    Coverage is matched words / (template words + inserted words) and must reach ``min_coverage``.
    A template's key phrases (``deciding``) must match verbatim. A template with no key phrases and
    fewer than ``verbatim_below`` words must match in full, since any of its words could be the
    licence name. Edits may shift part of a notice by up to ``max_drift`` words.

    Null or empty texts have no notices. Rows, including duplicates, are scanned independently, and
    empty input gives empty output. An existing ``notices`` column is overwritten. The index is
    broadcast; its size depends only on the templates.
    """
    index = _Index.of(
        _compile_templates(templates, verbatim_below), min_coverage, max_drift
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(vars(index))

    @arrow_udf(from_arrow_type(pa.list_(NOTICE_TYPE)))
    def scan_udf(texts: pa.Array) -> pa.Array:
        notices = []
        for rows in slice_by_bytes(texts):
            notices += _scan_batch(texts[rows], _Index(**broadcast_index.value))
        return pa.array(notices, pa.list_(NOTICE_TYPE))

    return with_struct_fields(docs, struct(scan_udf("text").alias("notices")))


def winnow(hashes: np.ndarray, window: int = WINNOW_WINDOW) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


class _CompiledTemplate(NamedTuple):
    """A hashed template with its ``fingerprints`` keyed by position.

    ``certain`` lists the positions of required fingerprints, which no edit may remove.
    """

    license: str
    words: list[int]
    roles: list[int]
    fingerprints: dict[int, int]
    certain: list[int]

    def coverage(self, alignment: Alignment) -> float:
        return alignment.matched / (len(self.words) + alignment.inserted)


@dataclass
class _Index:
    """An inverted index of template fingerprints.

    ``postings`` maps each fingerprint to the (template, position) pairs that seed an alignment.
    A template with required fingerprints is indexed only under the rarest of them.
    """

    patterns: list[tuple]
    postings: dict[int, list[tuple[int, int]]]
    sieve: np.ndarray
    min_coverage: float
    max_drift: int

    @classmethod
    def of(
        cls, patterns: list[_CompiledTemplate], min_coverage: float, max_drift: int
    ) -> "_Index":
        counts = Counter(
            fp for pattern in patterns for fp in pattern.fingerprints.values()
        )
        postings = {fp: [] for fp in counts}
        prefilter = np.zeros(2**PREFILTER_BITS, bool)
        prefilter[[fp >> 64 - PREFILTER_BITS for fp in counts]] = True
        for pattern_id, (*_, fingerprints, required) in enumerate(patterns):
            rarest = sorted(required, key=lambda pos: counts[fingerprints[pos]])[:1]
            for pos in rarest or fingerprints:
                postings[fingerprints[pos]].append((pattern_id, pos))
        return cls(
            list(map(tuple, patterns)), postings, prefilter, min_coverage, max_drift
        )

    def hits(self, shingles: Ragged) -> dict[int, dict[int, list[int]]]:
        """Return the sorted positions of fingerprint matches, keyed by row and fingerprint."""
        hits_by_row = defaultdict(dict)
        candidates = np.flatnonzero(
            self.sieve[(shingles.values >> 64 - PREFILTER_BITS).view(np.int64)]
        )
        rows = shingles.offsets.searchsorted(candidates, "right") - 1
        columns = rows, candidates - shingles.offsets[rows], shingles.values[candidates]
        for row, pos, shingle in zip(*(column.tolist() for column in columns)):
            if shingle in self.postings:
                hits_by_row[row].setdefault(shingle, []).append(pos)
        return hits_by_row

    def occurrences(
        self, words: list[int], hits: dict[int, list[int]]
    ) -> Iterator[tuple[_CompiledTemplate, Alignment]]:
        """Yield template matches, aligning only where missing fingerprints fit the edit budget."""
        candidates = {
            (pattern_id, pos - pattern_pos)
            for fp, positions in hits.items()
            for pattern_id, pattern_pos in self.postings[fp]
            for pos in positions
        }
        for pattern_id, shift in sorted(candidates):
            pattern = _CompiledTemplate(*self.patterns[pattern_id])
            max_edits = int(len(pattern.words) / self.min_coverage) - len(pattern.words)
            band = min(max_edits, self.max_drift)
            missing = {
                pos
                for pos, fp in pattern.fingerprints.items()
                if not _any_within_band(hits.get(fp, ()), pos + shift, band)
            }
            if (
                missing.isdisjoint(pattern.certain)
                and len(missing) <= max_edits * SHINGLE_WORDS
            ):
                alignment = align(pattern.words, pattern.roles, words, shift, band)
                if alignment and pattern.coverage(alignment) >= self.min_coverage:
                    yield pattern, alignment


def _compile_templates(
    templates: Sequence[LicenseTemplate], verbatim_below: int
) -> list[_CompiledTemplate]:
    texts = _hash_text_words([template.text for template in templates])
    phrases = iter(
        _hash_text_words(
            [phrase for template in templates for phrase in template.deciding]
        )
    )
    patterns = []
    for template, words, shingles in zip(
        templates, texts, hash_ngrams(texts, SHINGLE_WORDS)
    ):
        words, roles, required = words.tolist(), [FREE] * len(words), []
        if len(words) < SHINGLE_WORDS:
            raise ValueError(
                f"A template needs at least {SHINGLE_WORDS} words: {template}"
            )
        key_phrases = [next(phrases).tolist() for _ in template.deciding]
        for phrase in key_phrases or [words] * (len(words) < verbatim_below):
            starts = [
                pos
                for pos in range(len(words))
                if words[pos : pos + len(phrase)] == phrase
            ]
            if not (phrase and starts):
                raise ValueError(
                    f"A deciding phrase is not in its template: {template}"
                )
            start, stop = starts[0], starts[0] + len(phrase)
            roles[start:stop] = [BEGINS] + [CONTINUES] * (len(phrase) - 1)
            if len(phrase) >= SHINGLE_WORDS:
                required += (
                    start + winnow(shingles[start : stop - SHINGLE_WORDS + 1])
                ).tolist()
        fingerprints = {
            pos: int(shingles[pos]) for pos in [*winnow(shingles).tolist(), *required]
        }
        patterns.append(
            _CompiledTemplate(template.license, words, roles, fingerprints, required)
        )
    return patterns


def _hash_text_words(texts: list[str]) -> Ragged:
    return hash_words(
        pa.array([f"{text} " for text in texts], pa.string()), _is_word_byte
    ).hashes


def _any_within_band(positions: Sequence[int], centre: int, band: int) -> bool:
    return bisect_left(positions, centre - band) < bisect_left(
        positions, centre + band + 1
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to words.

    These are ASCII letters and digits, and all non-ASCII bytes except Latin-1 symbols and general
    punctuation. A dot between two digits also counts, so that a version number is one word.
    """
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    is_word = is_digit | ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    is_word[1:-1] |= (data[1:-1] == ord(".")) & is_digit[:-2] & is_digit[2:]
    for lead, length in ((0xC2, 2), (0xE2, 3)):
        is_word.put(
            np.flatnonzero(data == lead)[:, None] + np.arange(length),
            False,
            mode="clip",
        )
    return is_word


def _scan_batch(column: pa.Array, index: _Index) -> list[list[tuple]]:
    # Append a space so that a trailing dot isn't tokenized with the next text's leading digits.
    texts = Ragged.from_arrow(column).append_to_rows(ord(" "))
    words = hash_words(texts.to_binary().view(pa.string()), _is_word_byte)
    notices = [[] for _ in range(len(texts))]
    for row, hits in index.hits(hash_ngrams(words.hashes, SHINGLE_WORDS)).items():
        row_slice = slice(*words.hashes.offsets[row : row + 2])
        starts, stops = (
            bounds[row_slice] - texts.offsets[row]
            for bounds in (words.starts, words.stops)
        )
        text = texts[row].tobytes()
        matches = [
            (pattern, alignment)
            for pattern, alignment in index.occurrences(
                words.hashes[row].tolist(), hits
            )
            if pattern.roles[-1] == FREE
            or not NAME_CONTINUATION_PATTERN.match(text, stops[alignment.stop - 1])
        ]
        char_offsets = lengths_to_offsets(texts[row] & 0xC0 != 0x80)
        for pattern, alignment in _remove_overlaps(matches, len(starts)):
            start = starts[alignment.start]
            stop = stops[alignment.stop - 1]
            span = char_offsets[[start, stop]]
            matched_bytes = text[start:stop]
            details = (
                pattern.coverage(alignment),
                *span,
                matched_bytes.decode(errors="replace"),
            )
            notices[row].append((pattern.license, *details))
    return notices


def _remove_overlaps(
    matches: list[tuple[_CompiledTemplate, Alignment]], num_words: int
) -> list[tuple[_CompiledTemplate, Alignment]]:
    """Greedily select non-overlapping matches, preferring high scores and few missing words."""
    is_covered = np.zeros(num_words, bool)
    selected = []
    matches.sort(
        key=lambda match: len(match[0].words) - match[1].matched - match[1].score
    )
    for pattern, alignment in matches:
        if not is_covered[alignment.start : alignment.stop].any():
            is_covered[alignment.start : alignment.stop] = True
            selected.append((pattern, alignment))
    return sorted(selected, key=lambda match: match[1].start)
