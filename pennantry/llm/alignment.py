"""Word-level banded local alignment of a template against a text."""

from collections.abc import Sequence
from typing import NamedTuple

# Template word roles: outside any required phrase, beginning one, or continuing one.
FREE, BEGINS, CONTINUES = range(3)
MATCH_SCORE, EDIT_COST = 2, 1


class Alignment(NamedTuple):
    """A span of words ``[start, stop)`` in a text that matches ``matched`` template words.

    ``inserted`` counts the words in the span that are not aligned to any template word.
    """

    score: int
    matched: int
    inserted: int
    start: int
    stop: int


def align(
    template: Sequence[int],
    roles: Sequence[int],
    words: Sequence[int],
    shift: int,
    band: int,
) -> Alignment | None:
    """Find the best alignment with template word ``i`` within ``band`` of text word ``i + shift``.

    Every required phrase must match exactly, with no substitutions, deletions or insertions.
    """
    required_indices = [index for index, role in enumerate(roles) if role != FREE]
    max_start = min(required_indices, default=len(roles))
    min_end = max(required_indices, default=0)
    best, prev_row = None, {}
    for index, (template_word, role, next_role) in enumerate(
        zip(template, roles, [*roles[1:], FREE])
    ):
        row = {}
        for pos in range(
            max(index + shift - band, 0), min(index + shift + band + 1, len(words))
        ):
            candidates = []
            diagonal = prev_row.get(pos - 1)
            left = row.get(pos - 1)
            if words[pos] == template_word:
                new_start = (0, 0, 0, pos) if index <= max_start else None
                if prev := max(filter(None, (diagonal, new_start)), default=None):
                    candidates.append((prev[0] + MATCH_SCORE, prev[1] + 1, *prev[2:]))
                    if index >= min_end and (
                        best is None or candidates[0][:2] > best[:2]
                    ):
                        best = Alignment(*candidates[0], pos + 1)
            if role == FREE:
                substituted_or_deleted = filter(None, (diagonal, prev_row.get(pos)))
                candidates += [
                    (score - EDIT_COST, *rest)
                    for score, *rest in substituted_or_deleted
                ]
            if left and next_role != CONTINUES:
                candidates.append((left[0] - EDIT_COST, left[1], left[2] + 1, left[3]))
            if candidates and (max(candidates)[0] > 0 or index >= max_start):
                row[pos] = max(candidates)
        prev_row = row
    return best
