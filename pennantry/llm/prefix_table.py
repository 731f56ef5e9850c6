"""Linear-time byte-pair encoding (BPE) using a table of each prefix's last token.

BPE repeatedly merges the lowest-ranked adjacent pair, leftmost on ties, until no merge applies.
A token sequence is a valid encoding if and only if all adjacent tokens are compatible, meaning
that encoding their concatenated text yields the same two tokens (Berglund and van der Merwe, 2023).
So only one of the pieces ending at a position is compatible with the preceding prefix's last token.
"""

import functools
import math
from collections.abc import Callable, Mapping
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

PAIR_CACHE_SIZE = 2**17


class _MergeState(NamedTuple):
    """One step in merging a piece into a token: its first and last parts and the next merge's rank."""

    first: str
    last: str
    next_rank: float


class PrefixTable:
    """BPE encoder for a vocabulary with the given token ``ids`` and merge ``ranks``.

    ``encode_unknown`` returns the token ids for an out-of-vocabulary character.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        ranks: Mapping[str, float],
        encode_unknown: Callable[[str], list[int]],
    ):
        self._ranks, self._spell = ranks, encode_unknown
        self._stages: dict[int, list[_MergeState]] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, token_id in ids.items():
            states = self._merge(piece)
            # Skip unreachable pieces, whose characters don't merge back into the piece itself.
            if states[-1].first == piece:
                self._stages[token_id] = states
                self._automaton.add_word(piece, (token_id, len(piece)))
        self._automaton.make_automaton()
        self._fits = functools.lru_cache(PAIR_CACHE_SIZE)(self.compatible)

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids by backtracking through the prefix table."""
        table = self.last_tokens(text)
        ids = []
        end = len(text)
        while end:
            token_id, length = table[end] or (None, 1)
            ids += (
                reversed(self._spell(text[end - 1])) if token_id is None else [token_id]
            )
            end -= length
        return ids[::-1]

    def last_tokens(self, text: str) -> list[tuple[int, int] | None]:
        """Return the id and length of each prefix's last token, or None where no piece matches."""
        table = [None] * (len(text) + 1)
        is_compatible = self._fits
        for end_index, match in self._automaton.iter(text):
            if table[end_index + 1] is None:
                previous = table[end_index + 1 - match[1]]
                if previous is None or is_compatible(previous[0], match[0]):
                    table[end_index + 1] = match
        return table

    def compatible(self, left_id: int, right_id: int) -> bool:
        """Replay both tokens' merges in rank order and check that no cross-boundary merge comes first."""
        left_states = iter(self._stages[left_id])
        right_states = iter(self._stages[right_id])
        left = next(left_states)
        right = next(right_states)
        while True:
            boundary_rank = self._ranks.get(left.last + right.first, math.inf)
            if boundary_rank < left.next_rank and boundary_rank <= right.next_rank:
                return False
            if right.next_rank < left.next_rank:
                right = next(right_states)
            elif left.next_rank < math.inf:
                left = next(left_states)
            else:
                return True

    def _merge(self, piece: str) -> list[_MergeState]:
        parts, states = list(piece), []
        while True:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            states.append(
                _MergeState(parts[0], parts[-1], min(ranks, default=math.inf))
            )
            if states[-1].next_rank == math.inf:
                return states
            merge_index = ranks.index(states[-1].next_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
