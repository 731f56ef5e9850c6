"""Second-level PartEnum, which links similar sets within one tile of hot-signature documents.

Sets in a candidate group share most signatures because they share a core of shingles. Each set is
reduced to its residual, the symmetric difference from that core, which preserves pairwise
distances. Shingles unique to one set add to its distance from every other set, so they are dropped
and deducted from the allowed distance. Signatures are recomputed on the residuals for that smaller
distance, and pairs that share enough signatures are verified exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pennantry.llm.partenum import PartEnum
from pennantry.llm.ragged import Ragged, enumerate_rows
from pennantry.operators.components import find_component_roots

LINK_ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)
# Approximate number of shingles compared per batch. Each set adds a fixed overhead to its count.
SHINGLES_PER_BATCH = 2**21
SET_OVERHEAD = 16
# Signature matches are summed as uint8, so a larger batch could overflow.
SIGNATURES_PER_BATCH = 255


class CandidateGroup:
    """A group of possibly similar ``sets``, which may omit unique shingles counted in ``sizes``."""

    def __init__(self, sets: Ragged, sizes: np.ndarray, scheme: PartEnum):
        encoded = pa.array(sets.values).dictionary_encode()
        shingles = encoded.dictionary.to_numpy()
        shingle_ids = encoded.indices.to_numpy()
        doc_freq = np.bincount(shingle_ids)
        set_ids = sets.owners
        self._sizes, self._shingles = sizes, len(shingles)
        self._private = sizes - np.bincount(
            set_ids[(doc_freq > 1)[shingle_ids]], minlength=len(sets)
        )
        self._rests = _differences_from_core(len(sets), set_ids, shingle_ids, doc_freq)
        cost_per_row = len(self._rests.values) + SET_OVERHEAD * len(sets)
        self.most_rows = max(1, SHINGLES_PER_BATCH // cost_per_row)

        # Two sets are similar if the distance between residuals is at most (slack_a + slack_b) / unit.
        self._unit = 100 + scheme.percent
        self._slack = (100 - scheme.percent) * sizes - self._unit * self._private
        self._distance = int(np.sort(self._slack)[-2:].sum() // self._unit)
        residuals = Ragged(shingles[self._rests.values], self._rests.offsets)
        self._codes, self._per_difference = scheme.sign_within(
            residuals, max(self._distance, 0)
        )

    def hopeful(self) -> np.ndarray:
        """Return a mask of the sets with enough slack to match after deducting unique shingles."""
        return (self._slack + self._slack.max() >= 0) & (self._distance >= 0)

    def candidates(self, probes: np.ndarray, offset: int) -> np.ndarray:
        """Return a mask of the pairs that share enough signatures to be similar.

        The mask has one row per probe and one column per set from ``offset`` onward.
        """
        max_distance = (self._slack[probes, None] + self._slack[offset:]) // self._unit
        matches_needed = len(self._codes) - self._per_difference * max_distance
        for start in range(0, len(self._codes), SIGNATURES_PER_BATCH):
            codes = self._codes[start : start + SIGNATURES_PER_BATCH]
            matches = (
                np.ascontiguousarray(codes[:, probes])[:, :, None]
                == codes[:, None, offset:]
            )
            matches_needed -= matches.view(np.uint8).sum(axis=0, dtype=np.uint8)
        return matches_needed <= 0

    def check(
        self, probes: np.ndarray, probe_idx: np.ndarray, right: np.ndarray
    ) -> list[np.ndarray]:
        """Verify the candidate pairs ``(probes[probe_idx], right)`` exactly.

        Returns the left indices, right indices and Jaccard similarities of the similar pairs.
        """
        probe_sets = self._rests.take(probes)
        right_sets = self._rests.take(right)
        left = probes[probe_idx]
        bitmap = np.zeros((len(probes), self._shingles), bool)
        bitmap[probe_sets.owners, probe_sets.values] = True
        overlap = Ragged(
            bitmap[np.repeat(probe_idx, right_sets.lengths), right_sets.values],
            right_sets.offsets,
        ).sums()
        distance = probe_sets.lengths[probe_idx] + right_sets.lengths - 2 * overlap
        is_similar = distance * self._unit <= self._slack[left] + self._slack[right]
        distance += self._private[left] + self._private[right]
        size_sum = self._sizes[left] + self._sizes[right]
        return [
            column[is_similar]
            for column in (left, right, (size_sum - distance) / (size_sum + distance))
        ]


def find_tile_links(
    build_side: pa.Table, probe_side: pa.Table, scheme: PartEnum, every: bool
) -> pa.Table:
    """Link the ``component`` IDs of similar pairs that have at least one set in ``probe_side``.

    Each row holds a set's ``size`` and its shared ``shingles``, rarest first. If ``every`` is true,
    all links are returned. Otherwise already connected sets are skipped, and each component is
    linked to the lowest component ID it merges with, with a null ``jaccard``.
    """
    columns = ["component", "size", "shingles"]
    sides = [side.select(columns) for side in (probe_side, build_side) if len(side)]
    table = pa.concat_tables(sides, promote_options="permissive")
    sets = Ragged.from_lists(table["shingles"])
    sizes = table["size"].to_numpy()
    labels, component = np.unique(table["component"].to_numpy(), return_inverse=True)
    root, links = np.arange(len(labels)), []
    for members in _find_candidate_groups(sets, sizes, scheme):
        is_probe_side = members < len(probe_side)
        label_idx = component[members]
        if not is_probe_side.any() or np.ptp(root[label_idx]) == 0:
            continue
        group = CandidateGroup(sets.take(members), sizes[members], scheme)
        # Start with small batches, since the first few probes may connect the whole group.
        pending, batch_size = group.hopeful(), 1
        while len(
            probes := _select_probe_sets(pending, is_probe_side, root[label_idx])[
                :batch_size
            ]
        ):
            offset = pending.argmax()
            member_roots = root[label_idx]
            is_unresolved = pending[offset:] & (
                member_roots[probes, None] != member_roots[offset:]
            )
            probe_idx, right = np.nonzero(
                group.candidates(probes, offset) & is_unresolved
            )
            left, right, jaccard = group.check(probes, probe_idx, right + offset)
            pending[probes], batch_size = False, min(2 * batch_size, group.most_rows)
            if every:
                links.append(
                    [labels[label_idx[left]], labels[label_idx[right]], jaccard]
                )
            elif len(left):
                root = find_component_roots(
                    len(labels), member_roots[left], member_roots[right]
                )[root]
    merged = np.flatnonzero(labels[root] != labels)
    links.append(
        [labels[merged], labels[root[merged]], pa.nulls(len(merged), pa.float64())]
    )
    return pa.Table.from_batches(
        [pa.record_batch(arrays, schema=LINK_ARROW_SCHEMA) for arrays in links]
    )


def _select_probe_sets(
    pending: np.ndarray, is_probe_side: np.ndarray, component: np.ndarray
) -> np.ndarray:
    """Return the pending sets on the probe side or outside the largest component, whichever are fewer.

    Every unresolved pair includes a set of each kind, so either choice covers all pairs.
    """
    is_outside = component != np.bincount(component).argmax()
    return min(
        np.flatnonzero(pending & is_probe_side),
        np.flatnonzero(pending & is_outside),
        key=len,
    )


def _find_candidate_groups(
    sets: Ragged, sizes: np.ndarray, scheme: PartEnum
) -> Iterator[np.ndarray]:
    """Yield groups covering all similar pairs, which must share a size band and a prefix shingle."""
    prefix_lengths = sets.lengths + 1 - (scheme.percent * sizes + 99) // 100
    set_ids, positions = enumerate_rows(prefix_lengths)
    prefixes = Ragged.of_lengths(
        sets.values[sets.offsets[set_ids] + positions], prefix_lengths
    )
    size_band, last_band = scheme.bands(sizes)
    for band in np.unique(size_band):
        members = np.flatnonzero((size_band <= band) & (band <= last_band))
        band_prefixes = prefixes.take(members)
        _, first, inverse = np.unique(
            band_prefixes.values, return_index=True, return_inverse=True
        )
        group_ids = find_component_roots(
            len(members), band_prefixes.owners, band_prefixes.owners[first[inverse]]
        )
        sorted_members = members[np.argsort(group_ids, kind="stable")]
        for group in Ragged.of_lengths(
            sorted_members, np.unique(group_ids, return_counts=True)[1]
        ):
            if len(group) > 1 and size_band[group].max() == band:
                yield group


def _differences_from_core(
    num_sets: int, set_ids: np.ndarray, shingle_ids: np.ndarray, doc_freq: np.ndarray
) -> Ragged:
    """Return each set's residual: its missing core shingles plus its shared non-core shingles.

    The core consists of the shingles that appear in more than half of the sets.
    """
    in_core = 2 * doc_freq > num_sets
    core = np.flatnonzero(in_core)
    is_core_entry = in_core[shingle_ids]
    is_missing = np.ones((num_sets, len(core)), bool)
    is_missing[
        set_ids[is_core_entry],
        (np.cumsum(in_core, dtype=np.int32) - 1)[shingle_ids[is_core_entry]],
    ] = False
    missing_set_ids, missing_core_idx = np.nonzero(is_missing)
    is_extra = (~in_core & (doc_freq > 1))[shingle_ids]
    set_ids = np.concatenate([missing_set_ids, set_ids[is_extra]])
    residuals = np.concatenate([core[missing_core_idx], shingle_ids[is_extra]])[
        np.argsort(set_ids, kind="stable")
    ]
    return Ragged.of_lengths(residuals, np.bincount(set_ids, minlength=num_sets))
