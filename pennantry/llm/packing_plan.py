"""Compute a bin-packing plan from the histogram of piece lengths.

Solves the configuration linear program (LP), rounds part of the solution to whole sequences, and
solves again for the residual demand. Runtime scales with the capacity times the number of distinct
lengths (a few seconds at 2,048), not with the number of pieces.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from pennantry.llm.configurations import (
    Solution,
    as_configurations,
    solve_configuration_lp,
)
from pennantry.llm.ragged import Ragged

# Share of a solution's fractional parts to round before solving again for the residual demand.
ROUNDING_BATCH_FRACTION = 1 / 2
# Configurations with a fractional part below this threshold are never rounded up.
MIN_FRACTION = 0.02


class Run(NamedTuple):
    """A layout of ``(length, count)`` pairs in ``pieces``, repeated ``sequences`` times."""

    pieces: tuple[tuple[int, int], ...]
    sequences: int


class PackingPlan(NamedTuple):
    """Runs ``rounded`` from the LP solution, plus best-fit runs for the ``residue``."""

    rounded: list[Run]
    residue: list[Run]

    @property
    def runs(self) -> list[Run]:
        return self.rounded + self.residue

    def sequences(self) -> int:
        return sum(run.sequences for run in self.runs)


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Plan runs of sequences that hold exactly the given number of pieces of each length.

    Best-fit decreasing provides each LP's initial configurations. Rounding continues until all
    pieces are packed. The last rounding steps are discarded if best fit packs the same pieces into
    fewer sequences, so the plan is never worse than best fit alone.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    best_plan = plan = PackingPlan([], best_fit_decreasing(remaining))
    solution = None
    while remaining.any():
        solution = solve_configuration_lp(
            remaining, as_configurations(run.pieces for run in plan.residue), solution
        )
        runs, remaining = _round_solution(solution, remaining)
        plan = PackingPlan(plan.rounded + runs, best_fit_decreasing(remaining))
        best_plan = min(plan, best_plan, key=PackingPlan.sequences)
    return best_plan


def best_fit_decreasing(demand: np.ndarray) -> list[Run]:
    """Pack pieces longest first into the tightest-fitting sequences, a whole run at a time."""
    bins = [(len(demand) - 1, Run((), int(demand.sum())))]
    for length, remaining in reversed(list(enumerate(demand.tolist()))):
        while remaining:
            free_space, run = bins.pop(bisect_left(bins, (length,)))
            count = min(free_space // length, remaining)
            num_filled = min(run.sequences, remaining // count)
            remaining -= num_filled * count
            insort(
                bins,
                (
                    free_space - count * length,
                    Run((*run.pieces, (length, count)), num_filled),
                ),
            )
            if num_filled < run.sequences:
                insort(bins, (free_space, Run(run.pieces, run.sequences - num_filled)))
    return [run for _, run in bins if run.pieces]


def _round_solution(
    solution: Solution, demand: np.ndarray
) -> tuple[list[Run], np.ndarray]:
    """Round an LP solution to at least one sequence; return the runs and the remaining demand.

    All integer parts are used. Fractional parts with the longest pieces are rounded first, since
    those pieces are the hardest to fit. Each length gets as many extra sequences as its fractions
    sum to, taken from the largest fractions whose pieces are still available.
    """
    configurations = solution.configurations
    remaining = demand.copy()
    runs = []
    fractions, integer_parts = np.modf(solution.amounts)

    def add_run(config_index: int, max_sequences: int) -> int:
        lengths, counts = configurations[config_index].T
        if num_sequences := min(
            max_sequences, int((remaining[lengths] // counts).min())
        ):
            remaining[lengths] -= counts * num_sequences
            runs.append(
                Run(
                    tuple(map(tuple, configurations[config_index].tolist())),
                    num_sequences,
                )
            )
        return num_sequences

    for config_index in np.argsort(-integer_parts, kind="stable")[
        : np.count_nonzero(integer_parts)
    ]:
        add_run(config_index, int(integer_parts[config_index]))
    max_lengths = configurations.values[configurations.starts, 0]
    configs_by_max_length = Ragged.of_lengths(
        np.lexsort((-fractions, max_lengths)), np.bincount(max_lengths)
    )
    rounding_budget = ROUNDING_BATCH_FRACTION * fractions.sum()
    for config_indices in map(
        configs_by_max_length.__getitem__, np.unique(max_lengths)[::-1]
    ):
        if rounding_budget <= 0:
            break
        deficit = fractions[config_indices].sum()
        rounding_budget -= deficit
        for config_index in config_indices[fractions[config_indices] > MIN_FRACTION]:
            deficit -= add_run(config_index, int(deficit >= 0.5))
    if not runs:
        add_run(solution.amounts.argmax(), 1)
    return runs, remaining
