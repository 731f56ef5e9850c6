"""The configuration linear program for bin packing (Gilmore and Gomory, 1961).

A configuration is one way to fill a sequence. The LP chooses how often to use each one so that all
items are covered by as few sequences as possible. It uses exact lengths, and its size doesn't
depend on the item counts. ``demand`` is an array of item counts indexed by length, up to the
capacity. Configurations are ``Ragged`` rows of ``(length, count)``, in descending length order.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from pennantry.llm.ragged import Ragged
from pennantry.llm.words import GOLDEN_RATIO_64, mix_bits

# A configuration's usage drops by a factor of e for every `tolerance` tokens it wastes. The initial
# tolerance is one of these fractions of the capacity (the smaller on a warm start), then it decays.
FIRST_TOLERANCE, WARM_TOLERANCE = 1 / 16, 1 / 1024
FINAL_TOLERANCE = 0.25
TOLERANCE_DECAY = 0.5
# The tolerance is held constant while each stage cuts the sequence count by at least this fraction.
MIN_IMPROVEMENT = 1e-4
UPDATES_PER_STAGE = 40
EPSILON = 1e-6


class Solution(NamedTuple):
    """An LP solution: the usage of each configuration and the dual price of each item length."""

    configurations: Ragged
    amounts: np.ndarray
    prices: np.ndarray


def as_configurations(configs: Iterable[Sequence[tuple[int, int]]]) -> Ragged:
    configs = list(configs)
    entries = np.array(
        [entry for config in configs for entry in config], np.int64
    ).reshape(-1, 2)
    return Ragged.of_lengths(entries, np.array(list(map(len, configs)), np.int64))


def solve_configuration_lp(
    demand: np.ndarray, feasible: Ragged, warm_start: Solution | None = None
) -> Solution:
    """Solve the LP by multiplicative weights, given ``feasible`` configurations covering the demand.

    Each length has weight ``exp(price / tolerance)``, and a configuration is used in proportion to
    the product of its item weights. Each update scales a weight according to the ratio of demand
    to coverage for that length. Between stages, knapsack pricing adds the best configurations at
    the current prices. A smaller tolerance brings the amounts closer to the optimum.
    """
    capacity = len(demand) - 1
    pool, _, prices = warm_start or (feasible, None, np.arange(capacity + 1.0))
    tolerance = max(
        capacity * (WARM_TOLERANCE if warm_start else FIRST_TOLERANCE), FINAL_TOLERANCE
    )
    best_total = np.inf
    while True:
        pool = _filter_feasible(
            [feasible, pool, find_max_price_configurations(demand, prices)], demand
        )
        amounts, prices = _run_weight_updates(pool, demand, prices, tolerance)
        if amounts.sum() > best_total * (1 - MIN_IMPROVEMENT):
            if tolerance == FINAL_TOLERANCE:
                return Solution(pool, amounts, prices)
            tolerance = max(tolerance * TOLERANCE_DECAY, FINAL_TOLERANCE)
        pool = pool.take(np.flatnonzero(amounts > EPSILON))
        best_total = min(amounts.sum(), best_total)


def find_max_price_configurations(demand: np.ndarray, prices: np.ndarray) -> Ragged:
    """For each length, return the highest-priced configuration whose longest item has that length.

    Solves a single bounded knapsack by dynamic programming over the remaining capacity. Lengths
    are added in ascending order, with their items split into bundles of 1, 2, 4 and so on.
    ``decisions`` stores one bit per bundle and capacity for backtracking. One item of each length
    is reserved as the longest item of its configuration.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    best = np.zeros(capacity + 1)
    bundles = []
    decisions = []
    for index, length in enumerate(lengths[2 * lengths <= capacity].tolist()):
        max_extra = min(int(demand[length]), capacity // length) - 1
        extra_bundles = [(index, count) for count in _binary_split(max_extra)]
        for first_config, count in [*extra_bundles, (index + 1, 1)]:
            by_capacity = best[count * length : capacity - length + 1]
            with_bundle = best[: len(by_capacity)] + count * prices[length]
            decisions.append(np.packbits(with_bundle >= by_capacity))
            np.maximum(by_capacity, with_bundle, out=by_capacity)
            bundles.append((first_config, length, count))

    by_capacity = capacity - lengths
    entries = [
        np.column_stack([np.arange(len(lengths)), lengths, np.ones_like(lengths)])
    ]
    for (first_config, length, count), bits in zip(
        reversed(bundles), reversed(decisions)
    ):
        remaining = by_capacity[first_config:] - count * length
        is_selected = (remaining >= 0) & np.unpackbits(bits).take(
            remaining, mode="clip"
        )
        if len(selected := first_config + np.flatnonzero(is_selected)):
            by_capacity[selected] -= count * length
            entries.append(
                np.column_stack(np.broadcast_arrays(selected, length, count))
            )
    config_id, length, count = np.concatenate(entries).T
    keys, inverse = np.unique(
        config_id * (capacity + 1) + capacity - length, return_inverse=True
    )
    merged = [
        capacity - keys % (capacity + 1),
        np.bincount(inverse, count).astype(np.int64),
    ]
    return Ragged.of_lengths(
        np.column_stack(merged), np.bincount(keys // (capacity + 1))
    )


def _binary_split(total: int) -> list[int]:
    """Return bundle sizes whose subset sums cover every count from 0 to ``total``."""
    return [
        min(1 << power, total + 1 - (1 << power)) for power in range(total.bit_length())
    ]


def _max_uses(configurations: Ragged, demand: np.ndarray) -> np.ndarray:
    length, count = configurations.values.T
    return np.minimum.reduceat(demand[length] // count, configurations.starts)


def _filter_feasible(pools: Sequence[Ragged], demand: np.ndarray) -> Ragged:
    """Deduplicate the configurations and drop those that need more items than are available."""
    lengths = np.concatenate([pool.lengths for pool in pools])
    combined = Ragged.of_lengths(
        np.concatenate([pool.values for pool in pools]), lengths
    )
    length, count = combined.values.T.astype(np.uint64)
    hashes = np.add.reduceat(
        mix_bits((length << 32 | count) + GOLDEN_RATIO_64), combined.starts
    )
    distinct = np.unique(hashes, return_index=True)[1]
    return combined.take(distinct[_max_uses(combined, demand)[distinct] > 0])


def _run_weight_updates(
    configurations: Ragged, demand: np.ndarray, prices: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run one stage of weight updates and return the resulting amounts and prices.

    All weights in a configuration change at once, so each length's update is damped by the mean
    number of items in the configurations that cover it.
    """
    capacity = len(demand) - 1
    active = np.flatnonzero(demand)
    prices = prices.copy()
    length, count = configurations.values.T.copy()
    config_id = np.repeat(np.arange(len(configurations)), configurations.lengths)
    num_items = np.bincount(config_id, count)[config_id]
    max_uses = _max_uses(configurations, demand)
    for _ in range(UPDATES_PER_STAGE):
        gain = (np.bincount(config_id, count * prices[length]) - capacity) / tolerance
        amounts = max_uses * np.exp(np.clip(gain, -300, 300))
        used = count * amounts[config_id]
        covered = np.bincount(length, used)[active]
        damping = covered / np.bincount(length, used * num_items)[active]
        prices[active] += tolerance * damping * np.log(demand[active] / covered)
    return np.minimum(amounts, max_uses), prices
