"""Cube method sampling (Deville and Tillé, 2004), balanced on document count and total size."""

import numpy as np

# The flight phase leaves at most this many documents undecided, few enough to enumerate all outcomes.
LANDING_UNITS = 12
# In the landing phase, a size error of this fraction of the mean undecided document size is
# penalized as much as a count error of one.
SIZE_TOLERANCE = 0.01
ROUNDING = 1e-9


def undecided_indices(chances: np.ndarray) -> np.ndarray:
    return np.flatnonzero((chances > 0) & (chances < 1))


def fly(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the flight phase, rounding all but a few inclusion probabilities to 0 or 1.

    Preserves the count and size totals and the expected value of each probability. Any three
    documents have a direction in the null space of the two constraints. All triples step forward
    or backward along their directions at once, until one of the three reaches 0 or 1.
    """
    chances = chances.copy()
    while len(undecided := undecided_indices(chances)) > LANDING_UNITS:
        num_triples = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triples = random.permutation(undecided)[: 3 * num_triples].reshape(-1, 3)
        current = chances[triples]
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        step = np.where(
            random.random(num_triples) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        chances[triples] = np.where(
            abs(updated - updated.round()) < ROUNDING, updated.round(), updated
        )
    return chances


def land(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the landing phase, rounding the remaining inclusion probabilities to 0 or 1.

    Samples an outcome weighted by its probability, penalizing errors in the count and size totals.
    """
    undecided = undecided_indices(chances)
    if not len(undecided):
        return chances
    outcomes = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = outcomes - chances[undecided]
    size_error = (
        errors @ sizes[undecided] / (SIZE_TOLERANCE * max(sizes[undecided].mean(), 1))
    )
    log_prob = np.log(1 - abs(errors) + ROUNDING).sum(axis=1)
    scores = log_prob - size_error**2 - errors.sum(axis=1) ** 2
    selection = chances.copy()
    selection[undecided] = outcomes[np.argmax(scores + random.gumbel(size=len(scores)))]
    return selection


def _max_step_size(chances: np.ndarray, direction: np.ndarray) -> np.ndarray:
    distance_to_bound = np.where(direction > 0, 1 - chances, chances)
    with np.errstate(divide="ignore"):
        return (distance_to_bound / abs(direction)).min(axis=1)
