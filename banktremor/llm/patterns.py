"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al. 2021).

Runtime and plan size depend only on the sequence capacity, not on the number of chunks in the histogram.
"""

import itertools
import math
from bisect import bisect_left, insort

import numpy as np

FIT_TOLERANCE = 1e-3
CARRY_FRACTION = 0.8

_STEPS_PER_RUN = 25

PackingPlan = list[tuple[tuple[int, ...], int]]


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Return length patterns and repeat counts that cover exactly ``histogram[n]`` chunks of each length ``n``.

    The sequence capacity is the histogram's last index.
    """
    patterns = enumerate_full_patterns(histogram)
    plan, residual = round_repeat_counts(
        patterns, fit_repeat_counts(patterns, histogram), histogram
    )
    return plan + best_fit_decreasing(residual)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill a sequence exactly, as zero-padded columns."""
    capacity = len(histogram) - 1
    is_usable = histogram > 0
    is_usable[0] = True
    lengths = np.flatnonzero(is_usable)
    short, middle = np.meshgrid(
        lengths[3 * lengths <= capacity], lengths[2 * lengths <= capacity]
    )
    long = capacity - short - middle
    is_valid = (short <= middle) & (middle <= long) & is_usable[long]
    return np.stack([long[is_valid], middle[is_valid], short[is_valid]])


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts to the histogram using accelerated projected gradient descent.

    Each squared error is weighted by its length, because short chunks are easy to pack afterwards. The fit converges
    when ``_STEPS_PER_RUN`` steps move at most ``FIT_TOLERANCE`` of all tokens to another length.
    """
    lengths = np.arange(len(histogram), dtype=float)

    def count_chunks(repeats: np.ndarray) -> np.ndarray:
        return sum(np.bincount(row, repeats, len(lengths)) for row in patterns)

    def compute_gradient(residual: np.ndarray) -> np.ndarray:
        return sum((lengths * residual)[row] for row in patterns)

    repeats = lookahead = last_checked = np.zeros(patterns.shape[1])
    step_sizes = 1 / compute_gradient(count_chunks(repeats + 1))
    for step in itertools.count(1):
        previous, repeats = repeats, np.maximum(
            lookahead
            - step_sizes * compute_gradient(count_chunks(lookahead) - histogram),
            0,
        )
        lookahead = repeats + (step - 1) / (step + 2) * (repeats - previous)
        if step % _STEPS_PER_RUN == 0:
            if lengths @ np.abs(
                count_chunks(repeats - last_checked)
            ) <= FIT_TOLERANCE * (lengths @ histogram):
                return repeats
            last_checked = repeats


def round_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[PackingPlan, np.ndarray]:
    """Round repeat counts to integers, capped by the available chunks; return the plan and the residual histogram.

    Patterns with long chunks are allocated first. Fractional counts carry over to the next, similar pattern.
    A fifth of each fraction is withheld so that the residual has enough short chunks to pack alongside its long ones.
    """
    order = np.lexsort(-patterns[::-1])
    fractions, integers = np.modf(repeats[order])
    rounded = (
        integers + np.diff(np.floor(np.cumsum(CARRY_FRACTION * fractions)), prepend=0)
    ).astype(np.int64)
    plan, residual = [], histogram.tolist()
    for padded, target_count in zip(
        patterns.T[order[rounded > 0]].tolist(), rounded[rounded > 0].tolist()
    ):
        pattern = tuple(filter(None, padded))
        if count := min(
            target_count, *(residual[size] // pattern.count(size) for size in pattern)
        ):
            plan.append((pattern, count))
            for size in pattern:
                residual[size] -= count
    return plan, np.array(residual)


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Run best-fit decreasing bin packing, processing all sequences with the same pattern as one group."""
    capacity = len(histogram) - 1
    groups = [(capacity, (), math.inf)]
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            free_space, pattern, count = groups.pop(bisect_left(groups, (size,)))
            per_sequence = min(free_space // size, remaining)
            n_sequences = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * size,
                    pattern + (size,) * per_sequence,
                    n_sequences,
                ),
            )
            if n_sequences < count:
                insort(groups, (free_space, pattern, count - n_sequences))
            remaining -= per_sequence * n_sequences
    return [(pattern, count) for _, pattern, count in groups if pattern]
