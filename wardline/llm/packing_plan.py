"""Plan which chunk lengths to pack into each sequence, using only the length histogram.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021). Runtime
depends on the sequence capacity, not on the number of chunks.
"""

from collections import defaultdict

import numpy as np

Pattern = tuple[int, ...]

# Convergence tolerance of the least-squares solver, relative to the initial gradient.
_TOLERANCE = 1e-4


def plan_sequences(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return length patterns and repeat counts that use exactly `histogram[n]` chunks of each length n.

    The sequence capacity is the histogram's last index, and `histogram[0]` must be 0.
    Patterns are sorted by total length, descending.
    """
    patterns = enumerate_exact_fit_patterns(histogram)
    repeats = solve_repeats(patterns, histogram, length_weights(histogram))
    remaining, plan = histogram.copy(), []
    for pattern_idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        pattern = patterns[pattern_idx][patterns[pattern_idx] > 0]
        lengths, occurrences = np.unique(pattern, return_counts=True)
        if count := min(
            round(repeats[pattern_idx]), int((remaining[lengths] // occurrences).min())
        ):
            remaining[lengths] -= count * occurrences
            plan.append((tuple(pattern.tolist()), count))
    return sorted(plan + pack_greedily(remaining), key=lambda entry: -sum(entry[0]))


def count_sequences_within_budget(
    plan: list[tuple[Pattern, int]], capacity: int, max_padding_ratio: float
) -> int:
    """Count the leading sequences that can keep their padding if all remaining chunks are concatenated.

    The budget is the total chunk length plus `max_padding_ratio` of it, rounded up to whole sequences.
    """
    total_length = sum(sum(pattern) * repeats for pattern, repeats in plan)
    padded_length = total_length + int(max_padding_ratio * total_length)
    padding_budget = padded_length + -padded_length % capacity - total_length
    count = 0
    for pattern, repeats in plan:
        padding = capacity - sum(pattern)
        num_retained = min(repeats, padding_budget // padding) if padding else repeats
        padding_budget = padding_budget - num_retained * padding
        count = count + num_retained
    return count


def enumerate_exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return every descending triple of observed lengths that fills a sequence exactly. 0 marks an empty slot."""
    capacity = len(histogram) - 1
    lengths = np.union1d([0], np.flatnonzero(histogram))
    first, second = (grid.ravel() for grid in np.meshgrid(lengths, lengths))
    third = capacity - first - second
    return np.column_stack([first, second, third])[
        (first >= second) & (second >= third) & np.isin(third, lengths)
    ]


def length_weights(histogram: np.ndarray) -> np.ndarray:
    """Return the least-squares weight of each length's residual.

    Very frequent lengths are weighted by relative error. Otherwise, fitting them would use up
    the short chunks that all other lengths need.
    """
    count_threshold = 2 * np.median(histogram[histogram > 0]) if histogram.any() else 1
    return (count_threshold / np.maximum(histogram, count_threshold)) ** 2


def solve_repeats(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. It selects at most one pattern per length, so
    rounding leaves few chunks unassigned.
    """
    active_set = _ActiveSet(patterns, weights)
    first, second, third = np.ascontiguousarray(patterns.T)
    min_gain = _TOLERANCE * (weights * histogram).max()
    best_error = np.inf
    while len(patterns):
        residual = histogram - active_set.pieces()
        weighted_residual = weights * residual
        gains = (
            weighted_residual.take(first)
            + weighted_residual.take(second)
            + weighted_residual.take(third)
        )
        gains[active_set.members] = 0
        best_idx = gains.argmax()
        error = weighted_residual @ residual
        # In exact arithmetic every step lowers the error, so a stall means the limit of double precision is reached.
        if gains[best_idx] < min_gain or error >= best_error:
            break
        best_error = error
        active_set.admit(best_idx, gains[best_idx])
    repeats = np.zeros(len(patterns))
    repeats[active_set.members] = active_set.repeats
    return repeats


class _ActiveSet:
    """Tracks the active patterns, their repeat counts and a square-root factor of their inverse Gram matrix."""

    def __init__(self, patterns: np.ndarray, weights: np.ndarray):
        self.patterns = patterns
        self.weights = weights
        self.size = len(weights)
        self.members = np.empty(0, np.intp)
        self.repeats = np.empty(0)
        self._factor = np.zeros((self.size + 1, self.size + 1))

    def pieces(self) -> np.ndarray:
        """Return the number of chunks of each length used by the current solution."""
        chunk_counts = np.bincount(
            self.patterns[self.members].ravel(), np.repeat(self.repeats, 3), self.size
        )
        return np.append(0, chunk_counts[1:])

    def admit(self, pattern_idx: int, gain: float) -> None:
        """Add a pattern and step toward the new optimum, dropping patterns whose repeat count reaches zero."""
        count = len(self.members)
        column = np.append(
            0, np.bincount(self.patterns[pattern_idx], minlength=self.size)[1:]
        )
        weighted_column = self.weights * column
        projection = (
            weighted_column[self.patterns[self.members]].sum(axis=1)
            @ self._factor[:count, :count]
        )
        distance = np.sqrt(
            max(
                weighted_column @ column - projection @ projection,
                1e-14 * weighted_column @ column,
            )
        )
        direction = (
            np.append(-(self._factor[:count, :count] @ projection), 1) / distance
        )
        self._factor[count, :count], self._factor[: count + 1, count] = 0, direction
        self.members, self.repeats = np.append(self.members, pattern_idx), np.append(
            self.repeats, 0
        )

        optimum = self.repeats + direction * gain / distance
        while len(negative := np.flatnonzero(optimum < 0)):
            step_sizes = self.repeats[negative] / (
                self.repeats[negative] - optimum[negative]
            )
            self.repeats = np.maximum(
                self.repeats + step_sizes.min() * (optimum - self.repeats), 0
            )
            optimum = self._drop(negative[step_sizes.argmin()], optimum)
        self.repeats = optimum

    def _drop(self, member_idx: int, optimum: np.ndarray) -> np.ndarray:
        """Remove a pattern using a Householder reflection and return the optimum over the remaining patterns."""
        last = len(self.members) - 1
        factor = self._factor[: last + 1, : last + 1]
        reflector = factor[member_idx].copy()
        reflector[last] += np.copysign(np.linalg.norm(reflector), reflector[last])
        factor -= np.outer(
            factor @ reflector, reflector * (2 / (reflector @ reflector))
        )
        optimum = optimum - factor[:, last] * (
            optimum[member_idx] / factor[member_idx, last]
        )
        for array in (factor, optimum, self.members, self.repeats):
            array[member_idx] = array[last]
        self.members, self.repeats = self.members[:last], self.repeats[:last]
        return optimum[:last]


def pack_greedily(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Pack chunks using best-fit decreasing, filling all sequences with the same pattern at once."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                (
                    free_space
                    for free_space in range(length, capacity)
                    if by_free_space.get(free_space)
                ),
                capacity,
            )
            pattern, num_open = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            chunks_per_sequence = min(free_space // length, remaining)
            num_filled = min(num_open, remaining // chunks_per_sequence)
            if pattern and num_filled < num_open:
                by_free_space[free_space].append((pattern, num_open - num_filled))
            by_free_space[free_space - chunks_per_sequence * length].append(
                (pattern + (length,) * chunks_per_sequence, num_filled)
            )
            remaining -= num_filled * chunks_per_sequence
    return [
        entry
        for free_space in sorted(by_free_space)
        for entry in by_free_space[free_space]
    ]
