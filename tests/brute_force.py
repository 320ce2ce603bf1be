"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from statistics import fmean


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def groups_of(links: Iterable[Iterable]) -> list[set]:
    """Find connected components by merging overlapping sets."""
    groups: list[set] = []
    for link in map(set, links):
        groups = [group for group in groups if not group & link] + [
            link.union(*(group for group in groups if group & link))
        ]
    return groups


def iterative_sigma_clip(ratios: dict[tuple, Fraction]) -> dict[tuple, tuple[int, str]]:
    """Apply iterative 3-sigma clipping and return each outlier's removal iteration and side (high or low)."""
    remaining, removed, iteration = dict(ratios), {}, 1
    while len(remaining) > 1:
        mean = sum(remaining.values()) / len(remaining)
        variance = sum((ratio - mean) ** 2 for ratio in remaining.values()) / (
            len(remaining) - 1
        )
        outliers = [
            key
            for key, ratio in remaining.items()
            if (ratio - mean) ** 2 > 9 * variance
        ]
        if not outliers:
            break
        removed |= {
            key: (iteration, "high" if remaining.pop(key) > mean else "low")
            for key in outliers
        }
        iteration += 1
    return removed


def fit_facility_effects(rates: list[tuple[str, str, float]]) -> dict[str, float]:
    """Return facility effects, fitted by alternately updating facility and measure effects until convergence."""
    by_facility = group_by_key(
        (facility, (measure, rate)) for facility, measure, rate in rates
    )
    by_measure = group_by_key(
        (measure, (facility, rate)) for facility, measure, rate in rates
    )
    measure_effects = dict.fromkeys(by_measure, 0.0)
    while True:
        facility_effects = {
            key: fmean(rate - measure_effects[measure] for measure, rate in group)
            for key, group in by_facility.items()
        }
        updated_effects = {
            key: fmean(rate - facility_effects[facility] for facility, rate in group)
            for key, group in by_measure.items()
        }
        if all(
            abs(updated_effects[key] - measure_effects[key]) < 1e-12
            for key in measure_effects
        ):
            return facility_effects
        measure_effects = updated_effects


def roc_area(scores: list[float], labels: list[bool]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties counting as half."""
    scores_by_label = group_by_key(zip(labels, scores, strict=True))
    return fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in scores_by_label[True]
        for neg in scores_by_label[False]
    )
