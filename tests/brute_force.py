"""Brute-force reference implementations of the operators."""

import statistics


def reference_trimmed_stats(values: list[float]) -> tuple:
    """Return (initial count, retained count, passes, mean, standard deviation) after iterative 3-sigma trimming."""
    retained, passes = values, 0
    while len(retained) > 1:
        mean, stddev = statistics.mean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if inliers == retained:
            return len(values), len(retained), passes, mean, stddev
        retained, passes = inliers, passes + 1
    return 1, 1, 0, retained[0], None


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]
