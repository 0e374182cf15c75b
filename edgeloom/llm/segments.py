"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    # Prefix sums at the start and end of the segment.
    low: float
    high: float
    # Index of the nearest preceding candidate with a smaller ``low``, or -1 if there is none.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and sum of each maximal-scoring segment, from left to right.

    These are the highest-scoring segment and, recursively, the highest-scoring segments on either side of it.
    Each segment has a positive sum, as do all of its non-empty prefixes and suffixes.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    lows = prefix_sums[positive_indices].tolist()
    highs = prefix_sums[positive_indices + 1].tolist()
    candidates: list[_Candidate] = []
    for start, low, high in zip(positive_indices.tolist(), lows, highs, strict=True):
        end, prev_index = start + 1, len(candidates) - 1
        while True:
            # Back-pointers skip candidates that an earlier search already passed, which keeps the scan linear.
            while prev_index >= 0 and candidates[prev_index].low >= low:
                prev_index = candidates[prev_index].lower
            if prev_index < 0 or candidates[prev_index].high >= high:
                break
            to_merge = candidates[prev_index]
            del candidates[prev_index:]
            start = to_merge.start
            low = to_merge.low
            prev_index = to_merge.lower
        candidates.append(_Candidate(start, end, low, high, prev_index))
    return [
        (segment.start, segment.end, segment.high - segment.low)
        for segment in candidates
    ]
