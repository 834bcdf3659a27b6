"""Galloping search (Bentley and Yao, 1976) of one ascending list in another.

Each search starts where the previous one ended, doubles its stride until it passes its value, and
then binary searches that last stride. For a short list, this is far cheaper than a merge with a
long one. To vectorise in NumPy, the probes are split into lanes whose cursors advance in lockstep.
"""

import numpy as np

LANE_SIZE = 16


def galloping_search(probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of the first target >= each probe. Such a target must exist."""
    if len(probes) <= 1:
        return _advance_cursors(np.zeros(len(probes), np.int64), probes, targets)
    ranks = np.empty(len(probes), np.int64)
    ranks[::LANE_SIZE] = cursors = galloping_search(probes[::LANE_SIZE], targets)
    for step in range(1, min(LANE_SIZE, len(probes))):
        step_probes = np.ascontiguousarray(probes[step::LANE_SIZE])
        ranks[step::LANE_SIZE] = cursors = _advance_cursors(
            cursors[: len(step_probes)], step_probes, targets
        )
    return ranks


def _advance_cursors(
    cursors: np.ndarray, probes: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Advance each cursor to the first target that is greater than or equal to its probe."""
    lows = cursors - 1
    highs = cursors.copy()
    stride = 1
    lanes = np.flatnonzero(targets[highs] < probes)
    while len(lanes):
        lows[lanes] = new_lows = highs[lanes]
        highs[lanes] = new_highs = np.minimum(new_lows + stride, len(targets) - 1)
        lanes = lanes[targets[new_highs] < probes[lanes]]
        stride = 2 * stride

    lanes = np.flatnonzero(highs - lows > 1)
    while len(lanes):
        mids = (lows[lanes] + highs[lanes]) >> 1
        is_below = targets[mids] < probes[lanes]
        lows[lanes[is_below]], highs[lanes[~is_below]] = mids[is_below], mids[~is_below]
        lanes = lanes[highs[lanes] - lows[lanes] > 1]
    return highs
