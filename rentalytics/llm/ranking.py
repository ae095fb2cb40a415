"""The best rows of each group, kept small while tasks read on."""

from __future__ import annotations

import numpy as np


def best_rows(group: np.ndarray, score: np.ndarray, tie: np.ndarray, count: int, distinct: bool = False) -> np.ndarray:
    """Positions of each group's ``count`` highest scores, best first; equal scores go by the smaller ``tie``.

    With ``distinct``, rows that agree in all three count once.
    """
    order = np.lexsort((tie, -score, group))
    if distinct:
        sorted_rows = np.stack([group, score, tie])[:, order]
        order = order[np.r_[True, (sorted_rows[:, 1:] != sorted_rows[:, :-1]).any(axis=0)][:len(order)]]
    ordered = group[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(order)])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < count]
