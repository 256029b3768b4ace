"""Feature values as small whole numbers, by which trees are walked faster than by the values."""

from __future__ import annotations

import numpy as np


def value_codes(x: np.ndarray, bounds: list[np.ndarray]) -> np.ndarray:
    """A line per feature with the number of its bounds below each value of the rows ``x``; none for NaN.

    A value is above the k-th bound (from 0) exactly if its code is above k.
    """
    codes = np.empty((len(bounds), len(x)), np.min_scalar_type(max(map(len, bounds), default=0)))
    for f, own in enumerate(bounds):
        codes[f] = np.where(np.isnan(x[:, f]), 0, np.searchsorted(own, x[:, f]))
    return codes
