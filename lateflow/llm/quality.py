"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are measures of the line and of its neighbours;
neighbouring labels also speak for each other. Forward-backward marginals, weighted by line length,
make the quality of the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateflow.llm.samples import bounded_sample
from lateflow.llm.text import NO_LETTER, hashes, slices, words

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE < 91)
_MARK = NO_LETTER & (_BYTE > 32) & ~np.isin(_BYTE, [44, 46, 39, 45]) & ~((_BYTE >= 48) & (_BYTE < 58))
_DIGIT = (_BYTE >= 48) & (_BYTE < 58)
_STOP = np.isin(_BYTE, [46, 44])

MEASURES = 9


def line_measures(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line, the lines' byte lengths, and the rows' bounds among the lines.

    A line ends at a line feed or at its row's end; an empty row is one empty line.
    """
    feeds = np.flatnonzero(data == 10) + 1
    cuts = np.sort(np.concatenate([feeds, bounds[:-1]]), kind="stable")
    ends = np.append(cuts[1:], len(data))
    # a feed right at a row's end would open a line in the next row: the row's own bound does that
    at = np.searchsorted(feeds, bounds[:-1], "left") + np.arange(len(bounds) - 1)
    at = np.append(at, len(cuts))

    def share(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[ends] - sums[cuts]) / np.maximum(of, 1)

    length = ends - cuts
    starts, stops, _ = words(data, bounds)
    first = np.searchsorted(starts, np.append(cuts, len(data)))
    count = np.diff(first)
    names = hashes(data, starts, stops)
    again = np.zeros(len(names) + 1, np.int64)
    again[1:] = np.cumsum(names == np.roll(names, 1)) if len(names) else 0
    wide = np.concatenate([[0], np.cumsum(stops - starts)])
    letters = share(~NO_LETTER[data], np.ones(len(cuts)))
    same, of_line, times = np.unique(hashes(data, cuts, ends), return_inverse=True, return_counts=True)
    found = np.stack([
        np.log1p(length) / 5,
        share(_UPPER[data], letters),
        share(_MARK[data], length) * 3,
        share(_DIGIT[data], length),
        share(_STOP[data], count) * 2,
        np.diff(wide[first]) / np.maximum(count, 1) / 8,
        (again[first[1:]] - again[np.minimum(first[:-1] + 1, first[1:])]) / np.maximum(count, 1),
        share(data == 124, count),
        (length == 0).astype(float),
    ], 1)
    return found, length, at


def _features(measures: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A line's measures and their squares, those of the lines before and after it, and a constant."""
    before, after = np.roll(measures, 1, 0), np.roll(measures, -1, 0)
    before[at[:-1]], after[at[1:] - 1] = measures[at[:-1]], measures[at[1:] - 1]
    return np.concatenate([measures, np.minimum(measures**2, 9), before, after, np.ones((len(measures), 1))], 1)


def marginals(emission: np.ndarray, transition: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all rows at once, line by line.

    emission: log weight of "good" over "bad" for each line; transition: 2 x 2 log weights. Returns
    P(good) of each line, the expected counts of neighbouring label pairs, and each row's log sum.
    """
    count = np.diff(at)
    order = np.argsort(-count, kind="stable")
    start, count = at[:-1][order], count[order]
    weight = np.stack([np.zeros(len(emission)), emission], 1)
    forward, backward = np.zeros_like(weight), np.zeros_like(weight)
    live = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), "left")
    for t, n in enumerate(live):
        here = start[:n] + t
        forward[here] = weight[here] + (np.logaddexp.reduce(forward[here - 1][:, :, None] + transition, 1) if t else 0)
    for t in range(len(live) - 2, -1, -1):
        here = start[: live[t + 1]] + t
        backward[here] = np.logaddexp.reduce((weight[here + 1] + backward[here + 1])[:, None, :] + transition, 2)
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(emission), bool)
    inner[at[1:] - 1] = False
    here = np.flatnonzero(inner)
    pairs = np.exp(forward[here][:, :, None] + transition + (weight[here + 1] + backward[here + 1])[:, None, :] - total[here][:, None, None]).sum(0)
    return np.exp(both[:, 1] - total), pairs, total[at[:-1]]


@dataclass
class LineModel:
    emission: np.ndarray
    transition: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def qualities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        measures, length, at = line_measures(data, bounds)
        good, _, _ = marginals(_features(measures, at) @ self.emission, self.transition, at)
        sums = np.concatenate([[0], np.cumsum(good * (length + 1))])
        mean = (sums[at[1:]] - sums[at[:-1]]) / (np.diff(bounds) + np.diff(at))
        odds = np.log(np.clip(mean, 1e-6, 1 - 1e-6) / np.clip(1 - mean, 1e-6, 1))
        return 1 / (1 + np.exp(-(self.slope * odds + self.shift)))


def fit_lines(labelled: DataFrame, sample: int = 4000, rounds: int = 150) -> LineModel:
    """Fit the field on (text, quality), on at most ``sample`` labelled texts, taken by hash of the text.

    The lines of a text take its label. The gradient of the likelihood comes from the marginals; each
    text counts alike, however many lines it has. A last step fits how the weighted mean of marginals
    maps to the share of good texts. Without texts of both labels every quality is 0.5.
    """
    taken = bounded_sample(labelled.where("text is not null and quality is not null").select("text", "quality"), sample, "text", "quality").toArrow()
    label = taken["quality"].to_numpy().astype(float)
    if not 0 < label.sum() < len(label):
        return LineModel(np.zeros(4 * MEASURES + 1), np.zeros((2, 2)))
    parts = [line_measures(data, bounds) for _, bounds, data in slices(taken["text"])]
    counts = np.concatenate([np.diff(at) for _, _, at in parts])
    at = np.concatenate([[0], np.cumsum(counts)])
    features = np.concatenate([_features(m, a) for m, _, a in parts])
    owner = np.repeat(np.arange(len(counts)), counts)
    truth, fair = label[owner], 1 / counts[owner]
    inner = np.ones(len(truth), bool)
    inner[at[1:] - 1] = False
    seen = np.array([[((1 - truth) * inner).sum(), 0], [0, (truth * inner).sum()]])
    emission, transition, steps = np.zeros(features.shape[1]), np.zeros((2, 2)), [0.0, 0.0, 0.0, 0.0]
    for k in range(1, rounds + 1):
        good, pairs, _ = marginals(features @ emission, transition, at)
        slopes = [features.T @ ((truth - good) * fair) / len(counts) - 1e-4 * emission, (seen - pairs) / len(truth) - 1e-2 * transition]
        for i, slope in enumerate(slopes):  # steps of even size (Adam)
            steps[i] = 0.9 * steps[i] + 0.1 * slope
            steps[i + 2] = 0.99 * steps[i + 2] + 0.01 * slope**2
            move = 0.1 * steps[i] / (1 - 0.9**k) / (np.sqrt(steps[i + 2] / (1 - 0.99**k)) + 1e-8)
            emission, transition = (emission + move, transition) if i == 0 else (emission, transition + move)
    model = LineModel(emission, transition)
    raw = np.concatenate([model.qualities(data, bounds) for _, bounds, data in slices(taken["text"])])
    odds = np.log(np.clip(raw, 1e-6, 1 - 1e-6) / np.clip(1 - raw, 1e-6, 1))
    inputs, weights = np.stack([odds, np.ones(len(odds))], 1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.eye(2) * 1e-2
        weights = weights + np.linalg.solve(hessian, inputs.T @ (label - p) - 1e-2 * (weights - [1, 0]))
    return LineModel(emission, transition, float(weights[0]), float(weights[1]))


def quality(text: Column, model: LineModel) -> Column:
    """Quality of a text, from 0 to 1; a null text counts as one empty line."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.qualities(data, bounds) for _, bounds, data in slices(texts))]))

    return score(text)
