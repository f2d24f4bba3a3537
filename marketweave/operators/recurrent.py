"""A small recurrent network (LSTM) that forecasts the next value of short sequences.

It is trained where the rows lie: in each pass every partition takes steps of
gradient descent from the same weights, and Spark averages the results by number
of rows.  Only the weights, about a thousand numbers, travel between passes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.operators.shipping import ship_by_value


def _shapes(hidden: int) -> list[tuple]:
    """Input weights, recurrent weights and offsets of the four gates, then the output layer."""
    return [(1, 4 * hidden), (hidden, 4 * hidden), (4 * hidden,), (hidden, 1), (1,)]


def _unpack(weights: np.ndarray, hidden: int) -> list[np.ndarray]:
    shapes = _shapes(hidden)
    ends = np.cumsum([int(np.prod(s)) for s in shapes])
    return [w.reshape(s) for w, s in zip(np.split(weights, ends[:-1]), shapes)]


def first_weights(hidden: int, seed: int) -> np.ndarray:
    """Small random gate weights; the output layer starts at zero, so the first forecast is "no change"."""
    rng = np.random.default_rng(seed)
    w_in, w_rec, offset, out, out_offset = (np.zeros(s) for s in _shapes(hidden))
    w_in[:] = rng.normal(0, 0.3, w_in.shape)
    w_rec[:] = rng.normal(0, hidden ** -0.5, w_rec.shape)
    offset[hidden:2 * hidden] = 1.0  # gates that keep the memory start open
    return np.concatenate([w.ravel() for w in (w_in, w_rec, offset, out, out_offset)])


def _sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * x))


def run_network(weights: np.ndarray, x: np.ndarray, hidden: int, trace: list | None = None) -> np.ndarray:
    """Forecast of each row of ``x`` (rows, steps); ``trace`` receives what the gradient needs."""
    w_in, w_rec, offset, out, out_offset = _unpack(weights, hidden)
    h = c = np.zeros((len(x), hidden))
    for t in range(x.shape[1]):
        z = x[:, t:t + 1] @ w_in + h @ w_rec + offset
        take, keep, show = (_sigmoid(z[:, k * hidden:(k + 1) * hidden]) for k in range(3))
        new = np.tanh(z[:, 3 * hidden:])
        before, c = c, keep * c + take * new
        if trace is not None:
            trace.append((x[:, t:t + 1], h, before, take, keep, show, new, np.tanh(c)))
        h = show * np.tanh(c)
    if trace is not None:
        trace.append(h)
    return (h @ out + out_offset)[:, 0]


def gradient(weights: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int) -> np.ndarray:
    """Gradient of half the mean squared error."""
    _, w_rec, _, out, _ = _unpack(weights, hidden)
    trace: list = []
    miss = ((run_network(weights, x, hidden, trace) - y) / len(y))[:, None]
    grads = [np.zeros(s) for s in _shapes(hidden)]
    grads[3], grads[4] = trace.pop().T @ miss, miss.sum(0)
    dh, dc = miss @ out.T, 0.0
    for x_t, h, c, take, keep, show, new, bent in reversed(trace):
        dc = dc + dh * show * (1 - bent ** 2)
        dz = np.hstack([dc * new * take * (1 - take), dc * c * keep * (1 - keep),
                        dh * bent * show * (1 - show), dc * take * (1 - new ** 2)])
        grads[0] += x_t.T @ dz
        grads[1] += h.T @ dz
        grads[2] += dz.sum(0)
        dh, dc = dz @ w_rec.T, dc * keep
    return np.concatenate([g.ravel() for g in grads])


def _changes(inputs: pd.Series, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as distances to their last value in units of ``scale``, and that last value."""
    x = np.stack(inputs.to_numpy())
    return (x - x[:, -1:]) / scale, x[:, -1]


def _descend(batches, weights: np.ndarray, scale: float, hidden: int, epochs: int, rows: int, rate: float):
    """Adam steps over each batch of a partition; yields the weights reached and the rows seen."""
    rng, seen, step = np.random.default_rng(len(weights)), 0, 0
    weights, mean, square = weights.copy(), np.zeros_like(weights), np.zeros_like(weights)
    for batch in batches:
        if batch.empty:
            continue
        x, last = _changes(batch["inputs"], scale)
        y = (batch["label"].to_numpy() - last) / scale
        seen += len(y)
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for at in range(0, len(y), rows):
                some, step = order[at:at + rows], step + 1
                g = gradient(weights, x[some], y[some], hidden)
                mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
                weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    if seen:
        yield pd.DataFrame({"at": np.arange(len(weights)), "weight": weights * seen, "seen": float(seen)})


class RecurrentForecaster(Estimator):
    """Learns the next value (``label``) from the previous ones (``features``, a vector, oldest first).

    ``passes`` rounds of averaging, each with ``epochs`` rounds over the rows of
    every Arrow batch, ``batch_rows`` rows per step.  The learning rate falls
    from ``rate`` to a tenth of it.  Without training rows the forecast is the
    last value.
    """

    def __init__(self, hidden: int = 12, passes: int = 6, epochs: int = 4, batch_rows: int = 64,
                 rate: float = 0.001, seed: int = 7):
        super().__init__()
        self.hidden, self.passes, self.epochs = hidden, passes, epochs
        self.batch_rows, self.rate, self.seed = batch_rows, rate, seed

    def _fit(self, dataset: DataFrame) -> RecurrentModel:
        ship_by_value(__name__)
        rows = dataset.select(vector_to_array("features").alias("inputs"), F.col("label").cast("double").alias("label"))
        change = F.col("label") - F.element_at("inputs", -1)
        scale = rows.agg(F.sqrt(F.avg(change * change))).first()[0] or 1.0
        weights = first_weights(self.hidden, self.seed)
        for n in range(self.passes):
            step = partial(_descend, weights=weights, scale=scale, hidden=self.hidden, epochs=self.epochs,
                           rows=self.batch_rows, rate=self.rate * 0.1 ** (n / max(1, self.passes - 1)))
            reached = (rows.mapInPandas(step, "at int, weight double, seen double")
                       .groupBy("at").agg((F.sum("weight") / F.sum("seen")).alias("weight")).orderBy("at"))
            if averaged := [r["weight"] for r in reached.collect()]:
                weights = np.array(averaged)
        return RecurrentModel(weights, scale, self.hidden)


class RecurrentModel(Model):
    """Adds ``prediction``, the forecast next value of each row's ``features``."""

    def __init__(self, weights: np.ndarray, scale: float, hidden: int):
        super().__init__()
        self.weights, self.scale, self.hidden = weights, scale, hidden

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_by_value(__name__)
        weights, scale, hidden = self.weights, self.scale, self.hidden

        @F.pandas_udf("double")
        def forecast(inputs: pd.Series) -> pd.Series:
            if inputs.empty:
                return pd.Series([], dtype=float)
            x, last = _changes(inputs, scale)
            return pd.Series(last + scale * run_network(weights, x, hidden))

        return dataset.withColumn("prediction", forecast(vector_to_array("features")))
