"""Backtest of the logistic model: each week is scored by a model that knows earlier weeks only.

The models of all weeks are fitted side by side. One pass over the rows sums up what every model needs
for its next Newton step, so the number of passes does not grow with the number of weeks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.operators.models import bounded_sigmoid
from lateflow.schemas import FEATURES

WIDTH = len(FEATURES) + 1  # the features and the intercept


@dataclass
class WeekModel:
    """The model that scores one week: its standardization and its current coefficients, intercept last."""

    week: object
    means: np.ndarray
    scales: np.ndarray
    beta: np.ndarray


def logistic_backtest(prepared: DataFrame, c: float = 1.0, max_iter: int = 200, tol: float = 1e-8) -> DataFrame:
    """Score every labelled, dated row by a model fitted on all weeks before its own (Mondays start a week).

    Loss, penalty and standardization are those of ``train_logistic``. The score is NULL where the earlier
    weeks hold only one kind of outcome. ``prepared`` is read many times: pass a stored table.
    """
    rows = prepared.where(F.col("label").isNotNull() & F.col("order_date").isNotNull())
    rows = rows.withColumn("week", F.trunc("order_date", "week"))
    fitted = _fit(rows, _starts(rows), c, max_iter, tol)
    spark = prepared.sparkSession
    table = spark.createDataFrame(
        [(m.week, m.means.tolist(), m.scales.tolist(), m.beta.tolist()) for m in fitted],
        "week date, means array<double>, scales array<double>, beta array<double>",
    )
    margin = F.col("beta")[len(FEATURES)]
    for i in range(len(FEATURES)):
        margin = margin + F.col("beta")[i] * ((F.col("features")[i] - F.col("means")[i]) / F.col("scales")[i])
    return rows.join(table, "week", "left").select("order_id", "week", "label", bounded_sigmoid(margin).alias("score"))


def _starts(rows: DataFrame) -> list[WeekModel]:
    """An unfitted model for each week whose earlier weeks have both outcomes, from one row of sums per week."""
    sums = [F.count("*").alias("n"), F.sum("label").alias("late")]
    for name, total in (("mean", F.avg), ("var", F.var_pop), ("low", F.min), ("high", F.max)):
        sums.append(F.array(*[total(F.col("features")[i]) for i in range(len(FEATURES))]).alias(name))
    found, n, late = [], 0, 0
    mean = squares = np.zeros(len(FEATURES))
    low, high = np.full(len(FEATURES), np.inf), np.full(len(FEATURES), -np.inf)
    for week in sorted(rows.groupBy("week").agg(*sums).collect(), key=lambda r: r.week):
        if 0 < late < n:
            scales = np.where(low == high, 1.0, np.sqrt(squares / n))
            found.append(WeekModel(week.week, mean, np.where(scales > 0, scales, 1.0), np.zeros(WIDTH)))
        step = np.array(week["mean"]) - mean
        squares = squares + np.array(week["var"]) * week.n + step**2 * (n * week.n / (n + week.n))
        n, late, mean = n + week.n, late + week.late, mean + step * (week.n / (n + week.n))
        low, high = np.minimum(low, week.low), np.maximum(high, week.high)
    return found


def _moments(rows: DataFrame, fits: list[WeekModel]) -> dict:
    """Loss, gradient and Hessian of each model over the weeks before its own, as one array per week."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(fits), 1 + WIDTH + WIDTH**2))
        for batch in batches:
            if batch.empty:
                continue
            features, label, weeks = np.stack(batch["features"]), batch["label"].to_numpy(float), batch["week"].to_numpy()
            for total, fit in zip(totals, fits):
                seen = weeks < fit.week
                y = label[seen]
                z = np.column_stack([(features[seen] - fit.means) / fit.scales, np.ones(len(y))])
                margin = z @ fit.beta
                p = np.exp(-np.logaddexp(0.0, -margin))
                total[0] += (np.logaddexp(0.0, margin) - y * margin).sum()
                total[1 : 1 + WIDTH] += z.T @ (p - y)
                total[1 + WIDTH :] += ((z.T * (p * (1 - p))) @ z).ravel()
        yield pd.DataFrame({"week": [fit.week for fit in fits], "sums": list(totals)})

    partial = rows.select("week", "features", "label").mapInPandas(add_up, "week date, sums array<double>")
    size = 1 + WIDTH + WIDTH**2
    total = partial.groupBy("week").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
    return {r.week: np.array(r.sums) for r in total.collect()}


def _fit(rows: DataFrame, fits: list[WeekModel], c: float, max_iter: int, tol: float) -> list[WeekModel]:
    """Damped Newton steps for all models at once; a model that has converged leaves the passes."""
    penalty = np.diag([1.0] * (WIDTH - 1) + [0.0])

    def objective(fit: WeekModel, sums: np.ndarray) -> float:
        return c * sums[0] + 0.5 * fit.beta @ penalty @ fit.beta

    def newton_step(fit: WeekModel, sums: np.ndarray) -> np.ndarray:
        gradient = c * sums[1 : 1 + WIDTH] + penalty @ fit.beta
        return np.linalg.solve(c * sums[1 + WIDTH :].reshape(WIDTH, WIDTH) + penalty, gradient)

    sums = _moments(rows, fits) if fits else {}
    value = {fit.week: objective(fit, sums[fit.week]) for fit in fits}
    step = {fit.week: newton_step(fit, sums[fit.week]) for fit in fits}
    origin = {fit.week: fit.beta for fit in fits}
    active = fits
    for _ in range(max_iter):
        if not active:
            break
        for fit in active:
            fit.beta = origin[fit.week] - step[fit.week]
        sums, moving = _moments(rows, active), []
        for fit in active:
            week, reached = fit.week, objective(fit, sums[fit.week])
            small = np.max(np.abs(step[week])) <= tol * (1.0 + np.max(np.abs(fit.beta)))
            if reached > value[week] + 1e-12 * abs(value[week]) and not small:
                step[week] = step[week] / 2
            else:
                origin[week], value[week], step[week] = fit.beta, reached, newton_step(fit, sums[week])
            if not small:
                moving.append(fit)
        active = moving
    if not active:
        return fits
    raise RuntimeError(f"the weekly fits did not converge in {max_iter} steps")
