"""Late-delivery model: standardized L2 logistic regression.

Training reads the feature frame on the executors; only fitted parameters (a handful of
numbers) reach the driver. Scoring with the logistic model is a plain column
expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import math
import os
import sys
from dataclasses import dataclass

import numpy as np

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.schemas import FEATURES


@dataclass(frozen=True)
class Standardizer:
    """Per-feature training mean and population deviation (1 for a constant feature)."""

    means: tuple[float, ...]
    scales: tuple[float, ...]

    def columns(self, features: str = "features") -> Column:
        """The standardized feature array, (x − mean) / scale, for any row."""
        return F.array(
            *[
                (F.col(features)[i] - F.lit(m)) / F.lit(s)
                for i, (m, s) in enumerate(zip(self.means, self.scales))
            ]
        )


def standardize_stats(train: DataFrame, features: str = "features") -> DataFrame:
    """One row per feature: name, position 1..7, training mean and population deviation."""
    aggs = []
    for i in range(len(FEATURES)):
        aggs += [F.avg(F.col(features)[i]).alias(f"m{i}"), F.stddev_pop(F.col(features)[i]).alias(f"s{i}")]
    stats = train.agg(*aggs)
    table = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature"),
                F.lit(i + 1).alias("position"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"s{i}").isNull() | (F.col(f"s{i}") == 0), F.lit(1.0))
                .otherwise(F.col(f"s{i}"))
                .alias("scale"),
            )
            for i, name in enumerate(FEATURES)
        ]
    )
    return stats.select(F.explode(table).alias("r")).select("r.*")


def fit_standardizer(train: DataFrame, features: str = "features") -> Standardizer:
    rows = sorted(standardize_stats(train, features).collect(), key=lambda r: r["position"])
    return Standardizer(tuple(float(r["mean"] or 0.0) for r in rows), tuple(float(r["scale"]) for r in rows))


def bounded_sigmoid(margin: Column) -> Column:
    """The probability of a margin, kept strictly between 0 and 1; NULL and NaN pass."""
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    bounded = F.greatest(F.least(p, F.lit(1 - 2.0**-53)), F.lit(sys.float_info.min))
    return F.when(p.isNull() | F.isnan(p), p).otherwise(bounded)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression on standardized features."""

    standardizer: Standardizer
    weights: tuple[float, ...]
    intercept: float

    def margin(self, features: str = "features") -> Column:
        z = F.lit(self.intercept)
        for i, (w, m, s) in enumerate(zip(self.weights, self.standardizer.means, self.standardizer.scales)):
            z = z + F.lit(w) * ((F.col(features)[i] - F.lit(m)) / F.lit(s))
        return z

    def probability(self, features: str = "features") -> Column:
        return bounded_sigmoid(self.margin(features))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = [(name, float(w)) for name, w in zip(FEATURES, self.weights)] + [("intercept", float(self.intercept))]
        return spark.createDataFrame(rows, "term string, coefficient double")


def _newton_logistic(data: DataFrame, k: int, c: float, max_iter: int, tol: float) -> np.ndarray:
    """Minimise ``C·Σ logloss + ½|w|²`` (intercept free) by damped Newton steps.

    Each iteration is one distributed pass that sums the loss, the gradient and the
    (k+1)×(k+1) Hessian over the rows; only those few numbers reach the driver.
    """
    x = [F.col("z")[i] for i in range(k)] + [F.lit(1.0)]
    y = F.col("label")
    reg = np.eye(k + 1)
    reg[k, k] = 0.0

    def moments(beta: np.ndarray):
        m = F.lit(0.0)
        for j in range(k + 1):
            m = m + F.lit(float(beta[j])) * x[j]
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
        w = p * (F.lit(1.0) - p)
        loss = F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m))) - y * m
        aggs = [F.sum(loss).alias("loss")]
        aggs += [F.sum((p - y) * x[j]).alias(f"g{j}") for j in range(k + 1)]
        aggs += [F.sum(w * x[i] * x[j]).alias(f"h{i}_{j}") for i in range(k + 1) for j in range(i, k + 1)]
        r = data.agg(*aggs).first()
        grad = c * np.array([r[f"g{j}"] for j in range(k + 1)]) + reg @ beta
        hess = np.zeros((k + 1, k + 1))
        for i in range(k + 1):
            for j in range(i, k + 1):
                hess[i, j] = hess[j, i] = r[f"h{i}_{j}"]
        objective = c * r["loss"] + 0.5 * float(beta[:k] @ beta[:k])
        return objective, grad, c * hess + reg

    beta = np.zeros(k + 1)
    objective, grad, hess = moments(beta)
    for _ in range(max_iter):
        step = np.linalg.solve(hess, grad)
        scale = 1.0
        while True:
            candidate = beta - scale * step
            new_objective, new_grad, new_hess = moments(candidate)
            if new_objective <= objective + 1e-12 * abs(objective) or scale < 1e-6:
                break
            scale /= 2
        beta, objective, grad, hess = candidate, new_objective, new_grad, new_hess
        if np.max(np.abs(scale * step)) <= tol * (1.0 + np.max(np.abs(beta))):
            break
    else:
        raise RuntimeError(f"the logistic fit did not converge in {max_iter} steps")
    return beta


def train_logistic(
    train: DataFrame, c: float = 1.0, max_iter: int = 2000, tol: float = 1e-12, solver: str = "newton"
) -> LogisticModel:
    """Minimise ``C·Σ logloss + ½|w|²`` over standardized features, intercept unpenalised.

    Features are standardized with the training rows' own mean and population deviation.
    ``solver="newton"`` (default) takes damped Newton steps, one distributed pass each, and
    converges in a handful of passes. ``solver="lbfgs"`` uses MLlib, which minimises
    ``(1/n)·Σ logloss + (λ/2)|w|²``; multiplying by ``n·C`` shows the two agree for
    ``λ = 1/(n·C)``, but L-BFGS needs hundreds of passes for the same precision.
    """
    labelled = train.where(F.col("label").isNotNull()).select("features", "label").persist()
    try:
        return _fit_logistic(labelled, c, max_iter, tol, solver)
    finally:
        labelled.unpersist()


def _fit_logistic(labelled: DataFrame, c: float, max_iter: int, tol: float, solver: str) -> LogisticModel:
    std = fit_standardizer(labelled)
    k = len(FEATURES)
    if solver == "newton":
        data = labelled.select(std.columns().alias("z"), F.col("label").cast("double").alias("label"))
        if data.isEmpty():
            raise ValueError("no labelled training rows")
        beta = _newton_logistic(data, k, c, max_iter, 1e-10)
        return LogisticModel(std, tuple(float(b) for b in beta[:k]), float(beta[k]))
    n = labelled.count()
    if n == 0:
        raise ValueError("no labelled training rows")
    data = labelled.select(
        array_to_vector(std.columns()).alias("z"), F.col("label").cast("double").alias("label")
    )
    lr = LogisticRegression(
        featuresCol="z",
        labelCol="label",
        regParam=1.0 / (n * c),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    fitted = lr.fit(data)
    return LogisticModel(std, tuple(float(w) for w in fitted.coefficients.toArray()), float(fitted.intercept))


def score_with(model: LogisticModel, prepared: DataFrame) -> DataFrame:
    """Risk score of every row (labelled or not) in the score-table layout."""
    return prepared.select(
        "order_id",
        "order_date",
        "store_id",
        "delivery_partner_id",
        model.probability().alias("delay_risk_score"),
    )


def model_folder(root: str, name: str) -> str:
    return os.path.join(root.rstrip("/"), "models", name)


def logit(p: float) -> float:
    return math.log(p / (1.0 - p))
