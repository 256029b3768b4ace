"""Hold-out evaluation: ROC AUC (exact and binned), hard predictions, classification report.

Every metric is a distributed aggregation that ends in a one-row (or five-row) DataFrame; only
the exact AUC needs ranks, which ``total_before`` sums up over distinct scores without a single-task sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateflow.operators.ranking import total_before


def predict_late(scored: DataFrame, score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Hard prediction: 1 when the score is strictly above the threshold, else 0."""
    return scored.withColumn("prediction", (F.col(score) > F.lit(threshold)).cast("int"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC AUC = Mann–Whitney U / (late · on-time), ties counting one half.

    Rows are counted per distinct score first. The midrank of a score is ``rows below it +
    (its count + 1) / 2``, and the late rows' rank sum gives U. One row with ``auc`` (NULL if a
    class is empty), ``test_rows`` and ``late_rows``.
    """
    counts = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_late"),
    )
    per_score = total_before(counts, "_s", "_n", "_below")
    midrank = F.col("_below") + (F.col("_n") + F.lit(1)) / F.lit(2.0)
    totals = per_score.agg(
        F.sum(F.col("_late") * midrank).alias("_rank_sum"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("bigint").alias("late_rows"),
    )
    late = F.col("late_rows").cast("double")
    on_time = (F.col("test_rows") - F.col("late_rows")).cast("double")
    auc = F.when(
        (F.col("late_rows") > 0) & (F.col("test_rows") > F.col("late_rows")),
        (F.col("_rank_sum") - late * (late + F.lit(1.0)) / F.lit(2.0)) / (late * on_time),
    )
    return totals.select(auc.alias("auc"), "test_rows", "late_rows")


def roc_auc_by(scored: DataFrame, key: str, score: str = "score", label: str = "label") -> DataFrame:
    """The exact ROC AUC of each value of ``key``, as in ``roc_auc``, with ``rows`` and ``late_rows``.

    All values share one order by key and score, so that a large one spreads over many tasks. Rows without
    a score are left out.
    """
    counts = scored.where(F.col(score).isNotNull()).groupBy(F.struct(F.col(key), F.col(score)).alias("_s")).agg(
        F.count("*").alias("_n"), F.count_if(F.col(label) == 1).alias("_late")
    )
    per_score = total_before(counts, "_s", "_n", "_below")
    midrank = F.col("_below") + (F.col("_n") + 1) / 2
    totals = per_score.groupBy(F.col("_s")[key].alias(key)).agg(
        F.sum(F.col("_late") * midrank).alias("_rank_sum"),
        F.min("_below").alias("_earlier_keys"),
        F.sum("_n").alias("rows"),
        F.sum("_late").alias("late_rows"),
    )
    late, on_time = F.col("late_rows"), F.col("rows") - F.col("late_rows")
    above = F.col("_rank_sum") - late.cast("double") * (F.col("_earlier_keys") + (late + 1) / 2)
    auc = F.when((late > 0) & (on_time > 0), above / (late.cast("double") * on_time))
    return totals.select(key, auc.alias("auc"), "rows", "late_rows")


def roc_auc_binned(scored: DataFrame, score: str = "score", label: str = "label", bins: int = 100_000) -> DataFrame:
    """ROC AUC from scores grouped into ``bins`` equal bins on [0, 1]; ties within a bin count
    one half. The cumulative count runs over at most ``bins`` aggregated rows."""
    b = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor(F.col(score) * F.lit(bins)).cast("bigint")))
    per_bin = scored.groupBy(b.alias("_b")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_late"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("_ok"),
    )
    below = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    pairs = per_bin.withColumn("_ok_below", F.coalesce(F.sum("_ok").over(below), F.lit(0)))
    totals = pairs.agg(
        F.sum(F.col("_late") * (F.col("_ok_below") + F.col("_ok") / F.lit(2.0))).alias("_u"),
        F.coalesce(F.sum(F.col("_late") + F.col("_ok")), F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("bigint").alias("late_rows"),
    )
    late = F.col("late_rows").cast("double")
    on_time = (F.col("test_rows") - F.col("late_rows")).cast("double")
    auc = F.when((late > 0) & (on_time > 0), F.col("_u") / (late * on_time))
    return totals.select(auc.alias("auc"), "test_rows", "late_rows")


def classification_report(predicted: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class (each as the positive class): precision, recall, F1 and support, plus
    'accuracy', 'macro avg' and 'weighted avg' rows. A figure is 0 when its denominator is 0."""
    y, p = F.col(label), F.col(prediction)

    def n(cond):
        return F.count_if(cond)

    counts = predicted.agg(
        n((y == 1) & (p == 1)).alias("tp"),
        n((y == 0) & (p == 1)).alias("fp"),
        n((y == 1) & (p == 0)).alias("fn"),
        n((y == 0) & (p == 0)).alias("tn"),
    )

    def safe(num, den):
        return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))

    def f1(pr, rc):
        return F.when((pr + rc) > 0, F.lit(2.0) * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    rows = tp + fp + fn + tn
    p1, r1 = safe(tp, tp + fp), safe(tp, tp + fn)
    p0, r0 = safe(tn, tn + fn), safe(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    f1_1, f1_0 = f1(p1, r1), f1(p0, r0)

    def weighted(a, b):
        return F.when(rows > 0, (a * s0 + b * s1) / rows).otherwise(F.lit(0.0))

    def entry(name, pr, rc, f, support):
        return F.struct(
            F.lit(name).alias("label"),
            pr.cast("double").alias("precision"),
            rc.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    table = F.array(
        entry("0", p0, r0, f1_0, s0),
        entry("1", p1, r1, f1_1, s1),
        entry("accuracy", F.lit(None), F.lit(None), safe(tp + tn, rows), rows),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, rows),
        entry("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), rows),
    )
    return counts.select(F.explode(table).alias("r")).select("r.*")
