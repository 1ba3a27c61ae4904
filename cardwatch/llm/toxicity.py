"""Toxicity: log-likelihood of text under a toxic and an ordinary Kneser-Ney model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.frames import stored
from cardwatch.llm.gram_rows import count_gram_rows, score_texts
from cardwatch.llm.kneser_ney import interpolate, probabilities

WINDOW = 16  # characters: a short phrase
BIN = 0.02  # width of the steps in which scores are counted for calibration


def strongest_window(ratios: Iterator[np.ndarray]) -> float:
    """The largest log-likelihood ratio per character over any window of a text."""
    best, lead = -np.inf, np.zeros(0)
    for part in ratios:
        each = np.concatenate([lead, part])
        sums = np.cumsum(np.concatenate([[0.0], each]))
        width = min(WINDOW, len(each))
        best = max(best, float((sums[width:] - sums[:-width]).max()) / WINDOW)
        lead = each[-(WINDOW - 1):]
    return best


def fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> list[float]:
    """Slope of each column of ``x`` and offset of a logistic curve through counted points; both classes weigh the same."""
    weight = n / np.where(y == 1, n[y == 1].sum(), n[y == 0].sum())
    x = np.column_stack([x, np.ones(len(x))])
    curve, penalty = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, 1e-4), 1e-9)
    for _ in range(50):  # Newton's method; the small penalty keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -50, 50)))
        pull = x.T @ (weight * (p - y)) + penalty * curve
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        curve -= np.clip(np.linalg.solve(bend, pull), -5, 5)
    return curve.tolist()


def toxicity_score(labelled: DataFrame) -> Callable[[DataFrame], DataFrame] | None:
    """A function that gives ``docs`` (doc_id, text and others) a ``score`` for the text: the chance, 0 to 1, that it is toxic.

    ``labelled`` (text, toxic, part) trains it. Rows with part 0 calibrate the
    score; all others count towards the two models. Each class model smooths
    its own n-gram counts with the Kneser-Ney estimate of both classes
    together, so an expression too rare to tell counts for neither side.
    The evidence is the largest likelihood ratio per character of any phrase.
    The longer a text, the larger that gets by chance, so the calibration
    also weighs what is to be expected from so many phrases.
    Null and empty texts score as text without evidence. Without rows of
    both classes there is nothing to learn and the result is None. Where the
    rows with part 0 are of one class, a fixed curve turns evidence into a score.
    """
    each = count_gram_rows(labelled.where("part <> 0").select(F.col("toxic").alias("label"), "text"))
    of = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
    counts = stored(each.groupBy("gram").agg(of("1").alias("toxic"), of("0").alias("ordinary")), "counts", free_shuffles=True)
    if not all(counts.agg(F.sum("toxic"), F.sum("ordinary")).first()):
        return None

    def ratios(asked: DataFrame) -> DataFrame:
        rows = counts.union(asked.select("gram", F.lit(0), F.lit(0))).groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        rows = stored(rows, "counts")
        shared = probabilities(rows.select("gram", (F.col("toxic") + F.col("ordinary")).alias("n")))
        both = stored(rows.join(shared, "gram"), "shared")
        return both.select("gram", F.ln(interpolate(both, "toxic", "likely") / interpolate(both, "ordinary", "likely")).alias("value"))

    def score(docs: DataFrame) -> DataFrame:
        known = labelled.where("part = 0").select("text", F.col("toxic").alias("_toxic"))
        texts = docs.drop("score").withColumn("_asked", F.lit(True)).unionByName(known, allowMissingColumns=True)
        texts = texts.withColumn("_chance", F.sqrt(2 * F.ln(F.greatest(F.coalesce(F.length("text"), F.lit(0)) / WINDOW, F.lit(1.0)))))
        found = stored(score_texts(texts, ratios, strongest_window).fillna(0.0, ["score"]), "evidence")
        steps = F.round(F.col("score") / BIN).alias("step")
        chance = F.round("_chance", 1).alias("chance")
        rows = found.where("_asked is null").select("_toxic", steps, chance).groupBy("_toxic", "step", "chance").count().toPandas()
        if rows["_toxic"].nunique() == 2:
            x = np.column_stack([rows["step"] * BIN, rows["chance"]])
            slope, by_chance, offset = fit_logistic(x, rows["_toxic"].to_numpy(), rows["count"].to_numpy())
        else:
            slope, by_chance, offset = 8.0, 0.0, -5.0
        evidence = F.col("score") * slope + F.col("_chance") * by_chance + offset
        return found.where("_asked").withColumn("score", 1 / (1 + F.exp(-evidence))).drop("_asked", "_toxic", "_chance")

    return score
