"""Quality classifier: perplexity under a Kneser-Ney model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.frames import id_fold, stored
from cardwatch.llm.gram_rows import count_gram_rows, score_texts
from cardwatch.llm.kneser_ney import probabilities


def per_unit(values: Iterator[np.ndarray]) -> float:
    """Perplexity from the log-probabilities of a text's units."""
    sums = [(part.sum(dtype=float), len(part)) for part in values]
    return float(np.exp(-sum(s for s, _ in sums) / sum(n for _, n in sums)))


def score_perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang) with each text's perplexity per character.

    The model counts every n-gram of every row of ``trusted`` (text). Texts
    that are null or empty have no perplexity. With no trusted text all
    symbols are equally likely.
    """
    def surprise(asked: DataFrame) -> DataFrame:
        counts = count_gram_rows(trusted.select(F.lit("trusted").alias("label"), "text")).select("gram", "n")
        rows = counts.union(asked.select("gram", F.lit(0))).groupBy("gram").agg(F.sum("n").alias("n"))
        return probabilities(stored(rows, "counts", free_shuffles=True)).select("gram", F.ln("likely").alias("value"))

    return score_texts(docs.select("doc_id", "lang", "text"), surprise, per_unit).withColumnRenamed("score", "perplexity")


def classify_quality(docs: DataFrame, labels: DataFrame, low: float = 0.001, high: float = 0.999, folds: int = 5) -> DataFrame:
    """One row per document: perplexity, its language's limits, and whether to keep it.

    Documents that ``labels`` (doc_id, quality) marks 1 are trusted. One fold
    of them is kept out of the model, and its perplexities give each language
    its limits: the quantiles ``low`` (repetition reads as too predictable)
    and ``high``, each moved half as far again from the median, since few
    documents say little about the tails. A language without such documents takes the limits of all
    languages together; without any, every text is kept. Null and empty texts
    are not kept. An id labelled both ways is not trusted. Repeated rows get
    equal results.
    """
    good = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    held = id_fold(F.col("doc_id"), folds) == 0
    # Labels grow with the corpus, so the join is the same shuffle join at every size.
    trusted = docs.select("doc_id", "text").where(~held).join(good.where(~held).hint("merge"), "doc_id")
    scored = stored(score_perplexity(docs, trusted), "perplexity")
    sample = scored.where(held).join(good.where(held), "doc_id").where("perplexity is not null")
    level = F.percentile_approx("perplexity", [low, 0.5, high], 100_000)
    limits = [F.array(*[level[k] * F.sqrt(level[k] / level[1]) for k in (0, 2)]).alias("limits")]
    by_lang, overall = sample.groupBy("lang").agg(*limits), sample.agg(*limits).withColumnRenamed("limits", "all_limits")
    named = scored.join(by_lang.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")), "left").join(F.broadcast(overall))
    use = F.coalesce("limits", "all_limits", F.array(F.lit(0.0), F.lit(float("inf"))))
    return named.select(
        "doc_id", "lang", "perplexity", use[0].alias("min_perplexity"), use[1].alias("max_perplexity"),
        F.coalesce(F.col("perplexity").between(use[0], use[1]), F.lit(False)).alias("kept"),
    )
