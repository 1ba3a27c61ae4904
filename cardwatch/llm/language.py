"""Language identification with error-correcting output codes."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.frames import count_grams
from cardwatch.llm.grams import gram_keys

ORDER = 3
UNKNOWN = "und"


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 per class; any two rows differ in about half of the columns.

    Up to six classes get every way to split them in two. More classes get the
    best of several random codes of ``10 * log2(classes)`` columns.
    """
    if classes <= 6:
        return np.array([c for c in product((1, -1), repeat=classes) if c[0] == 1 and -1 in c]).reshape(-1, classes).T
    rng, width = np.random.default_rng(7), int(np.ceil(10 * np.log2(classes)))
    codes = [rng.choice([-1, 1], (classes, width)) for _ in range(50)]
    codes = [c for c in codes if (abs(c.sum(axis=0)) < classes).all()] or codes
    return min(codes, key=lambda c: (c @ c.T - width * np.eye(classes, dtype=int)).max())


def fit_bits(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Weights (n-gram, code column) of one binary classifier per column.

    A weight is the log-odds of the n-gram between the column's two groups of
    languages, scaled so that a typical text of either group scores +1 or -1.
    """
    shares = (counts + 0.01) / (counts + 0.01).sum(axis=1, keepdims=True)
    weights = np.empty((counts.shape[1], code.shape[1]), np.float32)
    for k, column in enumerate(code.T):
        odds = np.log(shares[column > 0].mean(axis=0) / shares[column < 0].mean(axis=0))
        weights[:, k] = odds / max(np.abs(shares @ odds).mean(), 1e-9)
    return weights


def language_columns(texts: DataFrame) -> Column:
    """An expression over a ``text`` column: struct (lang, score, ambiguous).

    ``texts`` (text, lang) trains it on every row that has both. Each binary
    classifier predicts one bit of the languages' codewords from character
    n-grams; the codeword with the least total exponential loss wins. Score
    runs from 0 to 1 with the winner's share against all others; a text is
    ambiguous if the winner barely beats the next. Text that is null or has no
    letter is ``und`` with score 0, as is every text when nothing was learned.
    """
    learned = count_grams(texts.where(F.col("lang").isNotNull()), "lang", ORDER)
    names = sorted(learned)
    code = codewords(len(names)) if len(names) > 1 else np.zeros((len(names), 0), int)
    weights = fit_bits(np.array([learned[x] for x in names]), code) if len(names) > 1 else None
    model = texts.sparkSession.sparkContext.broadcast((names, code, weights))

    def decide(text: str | None) -> tuple[str, float, bool]:
        names, code, weights = model.value
        if not names or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        if weights is None:
            return names[0], 1.0, False
        bits = sum(weights[k].sum(axis=0, dtype=float) for k in gram_keys(text, ORDER)) / len(text)
        loss = np.exp(-np.clip(code * bits, -3, 3)).mean(axis=1)
        share = np.exp(-6 * (loss - loss.min()))
        share /= share.sum()
        best = int(np.argmax(share))
        return names[best], float(share[best]), bool(np.sort(share)[-2] > 0.8 * share[best])

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([decide(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return identify("text")
