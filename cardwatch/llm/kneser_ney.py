"""Interpolated modified Kneser-Ney estimates over character n-grams kept as rows.

Counts of the highest order are occurrences. Counts of lower orders are
continuations: in how many different left contexts the shorter n-gram occurs.
Three discounts per order (for counts of one, two, and three or more) move
mass from seen n-grams to the next lower order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.frames import stored
from cardwatch.llm.gram_rows import ORDER, UNIT


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Discounts for counts of 1, 2, and 3 or more, from how many n-grams occur one to four times."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(found, 0.05, [0.95, 1.9, 2.9]).tolist()


def interpolate(rows: DataFrame, n: str, below: str) -> Column:
    """Probability of each n-gram's last unit given those before it.

    ``rows`` has one row per n-gram (gram), its count ``n``, which may be 0,
    and the probability ``below`` to fall back on.
    """
    one, two, more = discounts(*rows.agg(*[F.count_if(F.col(n) == k) for k in range(1, 5)]).first())
    cut = F.when(F.col(n) >= 3, more).when(F.col(n) == 2, two).when(F.col(n) == 1, one).otherwise(0.0)
    context = Window.partitionBy(F.shiftright("gram", UNIT))
    total = F.sum(n).over(context)
    return F.when(total > 0, (F.col(n) - cut + F.sum(cut).over(context) * F.col(below)) / total).otherwise(F.col(below))


def probabilities(counts: DataFrame) -> DataFrame:
    """(gram, likely): the Kneser-Ney probability of every row of ``counts`` (gram, n).

    Rows with n = 0 are n-grams that the model has not seen but is asked for.
    """
    suffix = lambda order: F.col("gram").bitwiseAND(F.lit((1 << UNIT * order) - 1))
    orders = [counts.select("gram", "n")]
    for order in range(ORDER - 1, 0, -1):
        orders.append(stored(orders[-1].groupBy(suffix(order).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")), "grams"))
    rows = orders.pop().withColumn("below", F.lit(1 / (1 << UNIT)))
    for order in range(1, ORDER + 1):
        found = stored(rows.select("gram", interpolate(rows, "n", "below").alias("likely")), "likely")
        if orders:
            shorter = found.select(F.col("gram").alias("suffix"), F.col("likely").alias("below"))
            rows = orders.pop().withColumn("suffix", suffix(order)).join(shorter, "suffix").drop("suffix")
    return found
