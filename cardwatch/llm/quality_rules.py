"""Quality rules whose cut-offs carry a guarantee: they rarely reject good documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.frames import stored

SPACE = r"[\x20\x09-\x0D]"
MIN_WORDS = 50

# Cut-offs that may be chosen for each rule, from strict to loose.
CUTOFFS = {
    "symbol_share": (0.05, 0.1, 0.2, 0.3, 0.5, 0.8),
    "repeat_share": (0.1, 0.15, 0.2, 0.3, 0.4),
    "line_share": (0.1, 0.2, 0.3, 0.5, 0.7),
    "capital_share": (0.05, 0.1, 0.2, 0.3, 0.5, 0.8),
}


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts behind the rules for every row of ``docs`` (doc_id, text, lang).

    n_repeat_words counts the words in three-word windows that occur at least
    twice in the text. Each window is its 64-bit hash with its position.
    Sorting them brings equal windows together within the row, so no text is shuffled.
    """
    words = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.array_remove(F.split("text", SPACE + "+"), ""))
    windows = words.withColumn("n_words", F.size("words").cast("long")).withColumn("windows", F.expr("""
        if(n_words < 3, cast(array() as array<struct<hash: bigint, at: int>>), sort_array(transform(sequence(0, cast(n_words as int) - 3),
           i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as hash, i as at))))"""))
    repeated = windows.withColumn("repeated", F.expr("""
        sort_array(transform(filter(windows, (w, i) -> w.hash = get(windows, i - 1).hash or w.hash = get(windows, i + 1).hash), w -> w.at))"""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = repeated.withColumn("lines", lines)
    return counted.select(
        "doc_id", "lang", "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(repeated, named_struct('n', 0L, 'stop', 0L), (a, at) ->
            named_struct('n', a.n + at + 3 - greatest(at, a.stop), 'stop', at + 3L), a -> a.n)""").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("[A-Z]{3,}")).cast("long").alias("n_capitals"),
    )


def rule_values() -> dict[str, Column]:
    """What each rule measures, from the columns of ``text_counts``."""
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    return {
        "symbol_share": per_word("n_symbols"), "repeat_share": per_word("n_repeat_words"),
        "line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), "capital_share": per_word("n_capitals"),
    }


def _log_factorial(x: str) -> str:
    """SQL for ln(x!), from Stirling's series at x + 7, where it is exact to about 1e-12."""
    y = f"({x} + 7.0D)"
    return (f"(({y} - 0.5D) * ln({y}) - {y} + 0.5D * ln(2 * pi()) + 1 / (12 * {y}) - 1 / (360 * pow({y}, 3)) + 1 / (1260 * pow({y}, 5))"
            f" - ln(({x} + 1.0D) * ({x} + 2.0D) * ({x} + 3.0D) * ({x} + 4.0D) * ({x} + 5.0D) * ({x} + 6.0D)))")


def binomial_tail(k: str, n: str, p: float) -> Column:
    """Chance of at most ``k`` hits in ``n`` trials at rate ``p``; 1 if ``k`` is not below the mean.

    The terms are summed from the k-th downwards until they no longer matter.
    """
    last = f"exp({_log_factorial(n)} - {_log_factorial(k)} - {_log_factorial(f'({n} - {k})')} + {k} * ln({p}D) + ({n} - {k}) * ln(1 - {p}D))"
    terms = f"cast(least({k}, 50 + 20 * ceil(sqrt({n} * {p}D))) as int)"
    return F.expr(f"""if({k} >= {n} * {p}D, 1.0D, {last} * if({terms} < 1, 1.0D, aggregate(sequence(1, greatest(1, {terms})),
        named_struct('term', 1.0D, 'sum', 1.0D), (a, j) -> named_struct(
            'term', a.term * ({k} - j + 1) * (1 - {p}D) / (({n} - {k} + j) * {p}D),
            'sum', a.sum + a.term * ({k} - j + 1) * (1 - {p}D) / (({n} - {k} + j) * {p}D)), a -> a.sum)))""")


def choose_cutoffs(good: DataFrame, risk: float, error: float) -> DataFrame:
    """The strictest safe cut-off of each rule per language: (lang, symbol_share, ...).

    ``good`` has the counts of documents labelled good. A cut-off is safe if
    the exact binomial test shows, at its share of ``error``, that the rule
    rejects fewer than its share of ``risk`` of good documents. Both are
    divided evenly: risk among rules, error among all rules and languages.
    Within a rule, cut-offs are tested from loose to strict up to the first
    that fails, which needs no further correction. A rule without a safe cut-off is null.
    """
    limit, rules = risk / len(CUTOFFS), rule_values()
    tried = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), (rules[rule] > c).alias("over")) for rule, cs in CUTOFFS.items() for c in cs])
    tests = good.select("lang", F.explode(tried).alias("t")).groupBy("lang", "t.rule", "t.cutoff").agg(
        F.count("*").alias("n"), F.count_if("t.over").alias("k"))
    strata = tests.select(F.coalesce("lang", F.lit("")).alias("lang")).distinct().agg(F.count("*").alias("strata"))
    safe = tests.join(F.broadcast(strata)).where(binomial_tail("k", "n", limit) <= error / len(CUTOFFS) / F.col("strata"))
    return safe.groupBy("lang").agg(*[F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"max_{rule}") for rule in CUTOFFS])


def apply_quality_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): counts, base_failed, kept and the cut-offs used.

    Texts under 50 words, or with more than half of their words in repeated
    windows, fail outright. The others are kept unless a rule measures more
    than the cut-off of their language. ``labels`` (doc_id, quality) marks good
    documents with 1; an id labelled both ways is left out. Languages with too
    few good documents for any guarantee reject nothing. Null texts have no words.
    """
    counts = stored(text_counts(docs), "counts").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    marked = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    good = counts.where(~F.col("base_failed")).join(marked, "doc_id")
    cutoffs = choose_cutoffs(good, risk, error).withColumnRenamed("lang", "of")
    over = F.lit(False)
    for rule, value in rule_values().items():
        over = over | F.coalesce(value > F.col(f"max_{rule}"), F.lit(False))
    return counts.join(cutoffs, F.col("lang").eqNullSafe(F.col("of")), "left").withColumn("kept", ~F.col("base_failed") & ~over).drop("of")
