"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it
kept, and returns rows with the columns of ``documents``. The last returns the
packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import decontaminate, language, packing, secrets, simhash
from cardwatch.llm.frames import stored, table, text_key
from cardwatch.llm.queries import vocabulary_path


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language; text without letters goes.

    A document without ``lang`` gets the language that its text is in, as
    learned from the others. Where no document has one, it stays null.
    Packing puts each language into sequences of its own.
    """
    found = docs.withColumn("_found", language.language_columns(docs)["lang"]).where(F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.nullif("_found", F.lit(language.UNKNOWN)))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least id."""
    return simhash.keep_one_of_each(docs, stored(simhash.near_duplicates(docs, words=3, max_bits=2), "groups"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    found = decontaminate.find_contamination(docs, table(spark, sf_dir, "benchmark")).where(F.size("hits") > 0)
    hit = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key(docs) == F.col("_key")), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return secrets.redact_secrets(docs, secrets.find_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens, each in one language."""
    return packing.pack_documents(docs, vocabulary_path(), apart="lang")


STAGES = [
    ("language identification", keep_known_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read back before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
