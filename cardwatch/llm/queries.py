"""Queries over whole tables: each applies one operator with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    decontaminate, html_text, language, packing, perplexity, quality_rules, secrets, simhash, token_alignment, token_counts, toxicity, urls)
from cardwatch.llm.frames import id_fold, short_batches, table

URL_RULES = [
    urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"), urls.Rule("block", "com", "/de/"),
]
# Parts of host names by which a host enters the block list.
UNWANTED_SITES = r"(^|[.-])(ads|adult|bets|casino|pills|spam)([.-]|$)"
TOXIC_FROM = 0.7
CONTEXT_TOKENS = 4096  # tokens that a model reads at once


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be fetched, from URL rules and a block list of unwanted sites."""
    pages = table(spark, sf_dir, "pages")
    host, _ = urls.url_parts(F.col("url"))
    blocked = pages.select(host.alias("domain")).where(F.col("domain").rlike(UNWANTED_SITES)).distinct()
    return urls.judge_urls(pages, URL_RULES, blocked)


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names; by default the one that training uses."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), vocabulary_path())


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def trusted_text_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it stays within its language's limits."""
    return perplexity.classify_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def guaranteed_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document and the verdict of rules that rarely reject good text."""
    found = quality_rules.apply_quality_rules(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *[c for c in found.columns if c.startswith("max_")])


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    text = short_batches(table(spark, sf_dir, "pages")).select("page_id", "url", html_text.main_text_of("html").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, sf_dir, "documents")
    held_out = id_fold(F.col("doc_id"), 4) == 2
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_columns(docs.where(~held_out)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of two thirds of them."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = id_fold(F.col("doc_id"), 3) == 1
    marks = labels.where(F.col("doc_id").isNotNull() & ~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Labels grow with the corpus, so the join is the same shuffle join at every size.
    part = id_fold(F.concat(F.lit("part "), F.col("doc_id").cast("string")), 4)
    labelled = docs.where(~held_out).select("doc_id", "text").join(marks.hint("merge"), "doc_id").select("text", "toxic", part.alias("part"))
    score = toxicity.toxicity_score(labelled)
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    scored = texts.drop("text").withColumn("score", F.lit(0.0)) if score is None else score(texts)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontaminate.find_contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["stop"] - h["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, and how many look live because few owners have them."""
    found = secrets.find_secrets(table(spark, sf_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in secrets.BASE_KINDS], F.sha2(written("base"), 256).alias("base_sha256"),
        written("spans").alias("spans"), F.size("live").alias("n_live"))


def document_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    return token_alignment.align_tokens(
        table(spark, sf_dir, "documents"), vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of every document, and whether they exceed what a model reads at once."""
    text = F.coalesce("text", F.lit(""))
    found = table(spark, sf_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counts.token_count(text, vocabulary_path("piece_bpe_32k.model")).alias("n_tokens"))
    return found.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
