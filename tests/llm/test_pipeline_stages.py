"""What each stage of the corpus pipeline keeps and changes, and toxicity scores beside columns of other names."""

import corpus_pipeline as pipeline
from pyspark.sql import functions as F

from cardwatch.llm import toxicity

ENGLISH = "the quick brown fox jumps over the lazy dog and then runs back to the old house near the river"
GERMAN = "der schnelle braune Fuchs springt ueber den faulen Hund und rennt dann zum alten Haus am Fluss"


def test_language_fills_gaps_and_keeps_all_text(spark):
    rows = [(k, ENGLISH[k:], "en") for k in range(20)] + [(20 + k, GERMAN[k:], "de") for k in range(20)]
    rows += [(40, GERMAN, None), (41, ENGLISH, None), (42, "123 ...", "en"), (43, None, "en"), (44, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = pipeline.keep_known_language(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert set(found) == set(range(42)) and (found[40], found[41]) == ("de", "en")
    unknown = pipeline.keep_known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id: r.lang for r in unknown.collect()} == dict.fromkeys(range(42))


def test_found_languages_share_no_sequence(spark):
    rows = [(k, ENGLISH[k:], "en") for k in range(20)] + [(20 + k, GERMAN[k:], "de") for k in range(20)] + [(40, GERMAN, None), (41, ENGLISH, None)]
    docs = pipeline.keep_known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    packed = {}
    for r in pipeline.pack_sequences(spark, docs, "").collect():
        packed.setdefault(r.sequence_id, set()).add(r.doc_id)
    english = {*range(20), 41}
    assert set.union(*packed.values()) == set(range(42)) and len(packed) < 42
    assert all(ids <= english or not ids & english for ids in packed.values())


def test_near_duplicates_benchmark_text_and_secrets(spark, tmp_path):
    spark.createDataFrame([("i1", GERMAN)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    secret = "password = 'Zx3cVb8nMq1wEr5t'"  # made up for this test
    rows = [(1, ENGLISH), (2, ENGLISH), (3, f"An {GERMAN} again"), (4, f"we store {secret} in a file")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' as lang", "'a' as source", "length(text) as n_chars")
    single = pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in single.collect()) == [1, 3, 4]
    clean = pipeline.drop_benchmark_text(spark, single, str(tmp_path))
    assert sorted(r.doc_id for r in clean.collect()) == [1, 4]
    redacted = pipeline.redact_secrets(spark, clean, "")
    assert redacted.count() == 2 and redacted.where(F.col("text").contains("Zx3cVb8n")).count() == 0
    assert {r.doc_id for r in pipeline.pack_sequences(spark, redacted, "").collect()} == {1, 4}


def test_toxicity_beside_columns_of_the_same_names(spark):
    rows = [(k, (GERMAN if k % 3 == 0 else ENGLISH)[k % 7:], int(k % 3 == 0), k % 4) for k in range(60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, part int")
    docs = labelled.selectExpr("doc_id", "text", "'x' as batch", "'y' as score").union(
        spark.createDataFrame([(99, None, "x", "y"), (98, "", "x", "y")], "doc_id long, text string, batch string, score string"))
    found = {r.doc_id: r.score for r in toxicity.toxicity_score(labelled)(docs).collect()}
    assert len(found) == 62 and all(0 <= s <= 1 for s in found.values())
    assert min(s for k, s in found.items() if k < 60 and k % 3 == 0) > max(s for k, s in found.items() if k < 60 and k % 3)
