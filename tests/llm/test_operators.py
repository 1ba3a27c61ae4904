"""Every operator against a plain restatement, on rows with all kinds of oddities."""

from collections import Counter, defaultdict

import plain
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import html_text, perplexity, secrets, simhash, urls

ITEMS = [("i1", "seven wizards mix twelve strange potions near an old stone bridge at dawn"), ("i2", "Brown FOX"), ("i3", None),
         ("i4", "..."), (None, "one two"), ("i5", "words that stand in no document at all, however long one looks for them")]


def bag(rows):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows)


@pytest.mark.parametrize("bits", [1, 2])
@pytest.mark.parametrize("bucket", [2, 100])
def test_links_keep_groups_in_crowded_buckets(spark, monkeypatch, bits, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    prints = [0, 1, 3, 7, 1 << 63, (1 << 63) | 6, 0b1111000, 0b1111111, 0b10101 << 20, 0b10001 << 20]
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.near_links(frame, bits).collect()]
    assert all((a ^ b).bit_count() <= bits for a, b in links)
    root = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    want = plain.groups([(p, p) for p in prints], bits)
    assert [min(q for q in prints if root[q] == root[p]) for p in prints] == want


def test_secret_of_one_owner_is_live_in_any_number_of_documents(spark):
    # Both tokens are made up for this test.
    own, example = "Qw7rTy2uIo9pAs4dFg6hJk", "Zx3cVb8nMq1wEr5tYu0iOp"
    docs = spark.range(50).selectExpr("id as doc_id", f"concat('uses {own} and ', if(id < 10, '{example}', 'none')) as text", "if(id < 10, id, 0) % 3 as source")
    found = secrets.find_secrets(docs)
    assert found.where("size(spans) = 0").count() == 0
    assert secrets.redact_secrets(docs, found).where(F.col("text").contains(own)).count() == 0
    spread = secrets.find_secrets(docs.withColumn("source", F.col("doc_id")))
    assert spread.where("size(spans) > 0").count() == 0


def test_urls(spark):
    rules = [urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/en/1")]
    pages = spark.createDataFrame(
        [(1, "HTTP://A.Example.ORG/en/12?x"), (2, "https://b.org/en/1"), (3, None), (4, "no scheme"), (5, "http://x.spam.com?/q"),
         (6, "http://notspam.com/"), (7, "http://spam.com/a#b"), (7, "http://spam.com/a#b"), (8, "http://org")], "page_id long, url string")
    blocked = spark.createDataFrame([("spam.com",), ("unseen.net",)], "domain string")
    found = urls.judge_urls(pages, rules, blocked).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found)) == [
        (1, "a.example.org", "/en/12", "example.org/en/1", "block"), (2, "b.org", "/en/1", "org/", "allow"), (3, "", "", None, "allow"),
        (4, "", "", None, "allow"), (5, "x.spam.com", "", None, "block"), (6, "notspam.com", "/", None, "allow"),
        (7, "spam.com", "/a", None, "block"), (7, "spam.com", "/a", None, "block"), (8, "org", "", None, "allow")]
    assert urls.judge_urls(pages.where("false"), rules, blocked).count() == 0


@pytest.mark.parametrize("block_words", [4, 1024])
def test_cascade_is_exact(spark, monkeypatch, block_words):
    monkeypatch.setattr(urls, "BLOCK_WORDS", block_words)
    keys = spark.range(3000).selectExpr("concat('host', id) as key", "id % 7 = 0 as listed")
    levels = urls.build_cascade(keys)
    assert len(levels) > 1
    assert keys.where(urls.in_cascade(F.col("key"), levels) != F.col("listed")).count() == 0


def test_main_text():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home<li>News</ul></nav>
        <div class="cookie-notice">We use cookies</div><main><h1>A &amp; B</h1><p>First   long paragraph of the
        article with <b>bold</b> text<span class="ad">Buy!</span> and more words.<p>Yes.</p><div id="comments"><p>Reader says hello</p></div>
        <form>Name <input></form><p>Last paragraph, again with enough words to count as text.</p></main><aside>More</aside><footer>(c)</footer>"""
    assert html_text.main_text(page) == (
        "A & B\n\nFirst long paragraph of the article with bold text and more words.\n\nYes.\n\nLast paragraph, again with enough words to count as text.")
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p> </p>") == ""


STORY = [f"Paragraph {k} of the story has quite enough words in it to be read as running text." for k in range(6)]


@pytest.mark.parametrize("wrapper", ["<form>{}</form>", '<div class="layout has-sidebar">{}</div>', '<form><div class="share-page">{}</div></form>'])
@pytest.mark.parametrize("inner", ["<article>{}</article>", "<div>{}</div>"])
def test_main_text_inside_a_form_or_named_wrapper(wrapper, inner):
    story = inner.format("".join(f"<p>{p}</p>" for p in STORY))
    page = wrapper.format(f'<div class="sidebar"><p>Other news of the day</p></div>{story}')
    assert html_text.main_text(f"<body>{page}</body>") == "\n\n".join(STORY)


@pytest.mark.parametrize("page", [
    "<article>{}{}{}{}</article><article>{}{}</article>",
    "<div><h1>Headline</h1></div><div><p>A short lead.</p></div><div>{}{}{}{}{}{}</div>",
])
def test_main_text_keeps_all_parts_of_a_story(page):
    found = html_text.main_text("<body><nav>Home</nav>" + page.format(*(f"<p>{p}</p>" for p in STORY)) + "<footer>(c)</footer></body>")
    lead = ["Headline", "A short lead."] if "Headline" in page else []
    assert found == "\n\n".join(lead + STORY)


def test_a_paragraph_stays_whole_around_scripts_and_buttons():
    page = "<article><p>One two<script>var x = '<p>';</script> three <svg><text>no</text></svg>four<button>Go</button>five.</p><p>{}</p></article>"
    assert html_text.main_text(page.format(STORY[0])) == "One two three four five.\n\n" + STORY[0]


@pytest.mark.parametrize("opening", ["<div>", "<form class=ad>", "<ul><li>", "<article>"])
def test_unclosed_elements_take_no_extra_time(opening):
    """Hundreds of thousands of open elements would take hours if each looked at those around it."""
    assert html_text.main_text(opening * 100_000 + f"<p>{STORY[0]}</p>") == STORY[0]


def test_main_text_of_repeated_rows_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, f"<p>{STORY[0]}</p>", "x"), (1, f"<p>{STORY[0]}</p>", "x"), (2, None, "y")], "page_id long, html string, text string")
    read = lambda rows: [tuple(r) for r in rows.select("page_id", html_text.main_text_of("html")).collect()]
    assert sorted(read(pages)) == [(1, STORY[0]), (1, STORY[0]), (2, "")]
    assert read(pages.where("false")) == []


def test_letters_of_any_script_are_told_apart(spark):
    """Each letter of the odd text is 24 code points after one of the trusted text."""
    trusted = "知识就是力量 мир труд " * 20
    odd = "".join(chr(ord(c) + 24) if c != " " else c for c in trusted)
    docs = spark.createDataFrame([(1, "zh", trusted), (2, "zh", odd)], "doc_id long, lang string, text string")
    found = {r.doc_id: r.perplexity for r in perplexity.score_perplexity(docs, docs.where("doc_id = 1")).collect()}
    assert found[2] > 100 * found[1]


def test_held_out_accuracy(spark, small_dir):
    from cardwatch.llm import queries
    docs = spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/../sf0.01/labels.parquet")
    folder = f"{small_dir}/../sf0.01"
    languages = queries.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    toxic = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    scores = {r.toxic: r.score for r in toxic.groupBy("toxic").agg(F.avg("score").alias("score")).collect()}
    assert scores[1] > scores[0] + 0.4
    quality = {r.quality: r.kept for r in queries.trusted_text_perplexity(spark, folder).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert quality[1] > 0.95 and quality[0] < 0.2
