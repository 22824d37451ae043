"""Benchmark leaks, dated URL lists and main text of pages."""

import datetime as dt
import random
from itertools import combinations

from waitlens.llm import benchmark_leaks, html_blocks, url_lists


def test_leaks_are_found_and_clean_texts_left_alone(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = [r.text for r in items.collect()]
    holding = {r.doc_id for r in docs.collect() if r.text and any(t in r.text for t in texts)}
    found = {r.doc_id for r in benchmark_leaks.leaked_documents(spark, sf001).collect()}
    assert holding and found == holding


def test_replaced_words_and_odd_rows(spark):
    """Word sequences made up for the test."""
    rng = random.Random(6)
    item = [f"w{rng.randrange(9_999)}" for _ in range(40)]
    changed = [w if i % 8 else "Z" for i, w in enumerate(item)]
    spoiled = [w if i % 2 else "Z" for i, w in enumerate(item)]
    text = lambda words: " ".join([f"v{rng.randrange(9_999)}" for _ in range(30)] + words)
    docs = [(1, text(item)), (2, text([w.upper() + "," for w in item])), (3, text(changed)), (4, text(spoiled)), (5, None), (6, ""), (7, text([])), (1, text(item)), (8, text(item[:25])), (None, "x")]
    benchmark = [(11, " ".join(item)), (10, " ".join(item)), (12, None), (13, "too short"), (14, "")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")
    rows = benchmark_leaks.find_leaks(*frames).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, 10), (2, 10), (3, 10), (8, 10)}
    assert {(r.first_word, r.n_words, r.n_same) for r in rows if r.doc_id == 2} == {(30, 40, 40)}
    assert benchmark_leaks.find_leaks(frames[0].limit(0), frames[1]).count() == 0
    assert benchmark_leaks.find_leaks(frames[0], frames[1].limit(0)).count() == 0


def test_short_items_wherever_words_are_replaced(spark):
    """Word sequences made up for the test: every placing of as many replaced words as may be, and of one more."""
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 20)}
    docs, want = [], set()
    for n, item in items.items():
        for more in (0, 1):
            for places in combinations(range(n), n // 5 + more) if n < 15 or not more else [range(4)]:
                if not more:
                    want.add((len(docs), n, 2, n, n - n // 5))
                docs.append((len(docs), " ".join(["some", "words", *("Z" if i in places else w for i, w in enumerate(item)), "after"])))
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(n, " ".join(x)) for n, x in items.items()], "item_id long, text string")
    assert {tuple(r) for r in benchmark_leaks.find_leaks(*frames).collect()} == want


def test_items_without_id_and_of_one_word(spark):
    """Sentences made up for the test."""
    docs = spark.createDataFrame([(1, "he said the seven grey owls left at dawn again"), (2, "Paris is far"), (3, "what is the name of the longest pier here")], "doc_id long, text string")
    items = [(None, "the seven grey owls left at dawn"), (None, "the name of the longest pier"), (5, "Paris"), (5, "seven grey owls left")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pairs = lambda **least: sorted(((r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark, **least).collect()), key=str)
    assert pairs() == [(1, 5), (1, None), (2, 5), (3, None)]
    assert pairs(least_words=5) == [(1, None), (3, None)]
    assert benchmark_leaks.find_leaks(docs, benchmark.limit(0)).count() == benchmark_leaks.find_leaks(docs.limit(0), benchmark).count() == 0


def test_lists_as_they_stood(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    events = [
        ("a", "block", "Bad.Example.", "add", day(2)), ("a", "block", "bad.example", "remove", day(5)), ("a", "block", "bad.example", "add", day(8)),
        ("a", "block", "bad.example", "add", day(9)), ("b", "allow", "http://bad.example/ok/", "add", day(3)), ("b", "block", "tie.example", "add", day(3)),
        ("b", "block", "tie.example", "remove", day(3)), (None, "block", "x.example", "add", day(1)), ("b", "block", None, "add", day(1)), ("b", "block", "", "add", day(1)),
    ]
    captures = [
        (1, "http://bad.example/", day(1)), (2, "http://www.BAD.example:80/p?q#f", day(2)), (3, "https://u@bad.example/ok/page", day(4)), (4, "http://bad.example/okay", day(4)),
        (5, "http://bad.example", day(5)), (6, "http://bad.example", day(30)), (7, "http://notbad.example", day(4)), (8, None, day(4)), (9, "http://bad.example", None),
        (10, "nonsense", day(4)), (11, "http://tie.example", day(4)), (6, "http://bad.example", day(30)),
    ]
    frames = spark.createDataFrame(captures, "entry long, url string, fetched_at timestamp").withColumnRenamed("entry", "page_id"), spark.createDataFrame(
        events, "list_name string, verdict string, entry string, action string, dated_at timestamp"
    )
    rows = url_lists.judge_captures(*frames).collect()
    assert sorted(r.page_id for r in rows if r.blocked) == [2, 4, 6, 6]
    assert {(r.page_id, r.list_name, r.entry) for r in rows if r.entry and not r.blocked} == {(3, "b", "bad.example/ok")}
    assert len(rows) == len(captures)
    assert url_lists.judge_captures(frames[0], frames[1].limit(0)).where("blocked").count() == 0
    assert url_lists.judge_captures(frames[0].limit(0), frames[1]).count() == 0


def test_very_long_urls_and_deep_entries(spark):
    """URLs with very many path steps and labels; addresses are made up for the test."""
    day = dt.datetime(2024, 1, 1)
    urls = ["http://bad.example/a/b/" + "s/" * 50_000, "http://" + "w." * 20_000 + "bad.example/a/b", "http://bad.example/a/c"]
    captures = spark.createDataFrame([(i, u, day) for i, u in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    events = spark.createDataFrame([("a", "block", "bad.example/a/b", "add", day), ("a", "allow", "example", "add", day)], "list_name string, verdict string, entry string, action string, dated_at timestamp")
    assert {r.page_id: r.entry for r in url_lists.judge_captures(captures, events).collect()} == {0: "bad.example/a/b", 1: "bad.example/a/b", 2: "example"}


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to serve you better on every page.</p></div>
<article><header><h1>A&nbsp;title &amp; more</h1></header><p>First <b>bold</b> words,
 with a <a href=x>link</a> inside.<p>Second paragraph&hellip; a &lt; b<br>next line</p>
<script>var t = "</p><p>not text";</script><form><p>Your mail <input name=m></p><button>Go</button></form>
<section id="comments"><p>Great article, thanks a lot for writing it, I will tell everyone I know.</p></section>
<p>Last.</p></article><aside><p>Read this other story that is not part of the page at all.</p></aside>
<footer><p>&copy; Someone, all rights reserved.</p></footer>"""


def test_main_text_of_a_page():
    assert html_blocks.main_text(PAGE).split("\n\n") == ["A title & more", "First bold words, with a link inside.", "Second paragraph… a < b next line", "Last."]


def test_articles_inside_marked_elements():
    """Pages made up for the test."""
    body = "<h1>On the tides</h1><p>The sea rises and falls twice a day, and the moon is the reason for most of it.</p><p>The sun has a share too.</p>"
    want = ["On the tides", "The sea rises and falls twice a day, and the moon is the reason for most of it.", "The sun has a share too."]
    menu, side = "<nav><a href=/>Home</a></nav>", "<div class='sidebar'><p>Ten more stories that you may like to read.</p></div>"
    article = f"<article>{body}</article>"
    comments = "<div id=comments><article><p>What a fine text this is, thank you.</p></article></div>"
    for page in (
        f'<div class="layout has-sidebar">{menu}{article}{side}</div>',
        f'<div class="sidebar-right">{menu}{article}{side}{comments}</div>',
        f'<div class="comments-open"><main>{body}</main>{side}</div>',
        f"<form id=aspnetForm action=/>{menu}{article}{side}</form>",
        f"<form action=/>{menu}<div>{body}</div></form>",
        f'<div class="widget">{menu}<div>{body}</div></div>',
        f"<nav><a href=/>Home</a>{article}",
        f'<main><div class="with-header nav-layout">{article}</div>{comments}</main>',
        f'<article><div class="article-body sidebar-left">{body}</div></article>',
    ):
        assert html_blocks.main_text(page).split("\n\n") == want, page


def test_parts_of_articles_with_marked_names():
    """Pages made up for the test."""
    page = """<article><div class="article-header"><h1>Sorting lists</h1></div><p>Some lists are sorted faster than others, and this text says why.</p>
<h2 id="related-work">Related work</h2><p>Others wrote on it before.</p><section id="search-trees"><h2>Search trees</h2><p>Trees keep their keys in order.</p></section>
<section id="privacy"><h2>Privacy</h2><p>Keys can be secret.</p></section><div id="related-posts"><p>Read our other stories on lists.</p></div></article>"""
    assert html_blocks.main_text(page).split("\n\n") == [
        "Sorting lists", "Some lists are sorted faster than others, and this text says why.", "Related work", "Others wrote on it before.",
        "Search trees", "Trees keep their keys in order.", "Privacy", "Keys can be secret.",
    ]


def test_odd_pages(spark):
    pages = [None, "", "   ", "<p>", "<p>One plain paragraph of text without anything around it.", "<script>x", "<!-- open", "<div" * 500, "<article>" + "<p>word words</p>" * 20_000 + "</article>"]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id long, html string").select("page_id", html_blocks.extract("html").alias("t")).orderBy("page_id").collect()
    assert [r.t for r in rows[:4]] == [""] * 4 and rows[4].t.startswith("One plain") and rows[8].t.count("word words") == 20_000


def test_pages_keep_all_paragraphs_of_articles(spark, sf0001):
    import html
    import re

    for page in spark.read.parquet(f"{sf0001}/pages.parquet").collect():
        inner = re.search(r"<article>(.*?)</article>", page.html, re.DOTALL)[1]
        parts = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", x)).split()) for x in re.split(r"</?(?:p|h1)>", inner)]
        assert html_blocks.main_text(page.html) == "\n\n".join(p for p in parts if p)
