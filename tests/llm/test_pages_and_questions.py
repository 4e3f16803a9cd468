"""Page and benchmark operators over small made-up rows."""

from pyspark.sql import functions as F

from pricemill.llm.decontaminate import contaminated, without_benchmark
from pricemill.llm.html_wrappers import extract_text
from pricemill.llm.url_filter import judge_urls, page_links, resolve

from .rows import ODD_TEXTS, documents, prose

QUESTION = "On Monday Tom has 3 apples and buys 12 kg of flour from Anna, so how much does Tom carry home at night?"


def test_questions_are_found_with_other_values(spark):
    asked_again = QUESTION.replace("Tom", "Sue").replace("3", "7").replace("12", "1.5")
    mixed_up = asked_again.replace("does Sue", "does Bob")
    docs = documents(spark, [*ODD_TEXTS, f"Intro. {QUESTION} Outro.", f"{prose(1, 30)}. {asked_again}", mixed_up, prose(2, 90)])
    questions = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, None), (3, "too short")], "item_id int, text string")
    rows = contaminated(docs, questions).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in rows} == {(8, 1, True), (9, 1, False)}
    assert {r.doc_id for r in without_benchmark(docs, questions).collect()} == set(range(12)) - {8, 9}
    assert contaminated(docs, questions.limit(0)).count() == 0


def test_renamed_and_short_questions_are_found(spark):
    tom = "Tom has 5 apples. Tom buys 3 more. Tom eats 2. How many apples does Tom have left?"
    capital = "What is the capital city of France?"
    texts = [tom.replace("Tom", "Anna"), tom.replace("Tom", "Anna Maria Lee").replace("5", "9"), f"Well. {capital} Paris.",
             capital.replace("France", "Peru"), "Who wrote that book then?", "Who wrote this book?", tom.replace("does Tom", "does Bob"),
             "The capital city of France is Paris.", None]
    questions = spark.createDataFrame([(1, tom), (2, capital), (3, "Who wrote Hamlet in 1600?")], "item_id int, text string")
    docs = documents(spark, texts).withColumn("found_in", F.lit(0))
    rows = contaminated(docs, questions).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in rows} == {(0, 1, False), (1, 1, False), (2, 2, True), (3, 2, False)}
    assert {r.doc_id for r in without_benchmark(docs, questions).collect()} == {4, 5, 6, 7, 8}


def test_aliases_take_verdicts_and_allow_wins(spark):
    def canonical(url):
        return f'<head><link rel="canonical" href="{url}"></head>'

    pages = [
        ("https://a.example.com/en/1", None, "example.com/en/", "block"),
        ("http://A.org/x#f", canonical("https://a.example.com/en/1"), None, "block"),
        ("http://b.org/y?q=1", '<meta http-equiv="refresh" content="0; url=http://a.org/x/">', None, "block"),
        ("http://d.org/", canonical("http://www.example.com/en/3"), None, "allow"),
        ("http://d.org/", canonical("http://x.net/es/"), None, "allow"),
        ("http://q.net/fr/", canonical("http://www.example.com/en/3"), "net/fr/", "block"),
        ("https://example.com", "", None, "allow"),
        ("nothing", "", None, "allow"),
        (None, None, None, "allow"),
    ]
    df = spark.createDataFrame([(i, u, h) for i, (u, h, _, _) in enumerate(pages)], "page_id long, url string, html string")
    rows = {r.page_id: (r.rule, r.verdict) for r in judge_urls(df, page_links(df)).collect()}
    assert rows == {i: (rule, verdict) for i, (_, _, rule, verdict) in enumerate(pages)}


def test_links_within_a_site_are_resolved(spark):
    page = "http://A.org/x/y/1?q=2#top"
    links = {
        "2": "http://a.org/x/y/2", "./2?r=../3": "http://a.org/x/y/2?r=../3", "../2": "http://a.org/x/2",
        "../../../../2#f": "http://a.org/2#f", "/2/./3": "http://a.org/2/3", "?q=3": "http://a.org/x/y/1?q=3",
        "//b.org/2": "http://b.org/2", "https://b.org/a/../2": "https://b.org/a/../2", "": page, "#end": page,
        "mailto:me": None, "y/2": "http://a.org/x/y/y/2",
    }
    rows = spark.createDataFrame([(page, t) for t in links] + [("http://a.org", "2")], "url string, target string")
    got = {(r.url, r.target): r.to for r in rows.withColumn("to", resolve(F.col("url"), F.col("target"))).collect()}
    assert got == {(page, t): to for t, to in links.items()} | {("http://a.org", "2"): "http://a.org/2"}

    tied = [("http://a.org/x/1", '<link rel=canonical href="2">'), ("http://a.org/x/2", '<link rel=canonical href="//e.net/es/">')]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(tied)], "page_id long, url string, html string")
    assert {r.verdict for r in judge_urls(pages, page_links(pages)).collect()} == {"block"}


def test_main_text_without_the_page_around_it(spark):
    article = (
        "<html><body><nav><a href=/>Home</a></nav><div class='ad box'>Buy</div><article><h1>T &amp; U</h1>"
        "<p><b>One\n two<br>three<p>Four <script>var t='</p>';</script>five<!-- <p>no --></p><ul><li>six<li>seven</ul>"
        "<section id=comments><p>First!</p></section></article><aside>Side</aside><footer>&copy;</footer>"
    )
    plain = [f"<div>Welcome to the site</div><div><p>Story {i}</p><p>{prose(i, 9)}</p></div>" for i in range(8)]
    pages = [(0, "http://a.org/", article), (1, None, None), (2, "x", "")]
    pages += [(3 + i, f"http://b.org/{i}", page) for i, page in enumerate(plain)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in extract_text(df).collect()}
    assert rows[0].text == "T & U\n\nOne two three\n\nFour five\n\nsix\n\nseven"
    assert rows[1].text == rows[2].text == "" and rows[1].n_chars == 0
    # The same words on every page of a host belong to its template.
    assert all(rows[3 + i].text == f"Story {i}\n\n{prose(i, 9)}" for i in range(8))


def test_class_names_never_cost_an_article(spark):
    text = prose(1, 30)
    pages = [
        f"<div class='content with-sidebar'><article><p>{text}</p></article></div><div class=sidebar>Side</div>",
        f"<article class='post no-comments'><p>{text}</p><div class=comment-list><article class=comment>First!</article></div></article>",
        f"<div class='content with-sidebar'><p>{text}</p></div><div class=site-footer>Foot</div>",
        f"<main><p class='share-price'>{text}</p><p class=advert>Buy</p></main>",
        f"<main><p>{text[:9]}<wbr>{text[9:]}</p></main>",
    ]
    df = spark.createDataFrame([(i, f"http://h{i}.org/", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(df).collect()} == {i: text for i in range(5)}


def test_the_wrapper_decides_within_articles(spark):
    def page(i, own):
        return f"<article><h1>Story {i}</h1><div>{prose(i, 4) if own else 'Try our new soap today'}</div><p>{prose(i, 20)}</p></article>"

    # The same block is an advert on one host and text on the other.
    rows = [(i + 100 * own, f"http://{'ab'[own]}.org/{i}", page(i, own)) for own in (0, 1) for i in range(8)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i] == f"Story {i}\n\n{prose(i, 20)}"
        assert got[i + 100] == f"Story {i}\n\n{prose(i, 4)}\n\n{prose(i, 20)}"
