"""Main text of made-up pages."""

from pyspark.sql import functions as F

from sieve.llm import main_text as M

EXTRAS = """<header class="site">Site name <form>Search this site <input></form></header>
<nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav>"""
ARTICLE = """<h1>A title &amp; more</h1><p>First   para\n graph with <b>bold</b> and <a href=x>link</a>.
<p>Second<br>line&nbsp;here, caf&eacute; &lt;tag&gt;.</p><div class="ad-box"><p>Buy now, buy now, buy now!</p></div><p>End.</p>"""
AFTER = """<aside>Related things to read</aside><div id="comments"><h2>Comments</h2><p>I disagree with all of this
and will say so at length, again and again and again.</p></div><footer>&copy; somebody, all rights reserved</footer>"""
EXPECTED = "A title & more\n\nFirst para graph with bold and link.\n\nSecond line here, café <tag>.\n\nEnd."
HEAD = "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a='</p><p>no';</script></head><body>"


def extract(page):
    return M.main_text(page, {}, {"p": -0.01, "h1": -0.01, "div": -0.01})


def test_article_without_its_surroundings():
    for opening, closing in (("<article>", "</article>"), ("<main><div class=content>", "</div></main>"), ("<div>", "</div>")):
        assert extract(HEAD + EXTRAS + opening + ARTICLE + closing + AFTER + "</body></html>") == EXPECTED


def test_broken_and_empty_pages():
    assert extract(None) == extract("") == extract("<html><body></body>") == ""
    assert extract("just words") == "just words"
    assert extract("<p>a &lt b <!-- never closed <p>c") == "a < b"
    assert extract("<article><p>cut off in a ta<b") == "cut off in a ta"
    assert extract("<script>never closed <p>no") == ""
    assert extract("<p>1 < 2 and 3 > 2</p>") == "1 < 2 and 3 > 2"


def test_text_after_a_self_closed_icon():
    icon = '<svg class="share" data-path="a>b" viewBox="0 0 8 8"/>'
    drawn = "<svg><title>Not text</title><path d='M0 0'/></svg>"
    for page in (f"{icon}<p>One</p>{icon}<p>two {icon}three</p>", f"<SVG/><p>One</p>{drawn}<p>two <svg />three</p>{drawn}"):
        assert extract(page) == "One\n\ntwo three"
    assert extract("<script src=a />var no</script><p>One") == "One"


def test_weights_learnt_from_labelled_pages(spark):
    links = "".join(f"<div><span>Link {i}</span></div>" for i in range(12))
    page = HEAD + links + "<article>" + ARTICLE + "</article>" + links
    rows = [(i, page) for i in range(20)] + [(None, page), (21, None)]
    df = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("clash"))
    words, tags = M.learn_weights(df)
    assert min(words.values()) > 0 > max(tags.values()) and tags["span"] < tags["p"]
    plain = page.replace("article>", "section>")  # without the label
    got = M.with_main_text(df.limit(1).select("page_id", F.lit(plain).alias("html")), (words, tags)).first().text
    assert got == EXPECTED
    assert M.with_main_text(df.limit(0), (words, tags)).count() == 0
    assert M.learn_weights(df.limit(0)) == ({}, {})


def test_weights_rest_on_labelled_pages_however_rare(spark):
    page = HEAD + "<div>Menu</div><article>" + ARTICLE + "</article><div>Menu</div>"
    plain = "<p>No label <!-- <article> --> here</p>"
    df = spark.createDataFrame([(i, page if i % 50 == 7 else plain) for i in range(200)], "page_id long, html string")
    found = M.learn_weights(df, rows=4)
    assert found[0] and found == M.learn_weights(df.where("page_id % 50 = 7"), rows=4)


def test_articles_in_misleading_elements():
    plain = "<p>" + "Some words of the article. " * 8 + "</p>"
    expected = "\n\n".join([" ".join(["Some words of the article."] * 8)] * 3)
    for opening, closing in (('<div class="layout has-sidebar">', "</div>"), ('<div class="no-ads">', "</div>"),
                             ("<form action=/>", "</form>"), ('<div class="social-wrapper">', "</div>")):
        for inner, end in (("<article>", "</article>"), ("<div>", "</div>")):
            page = f"{HEAD}{opening}<nav>Home News</nav>{inner}{plain * 3}{end}{closing}<footer>All rights reserved</footer>"
            assert extract(page) == expected, page
    kept = ('<section id="related-work">', '<div class="social-history">', '<p title="the hidden costs of tea">',
            "<div data-text='display: none'>")
    for opening in kept:
        page = f"{HEAD}<article>{plain}{opening}{plain}</article>"
        assert extract(page).count("Some words") == 16, opening
    gone = ('<div class="related-posts">', "<div hidden>", '<div style="color:red; display: none">', '<div id="adSlot3">')
    for opening in gone:
        assert extract(f"{HEAD}<article>{plain}{opening}{plain}</div></article>").count("Some words") == 8, opening
    comments = "<div id=comments>" + f'<article class="comment">{plain}</article>' * 3 + "</div>"
    assert extract(f"{HEAD}<article>{plain}</article>{comments}").count("Some words") == 8
    assert extract(HEAD + EXTRAS + "<footer><p>Contact and imprint</p></footer>") == ""


def test_very_long_page_of_unclosed_tags():
    page = "<div><b class=ad><i>word </x>" * 40_000
    assert extract(page) == ""
    light = dict.fromkeys(("div", "i", "x"), -0.01)
    assert M.main_text("<div><i>word </x>" * 40_000, {}, light).count("word") == 40_000
