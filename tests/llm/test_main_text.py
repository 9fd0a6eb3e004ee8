import time

import pytest

from tapline.llm import main_text as m

# Made up for the test: pages with everything that can stand around an article.
FULL = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body class=home>
<header><h1>Site</h1></header><nav><ul><li><a href="/a>b">Menu</a><li>More</ul></nav>
<div class="cookie-notice">We use cookies</div><!-- <article>no</article> -->
<article class="post"><header><h2>Title &amp; more</h2></header><p>One <b>bo</b>ld&nbsp;word<br>next<p>Two <i>x
<script>var a = "</p>";</script><div class="ad">Buy</div><form>Name <input></form>
<table><tr><td>cell<td>next</table><section id="comments"><p>First!</p></section><p>Last &#233; &lt;b&gt;</article>
<aside>Side</aside><footer>&copy; all</footer></body></html>"""


def test_article_without_what_stands_around_it():
    want = "Title & more One bold word next Two x cell next Last é <b>"
    assert m.main_text(FULL) == want
    assert m.main_text(FULL, m.places(m.wrapper([FULL, FULL.replace("One", "Other")]))) == want


def test_wrapper_has_slots_optional_and_repeated_groups():
    def page(title, items, note=""):
        return f"<body><h1>{title}</h1>{note}<ul>{''.join(f'<li>{i}</li>' for i in items)}</ul><p>Same</p></body>"

    nodes = m.wrapper([page("a", "xyz"), page("b", "uvwxyz", "<div>n</div>"), page("c", "pq")])
    assert m.expression(nodes) == "<body> <h1> # </h1> (<div> n </div>)? <ul> (<li> # </li>)+ </ul> <p> Same </p> </body>"


def test_without_article_elements_shared_texts_are_the_hosts_own():
    pages = [f"<body><div class=top>Our site</div><div class=text>Story {k}<p>goes on {k}</p></div></body>" for k in range(4)]
    found = m.places(m.wrapper(pages))
    assert m.main_text(pages[1], found) == "Story 1 goes on 1"
    assert m.main_text(pages[1].replace("</body>", "<div class=late>New</div></body>"), found) == "Story 1 goes on 1 New"


def test_broken_pages():
    for html, text in (("", ""), ("plain", "plain"), ("a < b", "a < b"), ("<p>x", "x"), ("</p></b>x<b", "x<b"), ("<script>x", ""), ("<!-- x", "")):
        assert m.main_text(html) == text
    assert m.main_text('<p>a<svg class="icon" /><p>b<title-card>c</title-card>') == "a b c"
    assert m.main_text("<article>" + "<p>word</p>" * 30_000) == " ".join(["word"] * 30_000)


@pytest.mark.parametrize("html, text", [
    ('<body class="page has-sidebar"><article><h1>T</h1><p>Real text.</p></article></body>', "T Real text."),
    ('<body class="sidebar"><div class="content-with-sidebar"><article class="post no-comments"><p>A</p></article></div></body>', "A"),
    ('<body><form id="aspnet"><nav>Menu</nav><article>A</article><footer>F</footer></form></body>', "A"),
    ('<body><form id="aspnet"><nav>Menu</nav><p>Plain text</p></form></body>', "Plain text"),
    ('<body><form>Search</form><p>Plain text</p></body>', "Plain text"),
    ('<article>A<section class="related-work"><h2>Related work</h2>B</section><div class="related-posts">C</div></article>', "A Related work B"),
    ('<article>A<div id="comments"><article class="comment">First!</article></div></article>', "A"),
    ('<article>Short</article><aside><article>A long teaser of another page</article></aside>', "Short"),
    ('<article>A</article><div class="sidebar"><article>Teaser</article></div>', "A"),
    ('<div class="menu"><article>Only article</article><ul class="nav-links"><li>L</ul></div>', "Only article"),
    ('<main><div class="ad-slot-7">Buy</div><p>A</p><div class="site-footer">F</div></main>', "A"),
])
def test_names_count_for_the_block_itself_only(html, text):
    assert m.main_text(html) == text  # pages made up for the test


@pytest.mark.parametrize("part", ['<a "', "<div>", "<svg ", "<!", "<p class='x", "<b><i>", "</div>x", "<!-", "<div class=menu>"])
def test_long_broken_pages_take_seconds(part):
    began = time.process_time()
    m.main_text(part * (2**20 // len(part)))
    assert time.process_time() - began < 40


def test_rows(spark):
    rows = [(1, "http://A.x/1", FULL, 0), (2, "https://u@a.x:80/2", FULL, 0), (2, None, FULL, 0), (3, "http://a.x", None, 0), (None, "no", "<p>x", 0)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    got = [(r.page_id, r.url, r.text) for r in m.extracted(df).collect()]
    text = m.main_text(FULL)
    assert sorted(got, key=str) == sorted([(1, rows[0][1], text), (2, rows[1][1], text), (2, None, text), (3, rows[3][1], ""), (None, "no", "x")], key=str)
    assert m.extracted(df.limit(0)).count() == 0
    assert [r[0] for r in df.select(m.host(df.url)).collect()] == ["a.x", "a.x", None, "a.x", None]


def texts_of(spark, pages):
    """The extracted texts of ``(host, html)``, in order."""
    df = spark.createDataFrame([(k, f"http://{host}/{k}", html) for k, (host, html) in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in m.extracted(df).orderBy("page_id").collect()]


def test_only_texts_that_different_pages_share_are_the_hosts_own(spark):
    # Made up for the test: hosts with one page, with copies of one page, and with two kinds of pages.
    alone = "<body><h1>Heading</h1><p>One paragraph</p></body>"
    plain = [f"<body><div class=top>Our site</div><h1>Plain {k}</h1><p>Story {k}</p></body>" for k in range(20)]
    framed = [f"<body><div class=top>Our site</div><article><p>Framed {k}</p></article></body>" for k in range(20)]
    got = texts_of(spark, [("one.x", alone)] + [("copies.x", alone)] * 15 + [("mixed.x", p) for p in plain + framed])
    assert got[:16] == ["Heading One paragraph"] * 16
    assert got[16:] == [f"Plain {k} Story {k}" for k in range(20)] + [f"Framed {k}" for k in range(20)]


def test_texts_that_all_pages_share_inside_the_article_are_left_out(spark):
    # Made up for the test: a notice without a class between the paragraphs of every article.
    pages = [f"<body><article><h1>Title {k}</h1><p>Story {k}</p><p>Read <b>more</b> with us</p><p>{'Yes.' if k < 3 else k}</p></article></body>"
             for k in range(12)]
    assert texts_of(spark, [("a.x", p) for p in pages]) == [f"Title {k} Story {k} {'Yes.' if k < 3 else k}" for k in range(12)]
