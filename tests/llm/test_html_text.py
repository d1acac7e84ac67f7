"""Main text of small made-up pages."""

from __future__ import annotations

import time

from costlayer.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
<nav><ul><li><a href="/">Home</a><li>News</ul></nav><!-- <p>hidden --><div class="ad">Buy &lt;now&gt;</div>
<div class="post post-{n}"><h1>Title &amp; more</h1>{body}<div class="comments"><p>First!</div></div>
<aside>Also read</aside><script>var a = "</p><p>x";</script><form><p>Mail?</form><footer>&copy; us</footer>"""


def test_text_of_broken_markup():
    html = PAGE.format(n=7, body="<p>One\n  <b>two<br>three&nbsp;&eacute; <p>4 < 5<ul><li>a<li>b <span class='ad'>no</span> c</ul><table><tr><td>x<td>y</table>")
    assert html_text.main_text(html, None).split("\n\n") == ["Title & more", "One two three é", "4 < 5", "a", "b", "c", "x", "y"]


def test_pages_without_markup_or_text():
    assert [html_text.main_text(h, None) for h in (None, "", "<p>", "plain\n text", "<nav>only</nav>", "<!-- open", "<script>x")] == ["", "", "", "plain text", "", "", ""]
    assert html_text.main_text("<p>word " * 50_000, None).count("word") == 50_000
    assert html_text.main_text("<div>" * 50_000 + "deep", None) == "deep"
    assert html_text.main_text("<div>a" * 20_000, "/div").count("a") == 20_000


def test_tags_that_the_end_of_the_page_cuts_off():
    start = time.perf_counter()
    for end in ("<a href='x", '<div class="a" ' + "b='c' \"" * 5000, "<br", "</di", "<!-- no", "<!doc", "<a " + "x=\"y'z " * 3000):
        assert html_text.main_text(f"<p>4 < 5 and more{end}", None) == "4 < 5 and more"
    assert time.perf_counter() - start < 5


def test_hosts_agree_on_a_path(spark):
    long, short = "<p>" + "text " * 50, "<p>Brief."
    box = "<div class='box'><p>" + "A long offer that one page alone has. " * 5 + "</div>"
    rows = [(i, f"https://A.example:80/{i}", PAGE.format(n=i, body=long), "x") for i in range(4)]
    rows += [(4, "http://a.example/4", PAGE.format(n=4, body=short).replace("<aside>", box + "<aside>"), "x"), (5, None, None, "x"), (5, "http://b.example", box, "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, host string")
    found = {(r.page_id, r.url): (r.text, r.n_chars) for r in html_text.extracted(pages).collect()}
    assert len(found) == 7
    assert found[4, "http://a.example/4"] == ("Title & more\n\nBrief.", 20)
    assert found[5, None] == ("", 0)
    assert found[5, "http://b.example"][0].startswith("A long offer")
    assert html_text.extracted(pages.limit(0)).count() == 0


def test_the_whole_article_is_kept():
    entry = "<div class='entry-content'><p>" + "text " * 50 + "</div>"
    kept = ["Title", "Lead", ("text " * 50).strip()]
    for page in (
        f"<article><h1>Title</h1><p>Lead</p>{entry}</article>",
        f"<body><a href='#a'>Skip</a> | <a href='#b'>Help</a><div><h1><a href='/1'>Title</a></h1><p>Lead</p>{entry}</div></body>",
        f"<div><div><h1>Title</h1></div><div>Lead</div>{entry}</div>",
        f"<body><div>About us</div><main><h1>Title</h1><section>Lead</section><article>{entry}</article></main></body>",
        f"<body><h1>Title</h1><p>Lead</p><article>{entry}</article></body>",
    ):
        assert html_text.main_text(page, None).split("\n\n") == kept
    assert html_text.main_text("<div><a>One</a></div><div><a>Two</a></div>", None) == "One\n\nTwo"


def test_marked_elements_around_an_article_are_kept():
    article, rest = "<h1>Title</h1><p>Some text", "<div class='site-header'>Shop</div><div class='comments'><article>" + "A long reply. " * 9 + "</article></div>"
    for page in (
        f"<div class='content has-sidebar'>{article}</div>",
        f"<div class='no-sidebar'><div class='entry-header'>{article}</div></div>",
        f"<form id='form1'>{rest}<div>{article}</div></form>",
        f"<div class='widget'><form><article>{article}</article></form></div>{rest}",
        f"<div class='modal'><main>{article}</main></div>{rest}",
    ):
        assert html_text.main_text(page, None) == "Title\n\nSome text"
    assert html_text.main_text(rest.replace("site-header", "related-posts"), None) == ""
