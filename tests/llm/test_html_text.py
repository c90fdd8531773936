"""Main text of made-up pages."""

from __future__ import annotations

from random import Random

import xxhash

from supplyscope.llm import html_text
from tests.llm.texts import prose

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script><style>p{}</style></head><body>
<header><p>Site</p></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
<article><header><h1>Title &amp; more</h1></header><p><b>First<br>line &lt;b&gt;.<p>Second&nbsp; <i>para</i>graph 1 < 2
<aside>Side</aside><div class="share-box">Share</div><ul><li>one<li>two</ul><form><p>Mail</p></form>
<div id="comments"><p>Nice!</p></div><p>Last</p></article><footer>&copy; x</footer></body></html>"""


def test_marked_article():
    wanted = ["Title & more", "First line <b>.", "Second paragraph 1 < 2", "one", "two", "Last"]
    assert html_text.main_text(ARTICLE) == "\n\n".join(wanted)


def test_wrappers_of_the_text_stay():
    article = "<article><p>Long story</p><div class='share'>Share</div></article>"
    side = "<div class='sidebar'><p>Side</p></div><nav>A very long menu of this site</nav>"
    assert html_text.main_text(f"<div class='layout has-sidebar'>{article}{side}</div>") == "Long story"
    assert html_text.main_text(f"<body><form>{article}</form>{side}</body>") == "Long story"
    assert html_text.main_text(f"<body><form><p>A long story without a mark</p>{side}</form></body>") == "A long story without a mark"
    assert html_text.main_text(f"<article><div class='with-menu'><p>Inner story</p></div></article>{side}") == "Inner story"
    assert html_text.main_text(f"<p>A story of some length</p><aside><article>Ad</article></aside>{article}") == "Long story"


def test_names_count_only_as_a_whole():
    kept = [
        "<h2 id='social-impact'>Social impact</h2>",
        "<h2 id='comments'>Comments of the court</h2>",
        "<h3><a id='share'></a>Share</h3>",
        "<p class='share-price'>The price</p>",
        "<div class='market-share'>The share</div>",
        "<p data-id='menu-of-the-day'>Soup</p>",
        """<p title="the class='ad' attribute">Markup</p>""",
        "<section id='related-work'><p>Earlier work</p></section>",
    ]
    gone = ["<div class='post shareButtons'>1</div>", "<ul id='comment_list'><li>2</ul>", "<div class=sidebar-widget>3</div>", "<p class='ad'>4</p>"]
    gone += ["<div role='navigation'>5</div>", "<li id='comment-12'>6</li>", "<article class='comment'>7</article>", "<div class='AD'>8</div>"]
    wanted = ["Social impact", "Comments of the court", "Share", "The price", "The share", "Soup", "Markup", "Earlier work"]
    for page in ("<article>{}</article>", "<body>{}</body>", "<article class='post comments-open'>{}</article>"):
        assert html_text.main_text(page.format("".join(kept + gone))) == "\n\n".join(wanted)
    assert html_text.main_text("<p " + "a" * 200_000 + ">x</p><p " + "b = " * 50_000 + ">y</p>") == "x\n\ny"


def test_broken_markup():
    assert html_text.main_text("") == "" and html_text.main_text("plain\n text") == "plain text"
    assert html_text.main_text("<p>a<script>x") == "a"
    assert html_text.main_text('<div><p title="a>b">c</div></b></p><p>d') == "c\n\nd"
    assert len(html_text.main_text("<p>word</p>" * 20000)) == 20000 * 6 - 2


def test_site_template_is_removed(spark):
    page = lambda i, text: f"<body><div><p>Welcome to us</p><p>Call 123</p></div><p>{text}</p><div>All rights {'reserved'}</div></body>"
    rows = [(i, f"https://site.example/{i}", page(i, prose(i)), "x") for i in range(8)]
    rows += [(20, "https://other.example/", page(20, "alone"), "x"), (21, None, None, "x"), (21, "no url", "<p>t</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = html_text.extract(pages)
    texts = {(r.page_id, r.url): r.text for r in got.collect()}
    assert got.columns == ["page_id", "url", "text"] and len(texts) == 11
    assert all(texts[i, f"https://site.example/{i}"] == prose(i) for i in range(8))
    assert texts[20, "https://other.example/"] == "Welcome to us\n\nCall 123\n\nalone\n\nAll rights reserved"
    assert texts[21, None] == "" and texts[21, "no url"] == "t"
    assert html_text.extract(pages.limit(0)).count() == 0


def test_templates_match_a_plain_count(spark):
    random = Random(5)
    blocks = [f"<div>{prose(900 + i, 5)}</div>" for i in range(30)]
    pages = [(f"{host}.example", [f"<div>{prose(i)}</div>", *random.choices(blocks, range(1, 31), k=6)]) for i in range(60) for host in "ab"[: 1 + i % 2]]
    rows = [(i, f"http://{host}/{i}", f"<body>{''.join(page)}</body>") for i, (host, page) in enumerate(pages)]
    frame = spark.createDataFrame(rows + rows[:9], "page_id long, url string, html string").withColumn("host", html_text.host_of("url"))
    got = {r.host: set(r.template) for r in html_text.site_templates(frame, 4, 0.2).collect()}
    for host in ("a.example", "b.example"):
        own = [set(page) for h, page in pages if h == host]
        counts = {b: sum(b in page for page in own) for b in blocks}
        assert got[host] == {xxhash.xxh64_intdigest(b) - 2**63 for b, n in counts.items() if n >= max(4, 0.2 * len(own))}


def test_template_blocks_that_stand_twice_go_twice(spark):
    pager = "<div><a href='/all'>Older and newer</a></div>"
    rows = [(i, f"https://site.example/{i}", f"<body>{pager}<p>{prose(i)}</p>{pager}</body>") for i in range(6)]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: prose(i) for i in range(6)}


def test_copies_of_a_page_are_not_template(spark):
    page = lambda i, text: f"<body><nav>Menu {i}</nav><div><p>Welcome to us</p></div><div><p>{text}</p></div></body>"
    texts = [prose(i) for i in range(10)] + [prose(10)] * 6
    rows = [(i, f"https://site.example/{i}", page(i, t)) for i, t in enumerate(texts)]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict(enumerate(texts))
