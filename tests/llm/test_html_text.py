"""Main text of made-up pages of several layouts."""

import time
from collections import defaultdict

import pytest

from skyloom.llm.html_text import Deduction, extract_main_text, main_text, parse, templates, text_token

ARTICLE = """<!DOCTYPE html><html><head><title>T &amp; U</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><!-- ad --><div class="ad">Buy</div><div id='cookie-notice'>We use cookies</div>
<article><h1>Head  line &lt;%d&gt;</h1><p><b>One &amp;amp; two.<br><p>Three
 four&nbsp;five &#233;.</p><form><input value="a > b">Mail</form><aside>Side</aside><ul><li>x<li>y</ul><section class="comments"><p>First!</p></section></article>
<footer>&copy; me</footer></body>"""
TEXT = "Head line <%d>\nOne &amp; two.\nThree four five é.\nx\ny"
PLAIN = """<html><body><div class="top">Welcome to our site</div><div class="text"><h2>Title %d</h2><p>Story %d goes on and on, at a length that no menu has, with words of its own: %d.</p></div><div>Read more stories</div></body></html>"""


def test_page_layouts(spark):
    pages = [(i, f"http://a.example/{i}", ARTICLE % i) for i in range(5)] + [(10 + i, f"http://b.example/{i}", PLAIN % (i, i, i)) for i in range(6)]
    pages += [(20, None, ARTICLE % 20), (21, "x", None), (22, "http://c.example", ""), (23, "http://c.example", "just text"), (24, "http://c.example", "<script>1"), (25, "http://c.example", "<p>" * 3000 + "deep")]
    pages += [pages[0]] * 2
    table = spark.createDataFrame([(*p, "h", 1) for p in pages], "page_id long, url string, html string, host string, slot int")
    rows = extract_main_text(table).collect()
    assert len(rows) == len(pages)
    for r in rows:
        i = r.page_id
        expected = TEXT % i if i < 5 or i == 20 else f"Title {i - 10}\nStory {i - 10} goes on and on, at a length that no menu has, with words of its own: {i - 10}." if i < 16 else {21: "", 22: "", 23: "just text", 24: "", 25: "deep"}[i]
        assert (r.text, r.n_chars) == (expected, len(expected)), i
    assert extract_main_text(table.limit(0)).collect() == []


def test_own_text_outside_the_largest_element_stays(spark):
    page = "<body><div class=top>Welcome</div><h1>Title %d</h1><p>Lead %d</p><div class=text><p>%s</p></div></body>"
    pages = [(i, f"http://d.example/{i}", page % (i, i, f"Long story {i}. " * (1 if i == 0 else 500))) for i in range(6)]
    for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect():
        assert r.text.split("\n")[:2] == [f"Title {r.page_id}", f"Lead {r.page_id}"] and r.text.count("\n") == 2


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><div class=top>Welcome</div><div class=post-%d><h1>Title %d</h1><p>Story %d, told at some length.</p><p>More.</p></div><div>%d views</div></body>"
    alone = [(i, f"http://e.example/?v={i}", page % (1, 1, 1, i)) for i in range(4)]
    among = [(10 + i, f"http://f.example/{i}", page % ((n := max(i - 3, 0)), n, n, i)) for i in range(8)]
    for r in extract_main_text(spark.createDataFrame(alone + among, "page_id long, url string, html string")).collect():
        i = r.page_id % 10
        n = 1 if r.page_id < 10 else max(i - 3, 0)
        assert r.text == ("Welcome\n" if r.page_id < 10 else "") + f"Title {n}\nStory {n}, told at some length.\nMore.\n{i} views"
    

def test_open_quotes_and_brackets():
    assert main_text("<p title='x>a < b</p><p>1 <2 & 3</p>", False, frozenset()) == "a < b\n1 <2 & 3"
    assert [b.text for b in parse("<div>a<span>b</span> c<div>d</div>e</div></div>f").blocks] == ["ab c", "d", "e", "f"]


MENU = """<body><main><ul class="left-rail"><li class=%s>Home<li class=%s>News<li>About</ul><h1>Title %d</h1><h2 id="related-work">Related work</h2><p>Story %d, told here.</p>
<div id="related-posts">More: %d</div><h2 id="social-impact">Summary</h2><p>End %d.</p><div><div>Made with care</div></div></main></body>"""


def test_the_template_decides_inside_articles(spark):
    pages = [(i, f"http://g.example/{i}", MENU % ("on" if i % 2 else "off", "off" if i % 2 else "on", i, i, i, i)) for i in range(8)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    own = "Title {0}\nRelated work\nStory {0}, told here.\nSummary\nEnd {0}."
    assert {r.page_id: r.text for r in extract_main_text(table).collect()} == {i: own.format(i) for i in range(8)}
    without = extract_main_text(table, Deduction(least_pages=100)).collect()
    assert {r.page_id: r.text for r in without} == {i: "Home\nNews\nAbout\n" + own.format(i) + "\nMade with care" for i in range(8)}


def test_templates_equal_those_from_whole_vectors(spark):
    pages = [(f"http://{h}/{i}", (MENU if i % 3 else PLAIN.replace("%d", "%s")) % ((i,) * (6 if i % 3 else 3))) for h in ("h.example", "i.example") for i in range(9)]
    pages += [("http://j.example/1", "<p>alone</p>"), ("http://h.example/x", ARTICLE % 1), ("http://h.example/y", PLAIN % (1, 1, 1))]
    vectors, kinds, longest = defaultdict(lambda: defaultdict(int)), {}, {}
    for n, (url, text) in enumerate(pages):
        page, host = parse(text), url.split("/")[2]
        longest[n] = max(b.text for b in page.blocks if len(b.text) == max(len(c.text) for c in page.blocks))
        for path, times in page.paths.items():
            vectors[host, path][n] += times
            kinds[host, path] = "element"
        for b in page.blocks:
            vectors[host, text_token(b)][n] += 1
            kinds[host, text_token(b)] = "text"
    valid = {(key[0], frozenset(v.items())) for key, v in vectors.items() if kinds[key] == "element" and len({longest[n] for n in v}) >= 3}
    want = {key for key, v in vectors.items() if kinds[key] == "text" and (key[0], frozenset(v.items())) in valid}
    table = spark.createDataFrame([(u.split("/")[2], u, h) for u, h in pages], "host string, url string, html string")
    assert {(r.host, t) for r in templates(table).collect() for t in r.fixed or ()} == want and len(want) > 5


@pytest.mark.parametrize("page", ["<div>" * 50_000 + "</p>" * 50_000 + "deep", "<i>" * 50_000 + "</b>" * 50_000, "<li><div>" + "<b>" * 50_000 + "<li>x" * 50_000, "<p>" + "<div><p>" * 50_000])
def test_time_grows_with_the_page_only(page):
    start = time.process_time()
    parse(page)
    assert time.process_time() - start < 10
