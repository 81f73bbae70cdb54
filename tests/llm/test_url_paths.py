"""Rules and path templates on made-up URLs."""

import re

from skyloom.llm.url_paths import RULES, judge_urls


def plain(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_rules_and_parsing(spark):
    urls = [None, "", "no scheme", "http://", "http://A.Example.NET/en/1?x=/", "http://b.net", "http://b.net/", "http://xnet/", "https://example.com/de/", "http://example.com#/de/",
            "http://q.example.com/de", "http://Ünet.org/fr/a://b/c", "ftp://x.org/es/5.html", "http://example.net/de/7", "http://a/" + "b/" * 300]
    table = spark.createDataFrame([(i, u, "t") for i, u in enumerate(urls * 2)], "page_id long, url string, label string")
    rows = judge_urls(table, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        host, path, rule, verdict = plain(urls[r.page_id % len(urls)])
        assert (r.host, r.path, r.rule) == (host, path, rule), r
        assert rule is None or r.verdict == verdict, r
    assert judge_urls(table.limit(0), spark.createDataFrame(RULES, "host string, path string, verdict string")).collect() == []


def test_templates_take_on_the_labels_of_their_urls(spark):
    rows = [(f"http://h.example/{part}/{word}{i}/view", good if i % 3 else None)
            for part, good in (("spam", False), ("promo", False), ("news", True)) for word in ("a", "b") for i in range(30)]
    rows += [("http://h.example/new/1/view", None)]
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    found = judge_urls(spark.createDataFrame(rows, "url string, good boolean"), rules).collect()
    assert {(r.url.split("/")[3], r.verdict) for r in found} == {("spam", "block"), ("promo", "block"), ("news", "allow"), ("new", "allow")}
    assert all(r.rule is None for r in found) and len({r.template for r in found}) < 6


def test_verdicts_do_not_depend_on_the_number_of_branches(spark):
    rows = []
    for n in (10, 49, 50, 51, 200):
        words = ["x" + chr(97 + i // 26) + chr(97 + i % 26) for i in range(n)]
        rows += [(f"http://{n}.example.com/{w}/12", None, "allow") for w in words] + [(f"http://{n}.example.com/de/{i}", None, "block") for i in range(2)]
        rows += [(f"http://{n}.good.example/{w}/{i}", True, "allow") for w in words for i in range(3)] + [(f"http://{n}.good.example/bad/{i}", False if i else None, "block") for i in range(9)]
        rows += [(f"http://{n}.bad.example/{w}/1", False, "block") for w in words] + [(f"http://{n}.bad.example/new/1", None, "block")]
        rows += [(f"http://{n}.number.example/{i}", False, "block") for i in range(9)] + [(f"http://{n}.number.example/{w}", None, "allow") for w in words]
    found = judge_urls(spark.createDataFrame(rows, "url string, good boolean, expected string"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
    assert [r for r in found.collect() if r.verdict != r.expected] == []


def test_branches_far_down_are_judged_by_themselves(spark):
    deep = "/a/b/c/d/e/f/g/"
    rows = [(f"http://h.example{deep}{part}/x{i}", good if i % 3 else None, expected, "clash") for part, good, expected in (("spam", False, "block"), ("news", True, "allow")) for i in range(30)]
    found = judge_urls(spark.createDataFrame(rows, "url string, good boolean, expected string, host string"), spark.createDataFrame([], "host string, path string, verdict string"))
    assert [r for r in found.collect() if r.verdict != r.expected or r.host != "h.example"] == []
