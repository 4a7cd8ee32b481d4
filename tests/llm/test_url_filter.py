"""URL rules and trust over links, on pages made up for the tests."""

import numpy as np

from riskframe.llm import url_filter

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "bad.net/"))


def judge(spark, pages):
    table = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)],
                                  "page_id long, url string, html string, host string")
    return [r[1:] for r in sorted(url_filter.judge_urls(table, RULES).collect())]


def test_the_longest_rule_that_fits_decides(spark):
    urls = ["http://Example.COM/en/a", "https://www.example.com/en/?q", "https://a.www.example.com/en/",
            "x://notexample.com/en/", "http://example.com", "http://example.com?/en/", "http://com/en/",
            "no scheme", None, "http://", "http://É.com/a://b/c", "http://a.bad.net:80/", "http://a.bad.net/x#y"]
    assert judge(spark, [(u, None) for u in urls]) == [
        ("example.com", "/en/a", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("notexample.com", "/en/", "com/", "allow"),
        ("example.com", "", None, "allow"),
        ("example.com", "", None, "allow"),
        ("com", "/en/", "com/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("É.com", "/a://b/c", "com/", "allow"),
        ("a.bad.net:80", "/", None, "allow"),
        ("a.bad.net", "/x", "bad.net/", "block")]


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    bad = "<A class=x HREF='http://bad.net/1'>x</a> <a href=//bad.net/2>y</a>"
    good = '<a href="https://alone.org/">z</a>'
    verdicts = judge(spark, [("http://bad.net/", None), ("http://good.com/", '<a href="http://friend.org">'),
                             ("http://farm.org/", bad), ("http://ring.org/", '<a href="http://farm.org/">'),
                             ("http://mixed.org/", bad + good * 3), ("http://friend.org/", bad),
                             ("http://alone.org/", '<a href="/own">'), ("http://farm.org/2", None)])
    assert [(v[0], v[3]) for v in verdicts] == [
        ("bad.net", "block"), ("good.com", "allow"), ("farm.org", "block"), ("ring.org", "block"),
        ("mixed.org", "allow"), ("friend.org", "allow"), ("alone.org", "allow"), ("farm.org", "block")]


def test_scores_solve_the_pagerank_equations(spark):
    random = np.random.default_rng(2)
    share = random.random((12, 12)) * (random.random((12, 12)) < 0.3)
    np.fill_diagonal(share, 0)
    share /= np.maximum(share.sum(1, keepdims=True), 1e-9)
    trust, distrust = random.random(12), random.random(12)
    links = spark.createDataFrame([(str(i), str(j), float(share[i, j])) for i, j in np.argwhere(share)],
                                  "source string, target string, share double")
    seeds = spark.createDataFrame([(str(i), float(trust[i]), float(distrust[i])) for i in range(12)],
                                  "host string, trust double, distrust double")
    got = {int(r.host): r[1:] for r in url_filter.propagate(links, seeds, 0.5, 1e-5).collect()}
    same = np.eye(12)
    assert np.allclose([got[i][0] for i in range(12)], np.linalg.solve(same - 0.5 * share.T, trust), atol=1e-3)
    assert np.allclose([got[i][1] for i in range(12)], np.linalg.solve(same - 0.5 * share, distrust), atol=1e-3)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_urls(pages, RULES).count() == 0
