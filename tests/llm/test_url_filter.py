"""Verdicts on made-up web addresses."""

import random

from pricelens.llm.url_filter import UrlClassifier, judge_urls, labels_from_terms

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("allow", "com", "/fr/"), ("block", "com", "/fr/b")]


def test_rules_and_parts(spark):
    want = {
        "http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://x.com/fr/b/://y": ("x.com", "/fr/b/://y", "com/fr/b", "block"),
        "https://org": ("org", "", None, "allow"), "https://org?a/b": ("org", "", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"), "://": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    urls = list(want)
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string, rule string")
    rows = judge_urls(pages, RULES, UrlClassifier(labels_from_terms(pages.limit(0), ("casino",)))).collect()
    assert len(rows) == 2 * len(urls)
    assert {urls[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in rows} == want


def test_trees_learn_the_form_of_bad_addresses(spark):
    rng = random.Random(2)

    def address(bad):
        name = "".join(rng.choice("abcdefghij0123456789" if bad else "aeilnorst") for _ in range(22 if bad else 8))
        return f"http://{name}.{'top' if bad else 'net'}/{'?a=1&b=2&c=3' if bad else 'news/today'}", int(bad)

    train, test = ([address(i % 3 == 0) for i in range(n)] for n in (600, 200))
    model = UrlClassifier(spark.createDataFrame(train, "url string, bad int"))
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(test)], "page_id long, url string")
    verdicts = {r.page_id: r.verdict == "block" for r in judge_urls(pages, [], model).collect()}
    assert sum(verdicts[i] == bool(bad) for i, (_, bad) in enumerate(test)) >= 190
    assert judge_urls(pages.limit(0), [], model).count() == 0
