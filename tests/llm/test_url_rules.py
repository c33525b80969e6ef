"""URL verdicts, compared with a plain reading of every rule for every URL."""

from rigwatch.llm.url_rules import judge_urls, rule_table

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"), ("block", "b.c", ""), ("allow", "c", "/x")]


def judged(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    fits = [(-len(h + p), -len(h), v, h + p) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, min(fits)[3], min(fits)[2]) if fits else (host, path, None, "allow")


def test_verdicts(spark):
    urls = [None, "", "no scheme", "http://", "http://org", "http://ORG/", "https://a.example.org/es/1?q", "http://example.org/es", "http://m.example.org/en/15#top"]
    urls += ["http://example.org/en/2", "ftp://xexample.org/en/1", "http://x.com/de/", "http://x.com/fr/de/", "http://com/de/://org/", "http://É.Com/de/é", "http://b.c?x", "http://a.b.c/x", "http://.com/de/"]
    urls += ["http://" + "a." * 5000 + "com/de/" + "x" * 9000, "http://x.com/de/\n/fr/", "http://x.com\n/de/"]
    rows = [(i, u, "an older column") for i, u in enumerate(urls + urls[:9])]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), rule_table(spark, RULES))
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got.collect()) == [(i, *judged(u)) for i, u, _ in rows]
    assert judge_urls(spark.createDataFrame([], "url string"), rule_table(spark, RULES)).count() == 0
    assert {r.verdict for r in judge_urls(got.select("url"), rule_table(spark, []), default="block").collect()} == {"block"}
