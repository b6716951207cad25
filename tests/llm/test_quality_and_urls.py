"""Thresholds that follow their source, and URL rules against a plain search."""

from itertools import product

from hitparade.llm import jobs, quality, urls


def _counted(spreads):
    """Made-up counts: 300 documents a source, whose word lengths lie evenly around 5, and one with length 6.5."""
    rows = []
    for source, spread in spreads.items():
        lengths = [5 + spread * (k - 150) / 150 for k in range(300)] + [6.5]
        rows += [(f"{source}{k}", "en", source, 1000, int(1000 * n), 0, 0, 0) for k, n in enumerate(lengths)]
    return rows


def test_a_wider_source_moves_only_its_own_thresholds(spark):
    columns = ["doc_id", "lang", "source", *quality.COUNTS]
    judge = lambda spreads: {
        r.doc_id: r.kept for r in quality.apply_rules(spark.createDataFrame(_counted(spreads), columns)).collect()
    }
    narrow, wide = judge({"a": 0.2, "b": 0.2}), judge({"a": 1.0, "b": 0.2})
    assert [d for d, kept in narrow.items() if not kept] == ["a300", "b300"]
    assert [d for d, kept in wide.items() if not kept] == ["b300"]


def _plain(url):
    """Host, path and deciding rule of a URL, by trying every rule."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("#")[0].split("?")[0]
    fitting = []
    for verdict, rule in jobs.URL_RULES:
        name, _, start = rule.partition("/")
        if f".{host}".endswith(f".{name}") and path.startswith(f"/{start}"):
            fitting.append((len(rule), rule, verdict))
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_rules_match_a_plain_search(spark):
    hosts = ["example.org", "WWW.Example.org", "xexample.org", "a.com", "com", "org.net", ""]
    paths = ["", "/", "/es", "/es/x", "/en/12?q=/es/", "/de/a#b", "/fr/", "?u=http://a.com/de/", "/en/1"]
    found = [f"http://{h}{p}" for h, p in product(hosts, paths)] + [None, None, "", "no scheme/de/", "http://a.com/de/x"]
    rows = spark.createDataFrame(list(enumerate(found)), "page_id long, url string")
    judged = urls.judge_urls(rows, urls.rules_frame(spark, jobs.URL_RULES)).collect()
    assert len(judged) == len(found)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged} == dict(enumerate(map(_plain, found)))
