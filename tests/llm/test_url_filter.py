import re

from pipekit.llm import url_filter as uf
from pipekit.session import read_table

ODD_URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?y", "https://example.com/en/", "https://a.example.com/en/a",
            "https://www.example.com/en/a", "https://shop.www.example.com/en/a", "https://example.com", "https://example.com?x=/en/",
            "https://example.com/#/en/", "x://net/es/1", "x://a.b.c.net/fr/", "x://notnet/fr/", "x://a.net/de/", "x://éÀ.com/",
            "x://a://b/c", "x:///only/path", "x://com/", "x://" + "a." * 3000 + "com/" + "p" * 5000, "x://.com./en/", "x://com"]


def expected(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(rule), rule, verdict) for verdict, rule in rules
            if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0])) and path.startswith(rule[rule.index("/"):])]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def found(df):
    return [tuple(r)[1:] for r in df.orderBy("page_id").collect()]


def test_pages_are_judged_as_rule_by_rule(spark, tables):
    urls = [r.url for r in read_table(spark, tables, "pages").orderBy("page_id").collect()]
    assert found(uf.url_filter_job(spark, tables)) == [expected(u, uf.PAGE_RULES) for u in urls]


def test_odd_urls(spark):
    pages = spark.createDataFrame(list(enumerate(ODD_URLS)), "page_id long, url string").selectExpr("*", "1 as key", "2 as rule")
    assert found(uf.judge_urls(pages, uf.page_rules(spark))) == [expected(u, uf.PAGE_RULES) for u in ODD_URLS]
    assert uf.judge_urls(pages.where("false"), uf.page_rules(spark)).count() == 0
    none = uf.page_rules(spark).where("false")
    assert {r.verdict for r in uf.judge_urls(pages, none).collect()} == {"allow"}


def test_cascade_is_exact_for_every_tried_key(spark, monkeypatch):
    monkeypatch.setattr(uf, "FIRST_LEVEL", (2, 1))
    monkeypatch.setattr(uf, "NEXT_LEVELS", (2, 1))
    universe = spark.range(20_000).selectExpr("concat('k', id) as key")
    listed = universe.where("crc32(key) % 50 = 0")
    cascade = uf.BloomCascade(listed, universe)
    assert len(cascade.levels) > 2
    wrong = universe.where(cascade.holds(universe.key) != (universe.key.isin([r.key for r in listed.collect()])))
    assert wrong.count() == 0
