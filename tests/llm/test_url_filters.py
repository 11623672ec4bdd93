"""Address parts, stated policies and mined rules, against plain Python versions."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import url_filters

SCHEMA = "page_id long, url string, html string"
ODD = ["http://WWW.Éa.Org/En/1?x=/de/", "https://org", "https://org/", "ftp://a.b.com/de/", "mailto:x@example.org",
       "http://example.org/es", "http://notexample.org/es/1", "x://com?/fr/", "http://a.example.org/en/1#://com/de/",
       "http://xorg/", "", None, "http:///fr/", "a://b://com/fr/", "http://example.com/de/\n/x y"]


def plain_verdict(url):
    """(host, path, rule, verdict) by the stated policies alone."""
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [p for p in url_filters.POLICIES if ("." + host).endswith("." + p.host) and path.startswith(p.path)]
    best = max(fits, key=lambda p: len(p.name), default=None)
    return host, path, best and best.name, best and best.verdict


def page_urls(count, seed=1):
    rng = random.Random(seed)
    return [f"http://{rng.choice(['www.', '', 'm.'])}h{rng.randrange(9)}.example.{rng.choice(['org', 'com', 'net'])}"
            f"/{rng.choice(['en', 'de', 'fr', 'es'])}/{rng.randrange(400)}" for _ in range(count)]


def test_parts_and_policies(spark):
    urls = ODD + page_urls(300)
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], SCHEMA)
    found = {r.page_id: r for r in url_filters.filter_pages(pages, url_filters.POLICIES).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain_verdict(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if rule else found[i].verdict in ("allow", "block")


def test_mined_rules_decide_like_brute_force(spark):
    """Judging by all frequent and sure token combinations gives the same as the pruned, indexed rules."""
    rng = random.Random(4)
    rows = []
    for _ in range(300):
        tokens = sorted(rng.sample("abcdef", rng.randrange(1, 5)))
        rows.append((tokens, "block" if {"a", "b"} <= set(tokens) or rng.random() < 0.1 else "allow"))
    rules = []
    for size in range(1, 6):
        for part in combinations("abcdef", size):
            verdicts = [v for t, v in rows if set(part) <= set(t)]
            for verdict in ("allow", "block"):
                n = verdicts.count(verdict)
                if n >= 0.02 * len(rows) and n >= 0.85 * len(verdicts):
                    rules.append((-n / len(verdicts), -n / len(rows), size, list(part), verdict))
    mined = url_filters.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.02, 0.85)
    assert 0 < mined.count() < len(rules)
    baskets = [("".join(part), list(part)) for size in range(7) for part in combinations("abcdef", size)]
    judged = {r.key: r.rule for r in url_filters.judge(
        spark.createDataFrame(baskets, "key string, tokens array<string>"), mined).collect()}
    for key, tokens in baskets:
        best = min((r for r in rules if set(r[3]) <= set(tokens)), default=None)
        assert (key in judged) == (best is not None)
        if best:
            assert (judged[key].tokens, judged[key].verdict) == (best[3], best[4])
            assert judged[key].confidence == pytest.approx(-best[0])


def test_accuracy_on_held_out_addresses(spark):
    urls = [u for u in page_urls(4000, seed=2) if plain_verdict(u)[2]]
    frame = spark.createDataFrame([(u, plain_verdict(u)[3], i % 4 == 0) for i, u in enumerate(urls)],
                                  "key string, verdict string, held_out boolean")
    frame = frame.distinct().withColumn("tokens", url_filters.address_tokens(F.col("key")))
    rules = url_filters.mine_rules(frame.where("not held_out"))
    held_out = frame.where("held_out")
    judged = url_filters.judge(held_out, rules).join(held_out, "key")
    right = judged.where("rule.verdict = verdict").count()
    assert right >= 0.95 * held_out.count()


def test_odd_rows(spark):
    assert url_filters.filter_pages(spark.createDataFrame([], SCHEMA), url_filters.POLICIES).count() == 0
    rows = [(7, "http://a.net/x", None), (7, "http://a.net/x", None), (None, None, None), (1, "http://a.net/y" * 9999, "")]
    pages = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as host", "2 as rule", "3 as tokens", "4 as verdict")
    found = url_filters.filter_pages(pages, url_filters.POLICIES).collect()
    assert [r.verdict for r in found] == ["allow"] * 4
    assert sorted(str(r.page_id) for r in found) == ["1", "7", "7", "None"]
