"""Url rules against a check of every url with every rule."""

from __future__ import annotations

import random
import re

from pagepulse.llm.url_rules import judge_urls

RULE_COLUMNS = "host string, path string, verdict string"


def judged_one_by_one(url: str | None, rules: list[tuple]) -> tuple:
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h) + len(p or ""), len(h), v, h + (p or "")) for h, p, v in rules
            if h is not None and v is not None and (host == h or host.endswith("." + h)) and path.startswith(p or "")]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def test_every_url_gets_its_longest_rule(spark):
    draw = random.Random(4)
    labels, folders = ["a", "b", "a-b", "net", "com"], ["", "/", "/a/", "/a/b/", "/b"]
    host = lambda: ".".join(draw.choices(labels, k=draw.randrange(1, 5)))
    rules = list({(host(), draw.choice(folders)): None for _ in range(60)})
    rules = [(h, p, draw.choice(["allow", "block"])) for h, p in rules] + [(None, "/", "block"), ("b.net", None, "block"), ("com", "/a/", None)]
    urls = [f"https://{host()}{draw.choice(folders)}{draw.choice(['', 'x', '?q=/a/', '#b'])}" for _ in range(600)]
    urls += ["HTTP://A.NET/A", "http://hot.b.net/a/1"] * 300
    urls += [None, "", "no url", "http://", "http://b.net", "http://b.net.", "http://" + "a." * 3000 + "net/" + "a/" * 9000, "x://ÄB.net/é"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for parts in (1, 7):
        found = judge_urls(pages.repartition(3), spark.createDataFrame(rules, RULE_COLUMNS), parts=parts).collect()
        assert {r.page_id: tuple(r)[1:] for r in found} == {i: judged_one_by_one(u, rules) for i, u in enumerate(urls)}
        assert len(found) == len(urls)


def test_no_rules_no_pages_and_repeated_ids(spark):
    rules = spark.createDataFrame([("net", "/", "allow"), ("net", "/", "block")], RULE_COLUMNS)
    pages = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/"), (None, "http://b.org/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()] == ["block"] * 3
    found = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.page_id, r.rule, r.verdict) for r in found] == [(None, None, "allow"), (1, "net/", "block"), (1, "net/", "block")]
