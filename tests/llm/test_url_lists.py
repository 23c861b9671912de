"""The dated URL lists against a plain loop over all entries."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from larkspur.llm.url_lists import covering_entries, entry_intervals, judge_captures, site_of

CHANGES = "list string, entry string, allows boolean, added boolean, changed_at timestamp, url string"
CAPTURES = "page_id long, url string, fetched_at timestamp, entry string, list int, bin int"
DAY0 = datetime(2022, 1, 1, tzinfo=timezone.utc)


def on(day: int) -> datetime:
    return DAY0 + timedelta(days=day)


def test_sites_drop_what_does_not_count(spark):
    cases = {"https://User@WWW.Example.org:80/A//b/?q=1#x": "example.org/A/b", "example.org": "example.org",
             "//m.example.org./": "m.example.org", "http://": None, "": None, None: None,
             "http://www.com/x": "www.com/x"}
    rows = spark.createDataFrame([(url,) for url in cases], "url string").select("url", site_of(F.col("url"))).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_entries_that_cover_a_site(spark):
    row = spark.range(1).select(covering_entries(F.lit("a.b.org/x/y"))).first()[0]
    assert sorted(row) == ["a.b.org", "a.b.org/x", "a.b.org/x/y", "b.org", "org"]


def test_repeated_and_simultaneous_changes(spark):
    rows = [("l", "a.org", None, True, on(1), ""), ("l", "a.org", False, True, on(2), ""),
            ("l", "a.org", False, False, on(5), ""), ("l", "a.org", False, True, on(5), ""),
            ("l", "http://A.org/", False, True, on(9), ""), ("l", None, False, True, on(1), ""),
            ("l", "b.org", False, False, on(1), ""), ("l", "b.org", False, True, None, "")]
    got = entry_intervals(spark.createDataFrame(rows, CHANGES)).select(
        "entry", F.datediff("since", F.lit("2022-01-01")), F.datediff("until", F.lit("2022-01-01"))).collect()
    assert sorted(map(tuple, got), key=str) == [("a.org", 1, 5), ("a.org", 9, None)]


def test_captures_equal_a_plain_loop(spark):
    rng = random.Random(4)
    hosts = ["a.org", "b.a.org", "c.org", "x.b.a.org"]
    entries = [*hosts, "a.org/p", "b.a.org/p/q", "c.org/p"]
    changes = [(rng.choice(["one", "two"]), rng.choice(entries), rng.random() < 0.1, rng.random() < 0.6,
                on(rng.randrange(400)), "") for _ in range(200)]
    captures = [(i, f"http://{rng.choice(hosts)}{rng.choice(['', '/p', '/p/q/r', '/pq'])}", on(rng.randrange(420)),
                 "x", 1, 2) for i in range(300)]
    captures += [captures[0], (None, None, on(3), "x", 1, 2), (7, "http://a.org", None, "x", 1, 2)]

    def blocked(url: str | None, at: datetime | None) -> bool:
        if url is None or at is None:
            return False
        site, best = url.removeprefix("http://"), None
        host = site.split("/")[0]
        for name, entry, allows in {c[:3] for c in changes}:
            past = [(c[4], not c[3]) for c in changes if c[:3] == (name, entry, allows) and c[4] <= at]
            covers = (host == entry or host.endswith("." + entry) if "/" not in entry
                      else (site + "/").startswith(entry + "/"))
            if covers and past and not max(past)[1]:
                best = max(best or (0, False), (len(entry), allows))
        return best is not None and not best[1]

    got = judge_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(changes, CHANGES)).collect()
    assert sorted((str(r["page_id"]), r["blocked"]) for r in got) == sorted(
        (str(c[0]), blocked(c[1], c[2])) for c in captures)
    assert 50 < sum(r["blocked"] for r in got) < 250


def test_empty_tables(spark):
    nothing, none = spark.createDataFrame([], CAPTURES), spark.createDataFrame([], CHANGES)
    assert judge_captures(nothing, none).collect() == []
    one = spark.createDataFrame([(1, "http://a.org", on(1), "x", 1, 2)], CAPTURES)
    assert [r["blocked"] for r in judge_captures(one, none).collect()] == [False]
