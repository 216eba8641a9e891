"""Revisits against a search of all earlier captures (records made up for the test)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starmart.llm.revisits import HEADERS, canonical_url, resolve_revisits

SCHEMA = f"record_id string, url string, captured_at timestamp, revisit boolean, headers {HEADERS}, body string, status int"


def test_latest_earlier_response(spark):
    rng = random.Random(5)
    hour = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)
    rows = [(f"r{i}", rng.choice(["http://a.org/x", "https://www.A.org/x/", "http://b.org", "http://c.org/?q=1"]) if i % 3 else "http://a.org/x#top",
             hour(rng.randint(0, 150)), rng.random() < 0.6, [("ETag", f'"{rng.randint(0, 1)}"')], f"body {i}", 0) for i in range(400)]
    rows += [("n1", None, hour(3), True, None, None, 0), ("n2", "http://b.org", None, True, None, None, 0), ("n3", "http://z.org", hour(3), True, None, None, 0)]
    site = lambda url: url.lower().replace("https", "http").replace("www.", "").replace("#top", "").rstrip("/") if url else None
    got = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    assert len(got) == sum(r[3] for r in rows)
    for rid, url, at, revisit, headers, _, _ in rows:
        if revisit:
            earlier = [(r[2], r[0], r) for r in rows if not r[3] and url and at and site(r[1]) == site(url) and r[2] < at]
            last = max(earlier)[2] if earlier else None
            wanted = "no response" if not last else "resolved" if last[4] == headers else "changed"
            assert (got[rid]["response_id"], got[rid]["status"]) == (last and last[0], wanted)
            assert got[rid]["body"] == (last[5] if wanted == "resolved" else None)
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_merged_headers(spark):
    old = [("Content-Length", "99"), ("Date", "Mon"), ("Set-Cookie", "a"), ("Set-Cookie", "b"), ("ETag", 'W/"1"'), ("Server", "s")]
    new = [("content-length", "0"), ("Date", "Tue"), ("ETag", '"1"'), ("Age", "5"), ("Connection", "close")]
    rows = [("a", "http://a.org", dt.datetime(2024, 1, 1), None, old, "text", 0), ("b", "http://a.org", dt.datetime(2024, 1, 2), True, new, None, 0)]
    merged = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).first()["headers"]
    assert sorted(map(tuple, merged)) == [("age", "5"), ("content-length", "99"), ("date", "Tue"), ("etag", '"1"'), ("server", "s"), ("set-cookie", "a"), ("set-cookie", "b")]


def test_canonical_urls(spark):
    urls = {"https://www.A.org:443/B/?utm_source=x#y": "a.org/B", "http://a.org/?utm_a=1&p=2&utm_b=3": "a.org/?p=2", "A.org": "a.org", "http://a.org/c?p=utm_x": "a.org/c?p=utm_x"}
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select("u", canonical_url(F.col("u"))).collect()
    assert dict(map(tuple, rows)) == urls
