"""Fill in web captures that only say "not modified" from the response they refer to.

A revisit is matched with the latest earlier full response of the same canonical
URL.  Their validators must agree; then the stored response's headers are updated
with those that the revisit may change.

One URL may hold a large part of all captures, so the match doesn't group by URL:
captures are sorted by URL and time into ranges, which cut busy URLs, and each range
hands its last response on to the revisits that open a later one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.stored import stored

HEADERS = "array<struct<name:string,value:string>>"
# Headers that describe the stored body or one connection; a revisit can't change them.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
                 "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """The URL without scheme, `www.`, default port, fragment, utm_ parameters and final slash; host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?i)^https?://(www\.)?", ""), r"#.*$", "")
    plain = F.regexp_replace(F.regexp_replace(bare, r"([?&])utm_[^&]*(&|$)", "$1"), r"[?&]$", "")
    host = F.regexp_extract(plain, r"^[^/?]*", 0)
    return F.regexp_replace(F.concat(F.regexp_replace(F.lower(host), r":(80|443)$", ""), F.substr(plain, F.length(host) + 1)), r"/$", "")


def header(headers: Column, name: str) -> Column:
    """The first value of a header, null if it is absent."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _latest_responses(captures: DataFrame) -> DataFrame:
    """(revisit, response): for each revisit the id of the latest earlier response with its URL, if any."""
    order = ["url", "at", "full", "id"]  # at equal times revisits come first, so only earlier responses are seen

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, url, response, opening = TaskContext.get().partitionId(), None, None, True
        for batch in batches:
            rows = []
            for now, _, full, capture in zip(*(c.to_pylist() for c in batch.columns)):
                if now != url:
                    opening, url, response = url is None, now, None
                if full:
                    response = capture
                else:
                    rows.append((part, url, capture, response, opening and response is None))
            yield _matches(rows)
        if response is not None:
            yield _matches([(part, url, None, response, False)])

    found = stored(captures.select(order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        scan, "part int, url string, revisit string, response string, open boolean"), "revisits")
    carried = found.where("revisit is null").select("url", F.col("part").alias("from_part"), F.col("response").alias("carried"))
    late = (found.where("open").join(F.broadcast(carried), "url", "left").where("from_part is null or from_part < part")
            .groupBy("revisit").agg(F.max_by("carried", "from_part").alias("response")))
    return found.where("revisit is not null and response is not null").select("revisit", "response").union(late)


def _matches(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("part", pa.int32()), ("url", pa.string()), ("revisit", pa.string()), ("response", pa.string()), ("open", pa.bool_())])
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(schema.types)], schema=schema)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row (record_id, response_id, status, headers, body) per revisit in `captures`.

    `captures` has record_id (a unique string), url, captured_at, revisit (boolean),
    headers (of type HEADERS) and body.  Status is `resolved`, `changed` if both
    sides have a validator of the same kind that differs (an ETag, compared weakly, or
    else Last-Modified), or `no response`.  Only resolved rows have headers and a body.
    Header names come back in lower case.  Captures without a URL or time match nothing.
    """
    usable = captures.where("url is not null and captured_at is not null and record_id is not null")
    keys = usable.select(canonical_url(F.col("url")).alias("url"), F.col("captured_at").alias("at"),
                         (~F.coalesce("revisit", F.lit(False))).alias("full"), F.col("record_id").alias("id"))
    lowered = F.transform(F.coalesce("headers", F.array().cast(HEADERS)), lambda h: F.struct(F.lower(h["name"]).alias("name"), h["value"].alias("value")))
    revisit = captures.where("revisit").select("record_id", lowered.alias("new"))
    response = captures.where("not coalesce(revisit, false)").select(F.col("record_id").alias("response_id"), lowered.alias("old"), "body")
    rows = (revisit.join(_latest_responses(keys).toDF("record_id", "response_id"), "record_id", "left").join(response, "response_id", "left"))
    tag = lambda side: F.regexp_replace(header(F.col(side), "etag"), "^W/", "")
    same = F.coalesce(tag("old") == tag("new"), header(F.col("old"), "last-modified") == header(F.col("new"), "last-modified"), F.lit(True))
    status = F.when(F.col("response_id").isNull(), "no response").when(same, "resolved").otherwise("changed")
    changes = F.filter("new", lambda h: ~h["name"].isin(FIXED_HEADERS))
    merged = F.concat(F.filter("old", lambda h: ~F.coalesce(F.array_contains(F.transform(changes, lambda c: c["name"]), h["name"]), F.lit(False))), changes)
    return rows.select("record_id", "response_id", status.alias("status"), F.when(status == "resolved", merged).alias("headers"),
                       F.when(status == "resolved", F.col("body")).alias("body"))
