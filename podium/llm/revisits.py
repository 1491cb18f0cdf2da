"""Resolve "not modified" revisit records of web archives.

A revisit says that a page had not changed since an earlier fetch and holds no
body.  It is resolved by an as-of join: the latest full response of the same
canonical URL fetched before it, if their validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import stage

# Headers that describe the body or the connection; a revisit does not replace them.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """One spelling per page: no fragment or default port, lower-case scheme and host, sorted query."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    site = F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    site = F.regexp_replace(F.regexp_replace(site, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    rest = F.substr(bare, F.length(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1)) + 1)
    path = F.regexp_extract(rest, r"^([^?]*)", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: p != "")), "&")
    return F.concat(site, F.when(path == "", "/").otherwise(path), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """First value of a header, whatever the spelling of its name; null if absent."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """The stored response's headers with those that the revisit may renew."""
    permitted = F.filter(F.coalesce(fresh, F.array().cast("array<struct<name:string,value:string>>")),
                         lambda h: ~F.lower(h["name"]).isin(FIXED_HEADERS))
    renewed = F.transform(permitted, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(renewed, F.lower(h["name"]))), permitted)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, response_id, outcome, headers.

    ``records`` has record_id, url, fetched_at, kind (``response`` or
    ``revisit``) and headers (array of name and value).  outcome is
    ``resolved``; ``changed`` if the latest earlier response has another ETag,
    or, where one side has no ETag, another Last-Modified; ``missing`` if
    there is no earlier response, or no url or time.  Only resolved revisits
    have a response_id and headers.  Responses at the very time of a revisit
    are not earlier; of several at one time the largest record_id counts.
    Every revisit row gives one row; rows that repeat a record_id share one
    outcome, and a revisit without a record_id is ``missing``.

    Records are dealt out in order of URL and time, so a URL that holds a large
    part of the archive is spread over tasks; each part then takes over the
    last response of the parts before it.  Rows of one URL and moment stay in
    one part, so what is taken over is always earlier.
    """
    etag = F.regexp_replace(header(F.col("headers"), "etag"), "^W/", "")
    slim = records.select("record_id", canonical_url(F.col("url")).alias("url"), "fetched_at",
                          (F.col("kind") == "response").alias("full"), etag.alias("etag"),
                          header(F.col("headers"), "last-modified").alias("modified"))
    usable = slim.filter("url is not null and fetched_at is not null and full is not null")
    parts = stage(usable.repartitionByRange("url", "fetched_at")
                  .withColumn("part", F.spark_partition_id()), "records")
    response = F.when(F.col("full"), F.struct("fetched_at", "record_id", "etag", "modified"))
    # A range over the time leaves out responses of the same moment.
    before = (Window.partitionBy("url", "part").orderBy(F.unix_micros("fetched_at"))
              .rangeBetween(Window.unboundedPreceding, -1))
    last = parts.filter("full").groupBy("url", "part").agg(F.max(response).alias("last"))
    ends = parts.select("url", "part").distinct().join(last, ["url", "part"], "left")
    earlier = Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("url", "part", F.max("last").over(earlier).alias("carried"))
    found = (parts.withColumn("near", F.max(response).over(before)).filter("not full")
             .join(ends, ["url", "part"])
             .withColumn("match", F.coalesce("near", "carried")))
    agrees = F.coalesce(F.col("etag") == F.col("match.etag"), F.col("modified") == F.col("match.modified"), F.lit(True))
    outcome = F.when(F.col("match").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    found = found.select("record_id", outcome.alias("outcome"),
                         F.when(outcome == "resolved", F.col("match.record_id")).alias("response_id"))
    found = (found.groupBy("record_id").agg(F.max(F.struct("outcome", "response_id")).alias("found"))
             .select("record_id", "found.*"))
    stored = (records.filter("kind = 'response'").groupBy(F.col("record_id").alias("response_id"))
              .agg(F.max("headers").alias("stored")))
    return (records.filter("kind = 'revisit'").select("record_id", "url", "headers")
            .join(found, "record_id", "left").join(stored, "response_id", "left")
            .select("record_id", "url", "response_id", F.coalesce("outcome", F.lit("missing")).alias("outcome"),
                    F.when(F.col("stored").isNotNull(), merged_headers(F.col("stored"), F.col("headers"))).alias("headers")))
