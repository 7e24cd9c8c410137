"""Resolve "not modified" captures of a web archive.

A crawler that asks for a page it already has may get status 304 and no body. Such a revisit stands for the latest
earlier full response of the same canonical URL, if its validators agree: the entity tag if both have one, or else
the modification date. The resolved capture has that response's body and headers, updated by the headers that a 304
may change.

The as-of search has two levels, so that a URL captured all the time does not land in one task: each (URL, hour) is
ordered on its own, and a summary of one row per URL and hour carries the latest response over from earlier hours.

Defined results (column `outcome`): `full` for full responses, which stay as they are; `resolved`; `mismatch` if the
validators disagree or neither side has one in common; `missing` if there is no earlier response or URL or time is
NULL. Responses of the same instant count as earlier; of several, the one with the highest id is taken. Repeated rows
give repeated results. Captures with other statuses are left out. Input columns beside those named are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Columns of a capture. Header names are lower case.
CAPTURE = ["capture_id", "url", "captured_at", "status", "headers", "body"]
#: Headers of a 304 that describe its own transfer and never replace the stored ones.
NOT_MERGED = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]
TRACKING_PARAMETERS = r"(utm_[a-z]+|fbclid|gclid|ref|sessionid)"


def canonical_url(url: Column) -> Column:
    """The URL without scheme, `www.`, port 80 or 443, tracking parameters, fragment or closing slash; host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://", ""), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    rest = F.regexp_extract(bare, r"^[^/?]*(.*)$", 1)
    rest = F.regexp_replace(rest, rf"(?i)(?<=[?&]){TRACKING_PARAMETERS}=[^&]*(&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"/?[?&]?$", ""))


def _latest_earlier(captures: DataFrame) -> DataFrame:
    """capture_id, url_key, captured_at and `source`, the id of the latest full response up to each revisit."""
    response = F.when(F.col("status") == 200, F.struct("captured_at", "capture_id"))
    events = captures.where(F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()).select(
        "capture_id", "url_key", "captured_at", "status", F.date_trunc("hour", "captured_at").alias("hour"), response.alias("response")
    )
    hours = events.groupBy("url_key", "hour").agg(F.max("response").alias("latest"))
    earlier = Window.partitionBy("url_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("url_key", "hour", F.max("latest").over(earlier).alias("carried"))
    so_far = Window.partitionBy("url_key", "hour").orderBy("captured_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.withColumn("within", F.max("response").over(so_far)).where(F.col("status") == 304)
    return within.join(carried, ["url_key", "hour"], "left").select(
        "capture_id", F.coalesce("within", "carried").getField("capture_id").alias("source")
    ).distinct()


def _same_validator(name: str) -> Column:
    """Whether both sides have the header and agree in it (weak entity tags compare like strong ones); NULL if one lacks it."""
    own, stored = (F.regexp_replace(F.element_at(side, name), r"^W/", "") for side in ("headers", "stored_headers"))
    return own == stored


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """capture_id, url, captured_at, outcome, source (id of the response used), headers and body of every capture."""
    rows = captures.select(*CAPTURE).withColumn("url_key", canonical_url(F.col("url")))
    full = rows.where(F.col("status") == 200).select(
        "capture_id", "url", "captured_at", F.lit("full").alias("outcome"), F.col("capture_id").alias("source"), "headers", "body"
    )
    stored = rows.where(F.col("status") == 200).select(
        F.col("capture_id").alias("source"), F.col("headers").alias("stored_headers"), F.col("body").alias("stored_body")
    ).dropDuplicates(["source"])
    revisits = rows.where(F.col("status") == 304).drop("body").join(_latest_earlier(rows), "capture_id", "left").join(stored, "source", "left")
    valid = F.coalesce(_same_validator("etag"), _same_validator("last-modified"), F.lit(False))
    outcome = F.when(F.col("source").isNull(), "missing").when(valid, "resolved").otherwise("mismatch")
    updates = F.map_filter("headers", lambda name, _: ~name.isin(NOT_MERGED))
    kept = F.map_filter("stored_headers", lambda name, _: ~F.array_contains(F.map_keys("updates"), name))
    resolved = revisits.withColumn("outcome", outcome).withColumn("updates", F.coalesce(updates, F.create_map().cast("map<string,string>")))
    merged = F.when(F.col("outcome") == "resolved", F.map_concat(kept, F.col("updates"))).otherwise(F.col("headers"))
    return full.unionByName(resolved.select(
        "capture_id", "url", "captured_at", "outcome", F.when(F.col("outcome") == "resolved", F.col("source")).alias("source"),
        merged.alias("headers"), F.when(F.col("outcome") == "resolved", F.col("stored_body")).alias("body"),
    ))
