"""Not-modified captures of a web archive, resolved to the full response they stand for.

A crawler that meets an unchanged page stores a short revisit record. Its content is that of the latest
earlier full response for the same address, provided that the validators of both agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Response headers that a not-modified answer may renew; the others describe the stored body.
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
SLOT = "1 hour"


def canonical_url(url: Column) -> Column:
    """One spelling per address: no scheme, `www.`, default port, fragment or final slash; host in lower case;
    query parameters in order. Null stays null."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^https?://(?:www\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """Adds `origin`, the last response to the same address before each capture, as a struct.

    Captures of one address are compared within an hour, and what came before the hour is carried over from
    the last response of each earlier hour. So a much visited address is spread over many tasks."""
    seen = captures.withColumns(
        {
            "address": canonical_url(F.col("url")), "at": F.unix_micros("captured_at"),
            "slot": F.window("captured_at", SLOT)["start"],
            "response": F.when(F.col("kind") != "revisit", F.struct(*captures.columns)),
        }
    )
    order = F.when(F.col("response").isNotNull(), F.struct("at", "record_id", "payload_digest", "etag", "modified"))
    latest = F.max_by("response", order)
    hours = seen.groupBy("address", "slot").agg(latest.alias("last"))
    before = Window.partitionBy("address").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("address", "slot", F.last("last", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy("address", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    revisits = seen.withColumn("latest", latest.over(within)).where("kind = 'revisit'")
    joined = revisits.join(carried.where("carried IS NOT NULL"), ["address", "slot"], "left")
    return joined.select(*captures.columns, F.coalesce("latest", "carried").alias("origin"))


def _agree(name: str) -> Column:
    """Validators contradict each other only if both records carry them."""
    return F.coalesce(F.col(name) == F.col(f"origin.{name}"), F.lit(True))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit row: (record_id, url, captured_at, origin_id, status, headers).

    `captures` has record_id, url, captured_at, kind (`response` or `revisit`), payload_digest and headers, a
    map with names in lower case; ids can repeat. `status` is `resolved`; `changed` if the digest, ETag or
    Last-Modified of the two records differ; or `missing` if no response came before, which includes revisits
    without address or time. Headers are those of the response, renewed by the revisit where that is permitted;
    without a valid response they are the revisit's own. Of responses at the same time the greatest record_id
    counts. Rows of another or no kind are responses if they have a kind, and are left out otherwise."""
    header = lambda name: F.element_at("headers", F.lit(name))
    facts = captures.where("kind IS NOT NULL").select(
        "record_id", "url", "captured_at", "kind", "payload_digest",
        header("etag").alias("etag"), header("last-modified").alias("modified"),
        F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"),
    )
    placed = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    found = _with_latest_response(facts.where(placed))
    lost = facts.where(~placed & (F.col("kind") == "revisit"))
    found = found.unionByName(lost, allowMissingColumns=True)
    valid = _agree("payload_digest") & _agree("etag") & _agree("modified")
    status = F.when(F.col("origin").isNull(), "missing").when(valid, "resolved").otherwise("changed")
    renewed = F.map_filter("headers", lambda name, _: name.isin(*RENEWED_HEADERS))
    kept = F.map_filter("origin.headers", lambda name, _: ~F.map_contains_key(renewed, name))
    return found.select(
        "record_id", "url", "captured_at", F.col("origin.record_id").alias("origin_id"), status.alias("status"),
        F.when(status == "resolved", F.map_concat(kept, renewed)).otherwise(F.col("headers")).alias("headers"),
    )
