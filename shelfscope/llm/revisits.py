"""Resolution of "not modified" captures of a web archive to the page they refer to.

A crawler that gets the answer 304 stores no page, only the answer's headers.
Each such revisit is matched with the latest earlier full response of the same
canonical URL. Its validators must agree with the stored ones, and the stored
headers are brought up to date with those that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" answer updates, by the HTTP caching rules.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
#: Captures of a URL are matched within slices of this length first.
SLICE_SECONDS = 7 * 24 * 3600


def canonical_url(url: Column) -> Column:
    """URL without scheme, ``www.``, default port, fragment and final slash; host in lower case, parameters sorted."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    rest = F.regexp_replace(plain, "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, "^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, "^www[0-9]*[.]", ""), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    return F.concat(host, path, F.when(query == "", "").otherwise(
        F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))))


def header(headers: Column, name: str) -> Column:
    """First value of header ``name`` (lower case), null if there is none."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``(record_id, url, captured_at, state, response_id, headers)``.

    ``captures`` has ``record_id``, ``url``, ``captured_at`` (timestamp),
    ``status`` (200: full response, 304: revisit; others take no part) and
    ``headers`` (array of ``name``, ``value``). ``state`` is ``resolved``;
    ``changed`` if the ETags, or without them the modification dates, differ;
    ``unchecked`` if the two have no validator in common; or ``missing`` if no
    response is earlier. ``response_id`` names the response, whose body is not
    copied. ``headers`` are merged for resolved and unchecked revisits, the
    revisit's own otherwise. Of responses at the same time the largest
    ``record_id`` counts. Revisits without URL or time are ``missing``; repeated
    revisits each have a row.

    Only one row per URL and time slice meets in a task before the slices are
    matched, so a URL with very many captures is spread over tasks.
    """
    rows = captures.filter(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", canonical_url(F.col("url")).alias("page"),
        F.unix_micros("captured_at").alias("at"), (F.col("status") == 304).alias("revisit"), "headers")
    placed = F.col("page").isNotNull() & F.col("at").isNotNull()
    nowhere = rows.filter("revisit").filter(~placed).select(
        "record_id", "url", "captured_at", F.lit("missing").alias("state"), F.lit(None).cast(rows.schema["record_id"].dataType)
        .alias("response_id"), "headers")       # any number of them, so they must not meet in one task
    rows = rows.filter(placed).withColumn("slice", F.floor(F.col("at") / (SLICE_SECONDS * 1_000_000)))
    response = F.when(~F.col("revisit"), F.struct("at", "record_id", "headers"))
    slices = rows.groupBy("page", "slice").agg(F.max(response).alias("latest"))
    earlier = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("page", "slice", F.max("latest").over(earlier).alias("carried"))
    within = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("own", F.max(response).over(within)).filter("revisit").join(
        slices, ["page", "slice"], "left")
    found = found.withColumn("stored", F.coalesce("own", "carried")).withColumn("state", _state(F.col("stored"), F.col("headers")))
    merged = F.when(F.col("state").isin("resolved", "unchecked"),
                    merge_headers(F.col("stored.headers"), F.col("headers"))).otherwise(F.col("headers"))
    return found.select("record_id", "url", "captured_at", "state", F.col("stored.record_id").alias("response_id"),
                        merged.alias("headers")).union(nowhere)


def _state(stored: Column, headers: Column) -> Column:
    tags = [F.regexp_replace(header(h, "etag"), "^W/", "") for h in (stored["headers"], headers)]
    dates = [header(h, "last-modified") for h in (stored["headers"], headers)]
    same = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    return F.when(stored.isNull(), "missing").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("changed")


def merge_headers(stored: Column, update: Column) -> Column:
    """Stored headers, with the permitted ones replaced by those of the revisit."""
    news = F.filter(F.coalesce(update, F.array()), lambda h: F.lower(h["name"]).isin(PERMITTED))
    names = F.transform(news, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(F.coalesce(stored, F.array()), lambda h: ~F.array_contains(names, F.lower(h["name"]))), news)
