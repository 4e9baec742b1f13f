"""Not-modified captures resolved to the full response they stand for.

A crawler that asks for a page it already has gets a 304 answer without a body
and stores a revisit record. Each revisit is matched with the latest earlier
full response of the same canonical URL, their validators are compared, and the
headers that a 304 answer may update are merged into those of the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a stored response that a 304 answer never replaces (RFC 9111, section 3.2, and framing headers).
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
#: Query parameters that do not change what a page shows.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page; NULL stays NULL.

    Scheme, ``www.``, default ports, fragment, trailing slash and tracking
    parameters go, the host is lower case and parameters are sorted.
    """
    plain = F.regexp_replace(F.regexp_replace(F.btrim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    path = F.substring_index(plain, "?", 1)
    host = F.regexp_replace(F.regexp_replace(F.lower(F.substring_index(path, "/", 1)), "^www[.]", ""), ":(80|443)$", "")
    rest = F.rtrim(F.regexp_replace(path, "^[^/]*", ""), F.lit("/"))
    query = F.when(F.contains(plain, F.lit("?")), F.regexp_replace(plain, "^[^?]*[?]", "")).otherwise("")
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, rest, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that then agree, the last one counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(
        names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"])
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit of ``records(record_id, kind, url, captured_at, headers)``.

    ``kind`` is ``response`` (a full one) or ``revisit``; other kinds are ignored.
    Returns ``record_id, url_key, response_id, outcome, headers``. ``outcome`` is

    * ``resolved``: the validators agree (ETag, compared weakly, or else Last-Modified);
    * ``unverified``: the two records share no validator;
    * ``changed``: they disagree, so the response is not what the server confirmed;
    * ``missing``: there is no earlier response; also if URL or time is NULL.

    ``headers`` are the merged ones if resolved or unverified, else the revisit's own.
    A response of the same instant is not earlier; of two responses of one
    instant the greater ``record_id`` counts. Repeated revisits give repeated rows.

    A URL's records are cut by hour: each hour is searched by itself, and only
    its last response is carried to later hours, so a URL that holds a large
    share of all records is spread over many tasks.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    all_records = (
        records.where(F.col("kind").isin("response", "revisit"))
        .select("record_id", "kind", canonical_url(F.col("url")).alias("url_key"), at.alias("at"), "headers")
        .withColumn("headers", _lower_keys(F.col("headers")))
        .withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    )
    usable = F.col("url_key").isNotNull() & F.col("at").isNotNull()
    known = all_records.where(usable)
    rank = F.when(F.col("kind") == "response", F.struct("at", "record_id"))
    value = F.struct(F.col("record_id").alias("id"), F.col("headers").alias("headers"))
    inside = Window.partitionBy("url_key", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = known.withColumn("near", F.max_by(value, rank).over(inside)).where(F.col("kind") == "revisit")
    hours = known.groupBy("url_key", "hour").agg(F.max_by(value, rank).alias("last"))
    earlier = Window.partitionBy("url_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("url_key", "hour", F.last("last", ignorenulls=True).over(earlier).alias("far"))
    found = found.join(hours, ["url_key", "hour"]).withColumn("hit", F.coalesce("near", "far"))
    found = found.select("record_id", "url_key", "headers", "hit").unionByName(
        all_records.where((F.col("kind") == "revisit") & ~usable).select("record_id", "url_key", "headers"),
        allowMissingColumns=True,
    )
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    mine, theirs = F.col("headers"), F.col("hit.headers")
    same = F.coalesce(tag(mine) == tag(theirs), mine["last-modified"] == theirs["last-modified"])
    outcome = (
        F.when(F.col("hit").isNull(), "missing").when(same.isNull(), "unverified").when(same, "resolved").otherwise("changed")
    )
    update = F.map_filter(mine, lambda k, v: ~k.isin(*FIXED_HEADERS))
    merged = F.map_concat(F.map_filter(theirs, lambda k, v: ~F.array_contains(F.map_keys(update), k)), update)
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url_key",
        F.col("hit.id").alias("response_id"),
        "outcome",
        F.when(F.col("outcome").isin("resolved", "unverified"), merged).otherwise(mine).alias("headers"),
    )
