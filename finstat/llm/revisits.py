"""Resolution of not-modified revisits in web archives.

A crawler that gets "304 Not Modified" stores a revisit record without a body. It stands for
the latest earlier full response of the same canonical url, provided that the validators of
both agree; the revisit's headers then update the response's, except those that describe the
stored body or one connection.

The as-of join works on slim records. A url's timeline is cut into hours: each hour hands on
its last response, so a url that holds a large share of all records does not fill one task.

``captures`` has record_id, url, captured_at (timestamp), kind (``response`` or ``revisit``) and
headers (map of names to values). Defined results: each revisit gives one row, also where rows are
repeated or have no record_id; of equal times the smaller record_id is earlier; records with a NULL url or time match nothing; NULL headers are empty; other kinds are
ignored; further columns are allowed and left out; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finstat.llm.common import settle

# Header fields that a 304 response must not change in the stored response: they describe the
# stored body's form, or hold for one connection or proxy only.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te",
                "trailer", "transfer-encoding", "upgrade")


def canonical_url(url="url"):
    """Scheme and host in lower case, no default port, no fragment, at least ``/`` as path."""
    url = F.regexp_replace(F.trim(F.col(url)), "(?s)#.*$", "")
    pattern = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?]*)(.*)$"
    scheme, host, rest = F.lower(F.regexp_extract(url, pattern, 1)), F.lower(F.regexp_extract(url, pattern, 2)), \
        F.regexp_extract(url, pattern, 3)
    host = F.when(scheme == "http", F.regexp_replace(host, ":80$", "")).when(
        scheme == "https", F.regexp_replace(host, ":443$", "")).otherwise(host)
    rest = F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))
    return F.when(scheme == "", url).otherwise(F.concat(scheme, F.lit("://"), host, rest))


def _lower_names(headers):
    """Headers with names in lower case; the last of repeated names counts."""
    named = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.coalesce(F.aggregate(
        named, F.create_map().cast("map<string,string>"),
        lambda m, e: F.map_concat(F.map_filter(m, lambda k, _: k != e["key"]), F.create_map(e["key"], e["value"]))),
        F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url (canonical), captured_at, response_id, outcome and
    headers. ``outcome`` is ``resolved``, ``changed`` (a validator differs), ``unverified`` (no
    validator in common) or ``missing`` (no earlier response); headers are merged only where
    it is ``resolved``."""
    headers = _lower_names(F.col("headers"))
    records = settle(captures.filter(F.col("kind").isin("response", "revisit")).select(
        "record_id", canonical_url().alias("url"), "captured_at", "kind", headers.alias("headers"),
        F.monotonically_increasing_id().alias("row")))
    timed = records.filter("url is not null and captured_at is not null").select(
        "record_id", "url", "captured_at", "kind", "row", F.date_trunc("hour", "captured_at").alias("hour"))
    place = F.struct("captured_at", "record_id", "row")
    response = F.when(F.col("kind") == "response", place)
    hours = timed.groupBy("url", "hour").agg(F.max(response).alias("last"))
    before = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = hours.select("url", "hour", F.max("last").over(before).alias("handed_on"))
    so_far = Window.partitionBy("url", "hour").orderBy("captured_at", "record_id", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    found = (timed.withColumn("inside", F.max(response).over(so_far)).filter("kind = 'revisit'")
             .join(handed_on, ["url", "hour"])
             .select("row", F.coalesce("inside", "handed_on")["row"].alias("response_row")))
    revisits = records.filter("kind = 'revisit'").join(found, "row", "left")
    responses = records.filter("kind = 'response'").select(
        F.col("row").alias("response_row"), F.col("record_id").alias("response_id"), F.col("headers").alias("stored"))
    etags = [F.regexp_replace(F.col(c)["etag"], "^W/", "") for c in ("headers", "stored")]
    dates = [F.col(c)["last-modified"] for c in ("headers", "stored")]
    outcome = (F.when(F.col("stored").isNull(), "missing")
               .when((etags[0] != etags[1]) | (dates[0] != dates[1]), "changed")
               .when((etags[0] == etags[1]) | (dates[0] == dates[1]), "resolved").otherwise("unverified"))
    news = F.map_filter("headers", lambda k, _: ~k.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.map_contains_key(news, k)), news)
    return (revisits.join(responses, "response_row", "left").withColumn("outcome", outcome)
            .select("record_id", "url", "captured_at", "response_id", "outcome",
                    F.when(F.col("outcome") == "resolved", merged).alias("headers")))
