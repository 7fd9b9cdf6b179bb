"""Resolve "not modified" captures of a web archive to the response they stand for.

A revisit record holds only the headers of a 304 answer. Its content is that of the latest earlier full response of the
same canonical URL, provided that the validators agree. The merged headers are those of the stored response, updated by
the revisit's, except for fields that describe the stored body or the connection.

The as-of join runs on narrow rows in windows of one URL and one day, and carries the last response of earlier days over
a small table. So a URL with very many captures is spread over its days. Payloads stay where they are until
`with_payloads` asks for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Header fields that a 304 answer must not change.
KEPT_FIELDS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
TRACKING = "^(utm_[^=]*|ref|gclid|fbclid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Host in lower case without `www.` or a default port, path without a closing slash, and sorted query fields.

    Scheme, fragment and tracking fields don't count. Null and empty URLs have no canonical form.
    """
    bare = F.regexp_replace(F.trim(url), "(?i)^https?://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    fields = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(fields, lambda x: (x != "") & ~x.rlike(TRACKING)))
    full = F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))
    return F.when(host != "", full)


def _lower_fields(headers: str) -> Column:
    """Header fields by lower-case name; of fields that then coincide, the last counts. Null means no fields."""
    return F.expr(
        f"""element_at(transform(array(coalesce(map_entries({headers}), array())), all -> map_from_arrays(
              array_distinct(transform(all, e -> lower(e.key))),
              transform(array_distinct(transform(all, e -> lower(e.key))),
                        name -> element_at(filter(all, e -> lower(e.key) = name), -1).value))), 1)"""
    )


def _latest_earlier_response(captures: DataFrame) -> DataFrame:
    """(record_id, refers_to) of revisits; refers_to is null without an earlier response of the URL."""
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    rows = captures.select(
        "record_id", "record_type", canonical_url(F.col("url")).alias("page"), F.to_date("captured_at").alias("day"),
        F.unix_micros("captured_at").alias("at"), F.when(full, F.struct(F.unix_micros("captured_at"), "record_id")).alias("r"),
    ).where("page is not null and at is not null").where((F.col("record_type") == "revisit") | F.col("r").isNotNull())
    today = W.partitionBy("page", "day").orderBy("at").rangeBetween(W.unboundedPreceding, -1)
    days = rows.groupBy("page", "day").agg(F.max("r").alias("r"))
    before = W.partitionBy("page").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    carried = days.select("page", "day", F.max("r").over(before).alias("carried"))
    seen = rows.withColumn("same_day", F.max("r").over(today)).where("record_type = 'revisit'")
    latest = F.coalesce("same_day", "carried")["record_id"]
    return seen.join(carried, ["page", "day"]).select("record_id", latest.alias("refers_to"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, refers_to, outcome and the merged headers.

    captures: record_id (unique), record_type, url, captured_at, status, headers. Outcomes:
    - resolved: the ETag agrees (weak comparison), or without one the Last-Modified date does.
    - unverified: the revisit carries no validator; it is taken to mean the latest response.
    - changed: the validators differ. refers_to and headers are null.
    - no_response: no full response of the URL is earlier; also for a null URL or time. Both are null as well.
    Responses of the same moment aren't earlier. Of several latest ones the largest record_id counts.
    """
    revisits = captures.where("record_type = 'revisit'").select(
        "record_id", "url", "captured_at", _lower_fields("headers").alias("new")
    )
    stored = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), _lower_fields("headers").alias("old")
    )
    found = revisits.join(_latest_earlier_response(captures), "record_id", "left").join(stored, "refers_to", "left")
    new_tag, old_tag = (F.regexp_replace(F.col(side)["etag"], "^W/", "") for side in ("new", "old"))
    outcome = (
        F.when(F.col("refers_to").isNull(), "no_response")
        .when(new_tag.isNotNull(), F.when(new_tag.eqNullSafe(old_tag), "resolved").otherwise("changed"))
        .when(F.col("new")["last-modified"].isNotNull(),
              F.when(F.col("new")["last-modified"].eqNullSafe(F.col("old")["last-modified"]), "resolved").otherwise("changed"))
        .otherwise("unverified")
    )
    merged = F.map_zip_with("old", F.map_filter("new", lambda k, _: ~k.isin(*KEPT_FIELDS)), lambda _, a, b: F.coalesce(b, a))
    use = F.col("outcome").isin("resolved", "unverified")
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.when(use, F.col("refers_to")).alias("refers_to"), "outcome",
        F.when(use, merged).alias("headers"),
    )


def with_payloads(resolved: DataFrame, captures: DataFrame) -> DataFrame:
    """Add the payload that each resolved revisit stands for; null where there is none."""
    bodies = captures.select(F.col("record_id").alias("refers_to"), "payload")
    return resolved.join(bodies, "refers_to", "left")
