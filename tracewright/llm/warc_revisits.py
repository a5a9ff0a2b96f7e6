"""Resolving "not modified" revisits of web archives.

A revisit record says that a page had not changed since an earlier capture and
holds no body.  It is resolved by an as-of join to the latest earlier full
response with the same canonical URL.  If the validators agree, the revisit
takes over that response's headers, updated by those of its own that a 304
answer may change, and points to the record that holds the body.

The join is a window per URL and hour.  The last response of each hour is
carried on to later hours through a small summary, so a URL that makes up much
of the archive is spread over its hours.

Input columns: ``record_id, url, captured_at, status, headers`` (a map) and
``digest`` (of the body); others are ignored.  Each revisit gives one row.
``outcome`` is ``resolved``, ``no_response`` (none earlier, or no URL),
``no_validator`` (nothing to compare) or ``changed`` (validators differ).  A
response captured at the same moment is not earlier; of several at one moment
the greatest ``record_id`` counts as the latest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 answer that replace the stored ones.
PERMITTED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "warning")
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|sessionid|phpsessid)(=|$)"
SLOT_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port, path, and sorted query without tracking fields."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(bare, r"^(?i:https?)://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\d?\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"),
                                  lambda field: (field != "") & ~F.lower(field).rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def lower_keys(headers: Column) -> Column:
    """Headers by lower-case name; of repeated names the last value counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda name: F.element_at(F.filter(entries, lambda e: e["key"] == name), -1)["value"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``record_id, url_key, captured_at, outcome, refers_to, status, headers, digest`` for every revisit (status 304)."""
    url = canonical_url(F.col("url"))
    rows = records.select(
        "record_id", "captured_at", "status", "digest",
        lower_keys(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"),
        # Records without a URL match nothing, and must not meet in one group either.
        F.coalesce(url, F.concat(F.lit("\x00"), F.col("record_id").cast("string"))).alias("url_key"),
        F.floor(F.unix_timestamp("captured_at") / SLOT_SECONDS).alias("slot"))
    revisit = F.coalesce(F.col("status") == 304, F.lit(False))
    full = F.when(F.col("status") == 200, F.struct("record_id", "status", "headers", "digest"))
    rows = rows.where(revisit | (F.col("status") == 200)).withColumns({"revisit": revisit, "full": full})

    # At one moment revisits come first, so they see only earlier responses.
    before = (Window.partitionBy("url_key", "slot").orderBy("captured_at", F.desc("revisit"), "record_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    last_of_slot = (rows.where("full is not null").groupBy("url_key", "slot")
                    .agg(F.max_by("full", F.struct("captured_at", "record_id")).alias("full")))
    within = rows.withColumn("near", F.last("full", ignorenulls=True).over(before)).where("revisit").drop("full")
    # A revisit with no response earlier in its hour takes the last one of the hours before.
    slots = within.where("near is null").select("url_key", "slot").distinct()
    marks = (slots.withColumn("full", F.lit(None).cast(last_of_slot.schema["full"].dataType)).withColumn("asks", F.lit(1))
             .unionByName(last_of_slot.withColumn("asks", F.lit(0))))
    earlier = Window.partitionBy("url_key").orderBy("slot", F.desc("asks")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (marks.withColumn("far", F.last("full", ignorenulls=True).over(earlier)).where("asks = 1")
               .select("url_key", "slot", "far"))
    found = within.join(carried, ["url_key", "slot"], "left").withColumn("stored", F.coalesce("near", "far"))

    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    own, stored = F.col("headers"), F.col("stored.headers")
    agrees = (F.when(own["etag"].isNotNull() & stored["etag"].isNotNull(), tag(own) == tag(stored))
              .when(own["last-modified"].isNotNull() & stored["last-modified"].isNotNull(),
                    own["last-modified"] == stored["last-modified"])
              .otherwise(F.col("digest") == F.col("stored.digest")))
    outcome = (F.when(F.col("stored").isNull(), "no_response").when(agrees.isNull(), "no_validator")
               .when(agrees, "resolved").otherwise("changed"))
    update = F.map_filter(own, lambda name, _: name.isin(*PERMITTED))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(update, name)), update)
    good = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", "outcome", F.when(good, F.col("stored.record_id")).alias("refers_to"),
        F.when(good, F.col("stored.status")).otherwise(F.col("status")).alias("status"),
        F.when(good, merged).otherwise(own).alias("headers"),
        F.when(good, F.col("stored.digest")).otherwise(F.col("digest")).alias("digest"))
