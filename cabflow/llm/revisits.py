"""Resolve "not modified" captures of a web archive to the full response they stand for.

A revisit record holds headers but no page. It belongs to the latest earlier full response for the
same canonical URL. The two are compared by their validators, and the headers that a 304 answer
may update (RFC 9110, 15.4.5) are merged into those of the response.

The search runs within slices of time. What a slice needs from before it is one response, carried
over a summary with a row for each URL and slice, so the captures of one busy URL spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" answer may update.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Scheme, letter case of the host, ``www.``, default ports, fragments, ``utm_`` parameters and
    closing slashes make no difference."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    url = F.regexp_replace(url, r"(?<=[?&])utm_[^&]*(&|$)", "")
    url = F.regexp_replace(url, r"^(?i)https?://", "")
    host, path = F.lower(F.regexp_extract(url, r"^[^/?]*", 0)), F.regexp_replace(url, r"^[^/?]*", "")
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\d*\.", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(path, r"[?&]+$", ""), r"/+$", ""))


def _entries(headers: Column) -> Column:
    """Header entries with lower-case names; of names that differ in case only, the last holds."""
    none = F.expr("cast(array() as array<struct<key: string, value: string>>)")
    entries = F.coalesce(F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"])), none)

    def last_of_its_name(entry: Column, i: Column) -> Column:
        return ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == entry["key"])

    return F.filter(entries, last_of_its_name)


def _merged(stored_headers: Column, answer: Column) -> Column:
    """The response's headers with those that the revisit may update."""
    new = F.filter(_entries(answer), lambda e: e["key"].isin(*UPDATED_HEADERS))
    old = F.filter(_entries(stored_headers), lambda e: ~F.exists(new, lambda x: x["key"] == e["key"]))
    return F.map_from_entries(F.concat(old, new))


def _strong(tag: Column) -> Column:
    return F.regexp_replace(F.trim(tag), r"^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit in ``records``.

    ``records`` has record_id, url, fetched_at (timestamp), kind (``response`` or ``revisit``) and
    headers (map of strings). The result has record_id, url (canonical), fetched_at, response_id,
    outcome and headers. ``outcome`` is

    * ``resolved``: the ETags agree, weakly compared, or without one of them the times of last
      modification, or neither can be compared;
    * ``changed``: the validators differ, so the response found is not what was confirmed;
    * ``missing``: no earlier response, or the revisit has no URL or time.

    Headers are merged for resolved revisits and are else the revisit's own. Of responses with the
    same time the largest record_id counts. A response at the very time of a revisit isn't earlier.
    """
    rows = records.select(
        "record_id",
        canonical_url(F.col("url")).alias("url"),
        "fetched_at",
        F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("at"),
        (F.col("kind") == "revisit").alias("is_revisit"),
        "headers",
    ).where("is_revisit or (url is not null and at is not null)")
    rows = rows.withColumn("slice", F.floor(F.col("at") / F.lit(SLICE_SECONDS * 1_000_000)))
    response = F.when(~F.col("is_revisit"), F.struct("record_id", "headers"))
    place = F.when(~F.col("is_revisit"), F.struct("at", "record_id"))

    usable = rows.where("url is not null and at is not null")
    slices = usable.groupBy("url", "slice").agg(F.max_by(response, place).alias("last"))
    before = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("url", "slice", F.last("last", ignorenulls=True).over(before).alias("carried"))

    earlier = Window.partitionBy("url", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (
        rows.withColumn("within", F.max_by(response, place).over(earlier))
        .where("is_revisit")
        .join(carried, ["url", "slice"], "left")
        .withColumn("response", F.when(F.col("url").isNotNull() & F.col("at").isNotNull(), F.coalesce("within", "carried")))
    )
    values = {
        (side, name): F.element_at(F.map_from_entries(_entries(F.col(column))), name)
        for side, column in (("old", "response.headers"), ("new", "headers"))
        for name in ("etag", "last-modified")
    }
    same_tag = _strong(values["old", "etag"]) == _strong(values["new", "etag"])
    same_time = values["old", "last-modified"] == values["new", "last-modified"]
    outcome = F.when(F.col("response").isNull(), "missing").when(F.coalesce(same_tag, same_time, F.lit(True)), "resolved").otherwise("changed")
    return found.select(
        "record_id",
        "url",
        "fetched_at",
        F.col("response.record_id").alias("response_id"),
        outcome.alias("outcome"),
        F.when(outcome == "resolved", _merged(F.col("response.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
    )
