"""Fill in web-archive records that only say "not modified".

A crawler that asks again for a page with the validators it has kept may get a
304 answer without a body. The archive then holds a revisit record, which means
nothing without the last full response for that URL. Each revisit is matched with
the latest earlier full response of the same canonical URL; if a validator that
both carry differs, the page isn't the one meant and stays unresolved. A resolved
record takes the response's body, and its headers updated by those that a 304 may
change.

The search for the latest response runs within time spans, and what a span ends
with is handed on to later ones, so that one busy URL is spread over many tasks.

Records: record_id, url, fetched_at, is_revisit, headers (map, any letter case)
and body. Null headers are empty. Revisits without a URL or time stay unresolved,
and responses without one aren't found. Of responses at one time, the largest
record_id counts; a response at a revisit's own time isn't earlier. Records stored
several times count once; of differing ones with one id, always the same stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Headers that describe the body as sent; a 304 answer doesn't change them.
KEPT_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")
VALIDATORS = ("etag", "last-modified")


def canonical_url(url: Column) -> Column:
    """Without scheme, user, ``www.``, default port, fragment and final slash; host in lower case, query sorted."""
    rest = F.regexp_replace(F.regexp_replace(F.btrim(url), "#.*$", ""), "^(?i)[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_extract(rest, "^[^/?]*", 0)
    host_only = F.regexp_replace(F.lower(F.regexp_replace(host, "^.*@", "")), r"^www\.|:(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: p != "")), "&")
    return F.concat(F.regexp_replace(host_only, ":(80|443)$", ""), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of equal ones the last counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    low = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(low, lambda e, i: ~F.exists(F.slice(low, i + 2, F.size(low)), lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last)


def resolve_revisits(records: DataFrame, span: str = "day") -> DataFrame:
    """One row per revisit: record_id, url, fetched_at, response_id, outcome, headers and body.

    ``outcome`` is ``resolved``, ``no earlier response`` or ``validators differ``.
    ``span`` is the unit of time that one task searches at once for one URL.
    """
    slim = records.select(
        "record_id", F.coalesce("is_revisit", F.lit(False)).alias("revisit"), "fetched_at",
        canonical_url(F.col("url")).alias("page"), F.date_trunc(span, "fetched_at").alias("span"),
    )
    usable = slim.where("page is not null and fetched_at is not null")
    response = F.when(~F.col("revisit"), F.struct("fetched_at", "record_id"))
    before = Window.partitionBy("page", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = usable.withColumn("at", F.unix_micros("fetched_at")).withColumn(
        "own", F.max(response).over(before)
    ).where("revisit")
    spans = usable.groupBy("page", "span").agg(F.max(response).alias("latest"))
    earlier = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    handed = spans.select("page", "span", F.max("latest").over(earlier).alias("handed"))
    matched = within.join(handed, ["page", "span"]).groupBy("record_id").agg(
        F.max(F.coalesce("own", "handed")["record_id"]).alias("response_id")
    )
    content = F.xxhash64("url", "fetched_at", F.map_entries("headers"), "body")

    def once(rows: DataFrame, *key: str | Column) -> DataFrame:
        return rows.withColumn("_copy", F.row_number().over(Window.partitionBy(*key).orderBy(content))).where(F.col("_copy") == 1)

    full = once(records.where(~F.coalesce("is_revisit", F.lit(False)) & F.col("record_id").isNotNull()), "record_id").select(
        F.col("record_id").alias("response_id"), _lower_keys(F.col("headers")).alias("old"), F.col("body").alias("old_body")
    )
    new = _lower_keys(F.col("headers"))
    differs = lambda name: F.coalesce(F.col("new")[name] != F.col("old")[name], F.lit(False))
    outcome = (
        F.when(F.col("old").isNull(), "no earlier response")
        .when(differs(VALIDATORS[0]) | differs(VALIDATORS[1]), "validators differ")
        .otherwise("resolved")
    )
    allowed = F.map_filter("new", lambda name, _: ~name.isin(*KEPT_HEADERS))
    untouched = F.map_filter("old", lambda name, _: ~F.map_contains_key(allowed, name))
    resolved = F.col("outcome") == "resolved"
    return (
        once(records.where("is_revisit"), "record_id", F.when(F.col("record_id").isNull(), content)).select("record_id", "url", "fetched_at", new.alias("new"))
        .join(matched, "record_id", "left").join(full, "response_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "record_id", "url", "fetched_at", "response_id", "outcome",
            F.when(resolved, F.map_concat(untouched, allowed)).otherwise(F.col("new")).alias("headers"),
            F.when(resolved, F.col("old_body")).alias("body"),
        )
    )
