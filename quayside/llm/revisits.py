"""Web archive revisits that say "not modified", resolved to full responses.

A crawler that gets status 304 stores no body.  Each such record is matched by
canonical URL with the latest full response before it; if their validators agree,
the record gets that response's body and headers, updated as a cache would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tables import numbered, saved

#: Headers that a 304 response may renew (RFC 9110, section 15.4.5).
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """The URL without fragment, default port and ``utm_`` parameters, with scheme
    and host in lower case and at least ``/`` as its path."""
    url = F.regexp_replace(url, r"(?s)#.*", "")
    for pattern, new in ((r"(?<=[?&])utm_[^&]*(&|$)", ""), (r"[?&]$", ""),
                         (r"(?i)^(http://[^/?]*):80(?=[/?]|$)", "$1"), (r"(?i)^(https://[^/?]*):443(?=[/?]|$)", "$1"),
                         (r"^([^:/?]+://[^/?]*)(?=\?|$)", "$1/")):
        url = F.regexp_replace(url, pattern, new)
    site = F.regexp_extract(url, r"^[^:/?]+://[^/?]*", 0)
    return F.concat(F.lower(site), F.substr(url, F.length(site) + 1))


def validators(headers: Column) -> Column:
    """The entity tag, weak or strong alike, and the date of the last change."""
    return F.struct(F.regexp_replace(headers["etag"], "^W/", "").alias("etag"), headers["last-modified"].alias("changed"))


def latest_before(events: DataFrame) -> DataFrame:
    """Adds ``latest``: of the rows with the same ``url`` and an earlier ``date``, the last
    ``response`` that is not null.

    Rows are sorted over all tasks by URL and date, so one URL may span many.
    Inside a task a window finds the response; for the first rows of
    a URL there, it comes from a table with one row per URL and task.
    """
    order = ["url", "date", F.isnotnull("response"), "row"]
    dealt = saved(events.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    inside = Window.partitionBy("part", "url").orderBy(*order[1:])
    ends = (dealt.where("response is not null").groupBy("url", "part")
            .agg(F.max_by("response", F.struct("date", "row")).alias("response")))
    parts = dealt.select("url", "part").distinct().join(ends, ["url", "part"], "left")
    earlier = Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("url", "part", F.last("response", ignorenulls=True).over(earlier).alias("carried"))
    return (dealt.withColumn("latest", F.last("response", ignorenulls=True).over(inside))
            .join(carried, ["url", "part"]).withColumn("latest", F.coalesce("latest", "carried")).drop("part", "carried"))


def dealt_over_copies(judged: DataFrame, bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Adds ``copy`` and ``body_copy``, to join on beside the response's id: a response with over a
    1024th of all revisits is copied once per such share, and its revisits are dealt over the copies."""
    share = judged.count() // 1024 + 1
    hot = F.broadcast(saved(judged.groupBy("response_id").count().where(F.col("count") > share)  # at most 1024 rows
                            .where("response_id is not null")
                            .select(F.col("response_id").alias("hot_id"), F.ceil(F.col("count") / share).alias("copies"))))
    copies = F.coalesce("copies", F.lit(1))
    judged = judged.join(hot, F.col("response_id") == F.col("hot_id"), "left").withColumn(
        "copy", F.pmod(F.xxhash64("record_id", "date"), copies)).drop("hot_id", "copies")
    bodies = bodies.join(hot, F.col("body_id") == F.col("hot_id"), "left").withColumn(
        "body_copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1))).drop("hot_id", "copies")
    return judged, bodies


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per record with status 304: ``record_id, url, date, response_id,
    outcome, headers, payload``.

    ``records(record_id, url, date, status, headers, payload)`` have header names in
    lower case.  A full response has status 200 and a payload.  ``outcome`` is
    ``resolved``, ``changed`` when the entity tags (without them, the dates of the last
    change) differ, ``unverified`` when there is no validator on both sides, or
    ``missing`` without an earlier response; a response of the same instant is
    not earlier.  Only resolved records get a payload and the merged headers; the others
    keep their own.  Null URLs and dates resolve to nothing.  Of full responses with
    one id any counts; repeated revisits are resolved each.
    """
    full = (F.col("status") == 200) & F.isnotnull("payload") & F.isnotnull("record_id")
    events = numbered(records.where(full | (F.col("status") == 304)).select(
        "record_id", canonical_url(F.col("url")).alias("url"), F.col("url").alias("own_url"), "date", "status",
        F.when(F.col("status") == 304, F.col("headers")).alias("headers"),
        F.when(full & F.isnotnull("date"), F.struct("record_id", validators(F.col("headers")).alias("validators"))).alias("response")))
    usable = F.isnotnull("url") & F.isnotnull("date")
    matched = latest_before(events.where(usable)).where("status = 304").unionByName(
        events.where(~usable & (F.col("status") == 304)).withColumn("latest", F.lit(None).cast(events.schema["response"].dataType)))

    own, known = validators(F.col("headers")), F.col("latest.validators")
    agree = F.coalesce(own["etag"] == known["etag"], own["changed"] == known["changed"])
    outcome = (F.when(F.isnull("latest"), "missing").when(F.isnull(agree), "unverified")
               .when(agree, "resolved").otherwise("changed"))
    judged = saved(matched.select("record_id", F.col("own_url").alias("url"), "date", F.col("latest.record_id").alias("response_id"),
                            outcome.alias("outcome"), "headers"))
    bodies = records.where(full).select(F.col("record_id").alias("body_id"), F.col("headers").alias("old"), "payload").dropDuplicates(["body_id"])
    judged, bodies = dealt_over_copies(judged, bodies)
    renews = F.map_filter("headers", lambda name, _: name.isin(*RENEWED))
    stays = F.map_filter("old", lambda name, _: ~F.coalesce(F.map_contains_key(renews, name), F.lit(False)))
    found = judged.join(bodies, (F.col("response_id") == F.col("body_id")) & (F.col("copy") == F.col("body_copy")) & (F.col("outcome") == "resolved"), "left")
    return found.select("record_id", "url", "date", "response_id", "outcome",
                        F.when(F.isnotnull("body_id"), F.map_concat(stays, renews)).otherwise(F.col("headers")).alias("headers"), "payload")
