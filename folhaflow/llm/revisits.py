"""Web captures that say "not modified", resolved to the response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folhaflow.runtime import stored


#: Headers that a "not modified" answer may bring up to date, in lower case.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that name the visit and not the page.
TRACKING_PARAMETERS = r"^(utm_\w+|ref|fbclid|gclid|sessionid)(=|$)"


def canonical_url(url: Column) -> Column:
    """A page's address without what differs between visits.

    The scheme, "www.", default ports, the fragment, a final slash and tracking
    parameters go; the host is in lower case and parameters are sorted.
    """
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    rest = F.regexp_replace(bare, r"^\w+://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETERS))), "&")
    return F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def _same_version(revisit: Column, response: Column) -> Column:
    """Whether the first validator that both captures have agrees; NULL if they share none."""
    pairs = [
        (revisit["digest"], response["digest"]),
        (revisit["headers"]["etag"], response["headers"]["etag"]),
        (revisit["headers"]["last-modified"], response["headers"]["last-modified"]),
    ]
    return F.coalesce(*[a == b for a, b in pairs])


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Find the full response behind every "not modified" capture.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status``, ``digest`` (of
    the payload) and ``headers`` (a map with names in lower case). Captures of status
    304 are revisits, those of status 200 full responses; others are ignored.

    Returns one row per revisit: ``record_id``, ``canonical_url``, ``captured_at``,
    ``refers_to`` (the latest earlier full response of the same canonical URL),
    ``resolution`` and ``headers``. The resolution is ``resolved`` when a shared
    validator agrees, ``changed`` when it differs, ``unchecked`` when none is
    shared, and ``missing`` when there is no earlier response. Headers of resolved
    and unchecked revisits are those of the response, brought up to date with
    :data:`UPDATED_HEADERS` of the revisit; the others keep their own.

    A response at the same instant is not earlier; of responses at one instant the
    largest id counts. A NULL URL or time is ``missing``. Repeated captures each give
    a row. Payloads are not read or moved; ``refers_to`` leads to them.

    The captures are sorted over all tasks, so the captures of one URL may fill
    many of them. Each passes the last response on to the next.
    """
    revisit = F.col("status") == 304
    events = captures.where(F.col("status").isin(200, 304)).select(
        canonical_url(F.col("url")).alias("canonical_url"),
        "captured_at",
        revisit.alias("revisit"),
        "record_id",
        F.struct("record_id", "digest", "headers").alias("capture"),
    )
    # A revisit sorts before the responses of its instant.
    order = [F.col("captured_at"), ~F.col("revisit"), F.col("record_id")]
    sorted_events = stored(
        events.repartitionByRange("canonical_url", *order).withColumn("part", F.spark_partition_id()), "captures-by-url"
    )
    usable = ~F.col("revisit") & F.col("captured_at").isNotNull() & F.col("canonical_url").isNotNull()
    response = F.when(usable, F.col("capture"))
    within = Window.partitionBy("part", "canonical_url").orderBy(*order)
    filled = sorted_events.withColumn("response", F.last(response, ignorenulls=True).over(within))

    # Only a URL that lies in several parts needs what came before its part.
    ends = sorted_events.groupBy("canonical_url", "part").agg(
        F.max_by("capture", F.when(usable, F.struct("captured_at", "record_id"))).alias("final")
    )
    by_url = Window.partitionBy("canonical_url").orderBy("part")
    earlier = ends.select(
        "canonical_url",
        "part",
        F.last("final", ignorenulls=True).over(by_url.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
    ).where("carried IS NOT NULL")
    found = (
        filled.where("revisit")
        .join(earlier, ["canonical_url", "part"], "left")
        .withColumn("response", F.when(F.col("captured_at").isNotNull(), F.coalesce("response", "carried")))
    )

    same = _same_version(F.col("capture"), F.col("response"))
    resolution = (
        F.when(F.col("response").isNull(), "missing")
        .when(same, "resolved")
        .when(~same, "changed")
        .otherwise("unchecked")
    )
    own = F.coalesce("capture.headers", F.create_map().cast("map<string,string>"))
    updates = F.map_filter(own, lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter(
        F.coalesce("response.headers", F.create_map().cast("map<string,string>")),
        lambda name, _: ~F.array_contains(F.map_keys(updates), name),
    )
    return found.select(
        "record_id",
        "canonical_url",
        "captured_at",
        F.col("response.record_id").alias("refers_to"),
        resolution.alias("resolution"),
        F.when(resolution.isin("resolved", "unchecked"), F.map_concat(kept, updates)).otherwise(own).alias("headers"),
    )
