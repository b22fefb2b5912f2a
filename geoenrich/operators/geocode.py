"""Geocoding as joins: addresses, reply parsing, the address lookup table and backfill.

A hosted geocoder is called per address, never per row.  Its replies are data
(``geocode_replies``): each reply is parsed with native JSON expressions, the
latest usable reply per address becomes the lookup table, and restaurants
missing a coordinate are filled by an equi-join on the exact address text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.replies import is_retryable, parse_reply, read_body
from geoenrich.functions.text import build_address
from geoenrich.operators.clean import missing_point, split_complete
from geoenrich.operators.ranking import global_rank

# Requests a free geocoder tier allows per day.
DAILY_QUOTA = 2500


def parse_replies(replies: DataFrame) -> DataFrame:
    """One row per reply: ``request_id, address, requested_at, http_status, outcome, lat, lng,
    n_results, confidence``."""
    parsed = replies.withColumn("_read", read_body("body")).withColumn("_p", parse_reply("http_status", read="_read"))
    return parsed.select(
        "request_id",
        "address",
        "requested_at",
        "http_status",
        F.col("_p.outcome").alias("outcome"),
        F.col("_p.lat").alias("lat"),
        F.col("_p.lng").alias("lng"),
        F.col("_p.n_results").alias("n_results"),
        F.col("_p.confidence").alias("confidence"),
    )


def best_hits(replies: DataFrame) -> DataFrame:
    """The address lookup table: the latest reply with a point for each exact address.

    Columns ``address, request_id, requested_at, lat, lng, confidence``.
    ``max`` over a struct is an aggregate with a map-side partial step, so an
    address asked thousands of times still shuffles one row per task.  Replies
    without a point give it a null: a filter before it would parse each again.
    """
    columns = ["requested_at", "request_id", "lat", "lng", "confidence"]
    latest = F.max(F.when(F.col("outcome") == "ok", F.struct(*columns))).alias("_m")
    found = parse_replies(replies).groupBy("address").agg(latest).where(F.col("_m").isNotNull())
    return found.select("address", "_m.request_id", "_m.requested_at", "_m.lat", "_m.lng", "_m.confidence")


def addresses_to_geocode(sites: DataFrame) -> DataFrame:
    """Distinct non-null addresses of rows missing a coordinate, with ``n_rows`` per address."""
    return (
        sites.where(missing_point())
        .select(build_address().alias("address"))
        .where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def backfill_coordinates(sites: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fill both coordinates of rows missing either one from ``lookup`` (address, lat, lng).

    Only incomplete rows are joined, and each distinct address meets the
    lookup once.  A row missing either half gets both halves of its address's
    point, or both null when the address is unknown, so a known half can be
    erased rather than mixed with a different point.  Complete rows (NaN and
    out-of-range values count as present) pass through untouched; the row
    count never changes.
    """
    cols = sites.columns
    complete, incomplete = split_complete(sites)
    points = lookup.select("address", F.col("lat").alias("_lat"), F.col("lng").alias("_lng"))
    filled = (
        incomplete.withColumn("_address", build_address())
        .join(points, F.col("_address") == F.col("address"), "left")
        .withColumns({"lat": F.col("_lat"), "lng": F.col("_lng")})
        .select(*cols)
    )
    return complete.unionByName(filled)


def outcome_counts(looked_up: DataFrame) -> DataFrame:
    """One row over the looked-up rows after backfill: how many, resolved, unresolved, addresses.

    The address is rebuilt from name, city and country, which backfill never
    changes, so a single aggregate answers all four counts.
    """
    return looked_up.agg(
        F.count(F.lit(1)).alias("n_looked_up"),
        F.count_if(F.col("lat").isNotNull() & F.col("lng").isNotNull()).alias("n_resolved"),
        F.count_distinct(build_address()).alias("n_addresses"),
    ).select(
        "n_looked_up",
        "n_resolved",
        (F.col("n_looked_up") - F.col("n_resolved")).alias("n_unresolved"),
        "n_addresses",
    )


def cache_state(replies: DataFrame) -> DataFrame:
    """Address cache built from replies: latest point, latest outcome and time, request count.

    Expressed as one aggregate per address, it equals a day-by-day upsert and
    is the state that incremental merges must converge to.
    """
    parsed = parse_replies(replies)
    point_order = F.when(
        F.col("outcome") == "ok",
        F.struct("requested_at", "request_id", "lat", "lng"),
    )
    any_order = F.struct("requested_at", "request_id", "outcome")
    return (
        parsed.groupBy("address")
        .agg(
            F.max(point_order).alias("_p"),
            F.max(any_order).alias("_a"),
            F.count(F.lit(1)).alias("n_requests"),
        )
        .select(
            "address",
            F.col("_p.lat").alias("lat"),
            F.col("_p.lng").alias("lng"),
            F.col("_a.outcome").alias("last_outcome"),
            F.col("_a.requested_at").alias("last_requested_at"),
            "n_requests",
        )
    )


def retry_queue(replies: DataFrame) -> DataFrame:
    """Addresses never answered with a point whose latest reply failed in a retryable way."""
    parsed = parse_replies(replies)
    last = F.struct("requested_at", "request_id", F.col("http_status").alias("http_status"))
    per = parsed.groupBy("address").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("outcome") == "ok").alias("_n_ok"),
        F.max(last).alias("_l"),
    )
    return per.where(
        (F.col("_n_ok") == 0) & is_retryable(F.col("_l.http_status"))
    ).select(
        "address",
        "n_attempts",
        F.col("_l.http_status").alias("last_status"),
        F.col("_l.requested_at").alias("last_requested_at"),
    )


def status_by_day(replies: DataFrame) -> DataFrame:
    """Requests and distinct addresses per calendar day (as stored) and outcome."""
    parsed = parse_replies(replies)
    return (
        parsed.groupBy(F.to_date("requested_at").alias("request_date"), "outcome")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_distinct("address").alias("n_addresses"))
    )


def quota_plan(pending: DataFrame, daily_quota: int = DAILY_QUOTA) -> DataFrame:
    """Schedule addresses (address, n_rows) into days of at most ``daily_quota`` lookups.

    Busiest addresses first, ties by address text; ``rank`` is the 1-based
    position and ``day_no`` the day it falls in.  The rank comes from a
    distributed global sort, never from a single-partition window.
    """
    ranked = global_rank(pending, [F.col("n_rows").desc(), F.col("address").asc()], "rank")
    return ranked.select(
        "address",
        "n_rows",
        "rank",
        (F.floor((F.col("rank") - 1) / daily_quota) + 1).cast("int").alias("day_no"),
    )


# ---------------------------------------------------------------------------
# Incremental address cache
# ---------------------------------------------------------------------------

CACHE_COLUMNS = ["address", "lat", "lng", "last_outcome", "last_requested_at", "n_requests"]


def _batch_state(parsed: DataFrame) -> DataFrame:
    """Cache rows for one batch of parsed replies, with the keys needed to merge them."""
    point_order = F.when(F.col("outcome") == "ok", F.struct("requested_at", "request_id", "lat", "lng"))
    return parsed.groupBy("address").agg(
        F.max(point_order).alias("_p"),
        F.max(F.struct("requested_at", "request_id", "outcome")).alias("_a"),
        F.count(F.lit(1)).alias("n_requests"),
    )


def empty_cache(spark) -> DataFrame:
    """A cache with no address yet (the state before the first merge)."""
    return spark.createDataFrame(
        [],
        "address string, _p struct<requested_at: timestamp_ntz, request_id: bigint, lat: double, lng: double>, "
        "_a struct<requested_at: timestamp_ntz, request_id: bigint, outcome: string>, n_requests bigint",
    )


def merge_day_into_cache(cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Upsert a whole day's raw replies into ``cache`` (internal layout); the same day again changes nothing.

    A reply is new to an address only when it is later, by (requested_at,
    request_id), than the latest reply the cache already merged for that
    address.  So days must be complete and come in order; use
    :func:`merge_into_cache` where parts of a day arrive apart.
    """
    seen = cache.select("address", F.col("_a").alias("_seen"))
    fresh = (
        parse_replies(replies)
        .join(seen, "address", "left")
        .where(
            F.col("_seen").isNull()
            | (F.struct("requested_at", "request_id") > F.struct(F.col("_seen.requested_at"), F.col("_seen.request_id")))
        )
        .drop("_seen")
    )
    return _merge_states(cache, _batch_state(fresh))


def merge_into_cache(cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Upsert raw replies into ``cache`` (internal layout), every one of them, in any order of arrival."""
    return _merge_states(cache, _batch_state(parse_replies(replies)))


def _merge_states(cache: DataFrame, batch: DataFrame) -> DataFrame:
    old = cache.alias("o")
    new = batch.alias("n")
    merged = old.join(new, "address", "full_outer")
    return merged.select(
        "address",
        F.greatest(F.col("o._p"), F.col("n._p")).alias("_p"),
        F.greatest(F.col("o._a"), F.col("n._a")).alias("_a"),
        (F.coalesce(F.col("o.n_requests"), F.lit(0)) + F.coalesce(F.col("n.n_requests"), F.lit(0))).alias("n_requests"),
    )


def build_cache(replies: DataFrame) -> DataFrame:
    """The cache (internal layout) that merging ``replies`` day by day, in day order, ends with.

    A day's merge keeps per address the greatest (requested_at, request_id)
    marks and adds the request counts.  Both are associative and commutative,
    and every reply of a later day is later than all of an earlier day's, so
    the ordered fold over days equals one aggregate over all replies.  Spark
    runs it as a partial aggregate on every task followed by one shuffle of
    small per-address states, so an address holding a third of all replies
    costs one row per task, not a third of the data in one task.
    """
    return _batch_state(parse_replies(replies))


def cache_view(cache: DataFrame) -> DataFrame:
    """The public columns of a cache in internal layout."""
    return cache.select(
        "address",
        F.col("_p.lat").alias("lat"),
        F.col("_p.lng").alias("lng"),
        F.col("_a.outcome").alias("last_outcome"),
        F.col("_a.requested_at").alias("last_requested_at"),
        "n_requests",
    )


# ---------------------------------------------------------------------------
# Backfill with provenance and accuracy
# ---------------------------------------------------------------------------


def city_centroids(cleaned: DataFrame) -> DataFrame:
    """Mean point per exact (country, city) over rows with a valid point."""
    from geoenrich.functions.geo import is_valid_point

    return (
        cleaned.where(is_valid_point("lat", "lng"))
        .groupBy("country", "city")
        .agg(F.avg("lat").alias("_c_lat"), F.avg("lng").alias("_c_lng"))
    )


def backfill_with_source(cleaned: DataFrame, lookup: DataFrame) -> DataFrame:
    """Backfill from the lookup, then from city centroids, recording each point's source.

    ``source`` is 'given' for rows that had both coordinates, 'geocoded' when
    the lookup filled them, 'city_centroid' when the city's mean point did,
    and 'none' otherwise.  Only incomplete rows meet the lookup and centroid
    joins; centroids come from the cleaned rows' valid points.
    """
    cols = cleaned.columns
    complete, incomplete = split_complete(cleaned)
    given = complete.withColumn("source", F.lit("given"))
    filled = backfill_coordinates(incomplete, lookup)
    geocoded, still = split_complete(filled)
    geocoded = geocoded.withColumn("source", F.lit("geocoded"))
    centroids = city_centroids(cleaned)
    by_city = still.join(centroids, ["country", "city"], "left").select(
        *[c for c in cols if c not in ("lat", "lng")],
        F.col("_c_lat").alias("lat"),
        F.col("_c_lng").alias("lng"),
        F.when(F.col("_c_lat").isNotNull(), F.lit("city_centroid")).otherwise(F.lit("none")).alias("source"),
    )
    return given.unionByName(geocoded).unionByName(by_city.select(*cols, "source"))


def geocode_accuracy(cleaned: DataFrame, hits: DataFrame) -> DataFrame:
    """Distance from rows' own valid points to their address's geocoded point, per address."""
    from geoenrich.functions.geo import haversine_km, is_valid_point

    rows = cleaned.where(is_valid_point("lat", "lng")).select(
        build_address().alias("address"), "lat", "lng"
    ).where(F.col("address").isNotNull())
    h = hits.select("address", F.col("lat").alias("_h_lat"), F.col("lng").alias("_h_lng"))
    d = rows.join(h, "address").withColumn("_km", haversine_km("lat", "lng", "_h_lat", "_h_lng"))
    return d.groupBy("address").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("_km").alias("mean_km"), F.max("_km").alias("max_km")
    )
