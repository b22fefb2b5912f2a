"""Geocoding jobs over the input tables: addresses, replies, lookup table, backfill, cache.

Every function takes a Spark session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.geo import haversine_sql
from geoenrich.functions.text import build_address_sql
from geoenrich.operators import clean as clean_ops
from geoenrich.operators import geocode as geo
from geoenrich.operators import geocode_requests as requests
from geoenrich.plans import reference_ctes as _c
from geoenrich.sources.scratch import ensure_checkpoint_dir, fresh_dir
from geoenrich.sources.tables import geocode_replies, restaurants


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ops.clean_restaurants(restaurants(spark, tables_dir))


def clean_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered restaurant records without exact duplicates or rows missing a required field."""
    return _cleaned(spark, tables_dir)


def geocode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct addresses that cleaned restaurants missing a coordinate are looked up by."""
    return geo.addresses_to_geocode(_cleaned(spark, tables_dir))


def parse_geocode_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every geocoder reply classified, with its top-ranked point when usable."""
    return geo.parse_replies(geocode_replies(spark, tables_dir)).select(
        "request_id", "address", "outcome", "lat", "lng", "n_results"
    )


def best_geocode_hit_per_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address lookup table: latest usable reply per exact address."""
    return geo.best_hits(geocode_replies(spark, tables_dir))


def backfill_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned restaurants with missing coordinates filled from the lookup table."""
    return geo.backfill_coordinates(_cleaned(spark, tables_dir), geo.best_hits(geocode_replies(spark, tables_dir)))


def backfill_from_city_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill by geocoder, then by city centroid, with each point's source."""
    return geo.backfill_with_source(_cleaned(spark, tables_dir), geo.best_hits(geocode_replies(spark, tables_dir)))


def missing_coordinate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows, and those missing a coordinate (both, or exactly one)."""
    c = _cleaned(spark, tables_dir)
    lat_null, lng_null = F.col("lat").isNull(), F.col("lng").isNull()
    return c.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(lat_null | lng_null).alias("n_missing"),
        F.count_if(lat_null & lng_null).alias("n_missing_both"),
        F.count_if(lat_null != lng_null).alias("n_missing_one"),
    )


def geocode_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Looked-up restaurants resolved and unresolved by the geocoder replies."""
    incomplete = _cleaned(spark, tables_dir).where(clean_ops.missing_point())
    looked_up = geo.backfill_coordinates(incomplete, geo.best_hits(geocode_replies(spark, tables_dir)))
    return geo.outcome_counts(looked_up)


def geocode_retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses without a usable reply whose latest request failed in a retryable way."""
    return geo.retry_queue(geocode_replies(spark, tables_dir))


def geocode_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoder requests per calendar day and outcome."""
    return geo.status_by_day(geocode_replies(spark, tables_dir))


def geocode_quota_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Still-unresolved addresses scheduled into days of at most 2,500 lookups."""
    pending = geo.addresses_to_geocode(_cleaned(spark, tables_dir))
    resolved = geo.best_hits(geocode_replies(spark, tables_dir)).select("address")
    return geo.quota_plan(pending.join(resolved, "address", "left_anti"))


def geocode_request_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quota plan's requests as they would be sent, one list per day."""
    return requests.request_batches(geocode_quota_plan(spark, tables_dir))


def request_geocodes(
    spark: SparkSession, tables_dir: str, send: requests.Sender | None = None, store: str | None = None
) -> DataFrame:
    """Ask for every address that cleaned restaurants without coordinates need, and read the stored answers.

    Without a sender, the recorded replies answer; without a store, answers go
    to a new folder.  With a store of earlier answers only new addresses are asked.
    """
    send = send or requests.recorded_sender(geocode_replies(spark, tables_dir))
    answers = requests.ask_once(geocode_addresses(spark, tables_dir), send, store or fresh_dir(spark, "geocoder-answers"))
    return requests.with_points(answers)


def geocode_accuracy_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far geocoded points lie from restaurants' own valid points, per address."""
    return geo.geocode_accuracy(_cleaned(spark, tables_dir), geo.best_hits(geocode_replies(spark, tables_dir)))


def merge_cache_by_day(spark: SparkSession, replies: DataFrame, replay_each_day: bool = False) -> DataFrame:
    """Merge replies into an address cache one calendar day at a time, in day order.

    After every day the cache is checkpointed to the shared checkpoint folder,
    which both cuts the growing lineage and lets a lost executor cost only
    the current day.  ``replay_each_day`` merges every day a second time to
    exercise idempotence.  Returns the cache in its public layout.
    """
    ensure_checkpoint_dir(spark)
    dated = replies.withColumn("_day", F.to_date("requested_at"))
    # the list of days is as long as the period, not as the data
    days = [r["_day"] for r in dated.select("_day").distinct().orderBy("_day").collect()]
    cache = geo.empty_cache(spark)
    for day in days:
        batch = dated.where(F.col("_day") == F.lit(day)).drop("_day")
        cache = geo.merge_day_into_cache(cache, batch).checkpoint()
        if replay_each_day:
            cache = geo.merge_day_into_cache(cache, batch).checkpoint()
    return geo.cache_view(cache)


def geocode_cache_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address cache after merging all replies day by day.

    All days but the last are loaded in one pass (:func:`geoenrich.operators.geocode.build_cache`),
    which equals the day-ordered fold of :func:`merge_cache_by_day`; the last
    is upserted as a daily run does it.  Replies without a time belong to no
    day and are loaded with the first ones.
    """
    replies = geocode_replies(spark, tables_dir)
    day = F.to_date("requested_at")
    last = replies.agg(F.max(day)).first()[0]
    if last is None:
        return geo.cache_view(geo.build_cache(replies))
    earlier = geo.build_cache(replies.where(day.isNull() | (day < F.lit(last))))
    return geo.cache_view(geo.merge_day_into_cache(earlier, replies.where(day == F.lit(last))))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above; used by tests.
# ---------------------------------------------------------------------------

_ADDR = build_address_sql()

CLEANED_RESTAURANTS_SQL = _c.with_ctes(_c.CLEANED_CTE, body="SELECT * FROM cleaned")

ADDRESSES_TO_GEOCODE_SQL = _c.with_ctes(
    _c.CLEANED_CTE,
    body=f"""SELECT address, count(*) AS n_rows FROM (
  SELECT {_ADDR} AS address FROM cleaned WHERE lat IS NULL OR lng IS NULL
) WHERE address IS NOT NULL GROUP BY address""",
)

PARSED_REPLIES_SQL = _c.with_ctes(
    _c.PARSED_REPLIES_CTE, body="SELECT request_id, address, outcome, lat, lng, n_results FROM parsed"
)

BEST_HITS_SQL = _c.with_ctes(_c.PARSED_REPLIES_CTE, _c.BEST_HITS_CTE, body="SELECT * FROM best_hits")

BACKFILLED_SQL = _c.with_ctes(
    _c.CLEANED_CTE, _c.PARSED_REPLIES_CTE, _c.BEST_HITS_CTE, _c.BACKFILLED_CTE, body="SELECT * FROM backfilled"
)

BACKFILL_WITH_SOURCE_SQL = _c.with_ctes(
    _c.CLEANED_CTE,
    _c.PARSED_REPLIES_CTE,
    _c.BEST_HITS_CTE,
    f"""
centroids AS (
  SELECT country, city, avg(lat) AS c_lat, avg(lng) AS c_lng FROM cleaned
  WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT isnan(lat) AND NOT isnan(lng)
    AND NOT (lat = 0 AND lng = 0)
  GROUP BY country, city
), looked AS (
  SELECT c.id, c.franchise_id, c.franchise_name, c.restaurant_franchise_id, c.country, c.city,
         h.lat, h.lng
  FROM cleaned c LEFT JOIN best_hits h ON h.address = {build_address_sql('c.franchise_name', 'c.city', 'c.country')}
  WHERE c.lat IS NULL OR c.lng IS NULL
)""",
    body=f"""SELECT {_c.RESTAURANT_COLS}, 'given' AS source FROM cleaned WHERE lat IS NOT NULL AND lng IS NOT NULL
UNION ALL
SELECT {_c.RESTAURANT_COLS}, 'geocoded' FROM looked WHERE lat IS NOT NULL AND lng IS NOT NULL
UNION ALL
SELECT l.id, l.franchise_id, l.franchise_name, l.restaurant_franchise_id, l.country, l.city, m.c_lat, m.c_lng,
       CASE WHEN m.c_lat IS NOT NULL THEN 'city_centroid' ELSE 'none' END
FROM looked l LEFT JOIN centroids m ON l.country = m.country AND l.city = m.city
WHERE l.lat IS NULL OR l.lng IS NULL""",
)

MISSING_COORDINATE_COUNT_SQL = _c.with_ctes(
    _c.CLEANED_CTE,
    body="""SELECT count(*) AS n_total,
       count(*) FILTER (WHERE lat IS NULL OR lng IS NULL) AS n_missing,
       count(*) FILTER (WHERE lat IS NULL AND lng IS NULL) AS n_missing_both,
       count(*) FILTER (WHERE (lat IS NULL) <> (lng IS NULL)) AS n_missing_one
FROM cleaned""",
)

GEOCODE_OUTCOME_COUNTS_SQL = _c.with_ctes(
    _c.CLEANED_CTE,
    _c.PARSED_REPLIES_CTE,
    _c.BEST_HITS_CTE,
    f"""
looked AS (
  SELECT {_ADDR} AS address, h.lat, h.lng
  FROM cleaned c LEFT JOIN best_hits h ON h.address = {build_address_sql('c.franchise_name', 'c.city', 'c.country')}
  WHERE c.lat IS NULL OR c.lng IS NULL
)""",
    body="""SELECT count(*) AS n_looked_up,
       count(*) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL) AS n_resolved,
       count(*) FILTER (WHERE lat IS NULL OR lng IS NULL) AS n_unresolved,
       count(DISTINCT address) AS n_addresses
FROM looked""",
)

RETRY_QUEUE_SQL = _c.with_ctes(
    _c.PARSED_REPLIES_CTE,
    body="""SELECT address, n_attempts, last_status, last_requested_at FROM (
  SELECT address, count(*) OVER (PARTITION BY address) AS n_attempts,
         count(*) FILTER (WHERE outcome = 'ok') OVER (PARTITION BY address) AS n_ok,
         http_status AS last_status, requested_at AS last_requested_at,
         row_number() OVER (PARTITION BY address ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM parsed
) WHERE rn = 1 AND n_ok = 0
  AND (last_status IS NULL OR last_status = 429 OR last_status BETWEEN 500 AND 599)""",
)

STATUS_BY_DAY_SQL = _c.with_ctes(
    _c.PARSED_REPLIES_CTE,
    body="""SELECT CAST(requested_at AS DATE) AS request_date, outcome, count(*) AS n_requests,
       count(DISTINCT address) AS n_addresses
FROM parsed GROUP BY 1, 2""",
)

QUOTA_PLAN_SQL = _c.with_ctes(
    _c.CLEANED_CTE,
    _c.PARSED_REPLIES_CTE,
    _c.BEST_HITS_CTE,
    f"""
pending AS (
  SELECT address, count(*) AS n_rows FROM (
    SELECT {_ADDR} AS address FROM cleaned WHERE lat IS NULL OR lng IS NULL
  ) WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM best_hits) GROUP BY address
)""",
    body="""SELECT address, n_rows, rank, CAST((rank - 1) // 2500 + 1 AS INTEGER) AS day_no FROM (
  SELECT address, n_rows, row_number() OVER (ORDER BY n_rows DESC, address ASC) AS rank FROM pending
)""",
)

GEOCODE_ACCURACY_SQL = _c.with_ctes(
    _c.CLEANED_CTE,
    _c.PARSED_REPLIES_CTE,
    _c.BEST_HITS_CTE,
    body=f"""SELECT h.address, count(*) AS n_rows,
       avg({haversine_sql('c.lat', 'c.lng', 'h.lat', 'h.lng')}) AS mean_km,
       max({haversine_sql('c.lat', 'c.lng', 'h.lat', 'h.lng')}) AS max_km
FROM cleaned c JOIN best_hits h ON h.address = {build_address_sql('c.franchise_name', 'c.city', 'c.country')}
WHERE c.lat BETWEEN -90 AND 90 AND c.lng BETWEEN -180 AND 180 AND NOT isnan(c.lat) AND NOT isnan(c.lng)
  AND NOT (c.lat = 0 AND c.lng = 0)
GROUP BY h.address""",
)

CACHE_SQL = _c.with_ctes(
    _c.PARSED_REPLIES_CTE,
    body="""SELECT a.address, p.lat, p.lng, a.outcome AS last_outcome, a.requested_at AS last_requested_at, a.n_requests
FROM (
  SELECT address, outcome, requested_at, count(*) OVER (PARTITION BY address) AS n_requests,
         row_number() OVER (PARTITION BY address ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM parsed
) a LEFT JOIN (
  SELECT address, lat, lng, row_number() OVER (PARTITION BY address ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM parsed WHERE outcome = 'ok'
) p ON a.address = p.address AND p.rn = 1
WHERE a.rn = 1""",
)

REQUESTED_GEOCODES_SQL = _c.with_ctes(
    _c.CLEANED_CTE,
    f"""
asked AS (
  SELECT DISTINCT {_ADDR} AS address FROM cleaned WHERE lat IS NULL OR lng IS NULL
)""",
    _c.PARSED_REPLIES_CTE,
    body="""SELECT a.address, p.http_status, r.body, coalesce(p.outcome, 'timeout') AS outcome, p.lat, p.lng
FROM asked a LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY address ORDER BY requested_at DESC, request_id DESC) AS rn FROM parsed
) p ON p.address = a.address AND p.rn = 1
LEFT JOIN geocode_replies r ON r.request_id = p.request_id
WHERE a.address IS NOT NULL""",
)

REQUEST_BATCHES_SQL = f"""
SELECT day_no, count(*) AS n_requests,
       list('q=' || replace(url_encode(address), '%20', '+') || '&limit=1&no_annotations=1' ORDER BY rank) AS requests
FROM ({QUOTA_PLAN_SQL}) GROUP BY day_no"""
