"""Common table expressions for DuckDB reference queries.

Each reference query states, in plain SQL over the input tables, what a job
returns.  Tests run it in DuckDB and compare with the Spark job's rows.  The
fragments below are the shared definitions (cleaning, reply parsing,
backfill, geohash, usable observations) that the reference queries build on.
"""

from __future__ import annotations

from geoenrich.functions.dates import parse_ymd_sql
from geoenrich.functions.geohash import geohash_sql
from geoenrich.functions.text import build_address_sql

RESTAURANT_COLS = "id, franchise_id, franchise_name, restaurant_franchise_id, country, city, lat, lng"

CLEANED_CTE = f"""
cleaned AS (
  SELECT DISTINCT {RESTAURANT_COLS}
  FROM restaurants
  WHERE id IS NOT NULL AND franchise_id IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL
)"""

PARSED_REPLIES_CTE = """
reply_docs AS (
  SELECT request_id, address, requested_at, http_status,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j,
         coalesce(json_valid(body), false) AS valid_json
  FROM geocode_replies
), reply_fields AS (
  SELECT *,
         TRY_CAST(json_extract_string(j, '$.total_results') AS DOUBLE) AS total,
         json_array_length(j, '$.results') AS n_res,
         TRY_CAST(json_extract_string(j, '$.results[0].geometry.lat') AS DOUBLE) AS p_lat,
         TRY_CAST(json_extract_string(j, '$.results[0].geometry.lng') AS DOUBLE) AS p_lng,
         TRY_CAST(json_extract_string(j, '$.results[0].confidence') AS INTEGER) AS p_conf
  FROM reply_docs
), parsed AS (
  SELECT request_id, address, requested_at, http_status, outcome,
         CASE WHEN outcome = 'ok' THEN p_lat END AS lat,
         CASE WHEN outcome = 'ok' THEN p_lng END AS lng,
         CASE WHEN valid_json THEN CAST(n_res AS INTEGER) END AS n_results,
         CASE WHEN outcome = 'ok' THEN p_conf END AS confidence
  FROM (
    SELECT *,
      CASE WHEN http_status IS NULL THEN 'timeout'
           WHEN http_status <> 200 THEN 'http_error'
           WHEN NOT valid_json THEN 'bad_reply'
           WHEN coalesce(total > 0, false) AND coalesce(n_res > 0, false)
                AND (p_lat IS NULL OR p_lng IS NULL) THEN 'bad_reply'
           WHEN NOT coalesce(total > 0, false) OR NOT coalesce(n_res > 0, false) THEN 'no_result'
           ELSE 'ok' END AS outcome
    FROM reply_fields
  )
)"""

BEST_HITS_CTE = """
best_hits AS (
  SELECT address, request_id, requested_at, lat, lng, confidence
  FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM parsed WHERE outcome = 'ok'
  ) WHERE rn = 1
)"""

BACKFILLED_CTE = f"""
backfilled AS (
  SELECT {RESTAURANT_COLS} FROM cleaned WHERE lat IS NOT NULL AND lng IS NOT NULL
  UNION ALL
  SELECT c.id, c.franchise_id, c.franchise_name, c.restaurant_franchise_id, c.country, c.city,
         h.lat, h.lng
  FROM cleaned c LEFT JOIN best_hits h ON h.address = {build_address_sql('c.franchise_name', 'c.city', 'c.country')}
  WHERE c.lat IS NULL OR c.lng IS NULL
)"""

GEOHASHED_CTE = f"""
geohashed AS (
  SELECT *, {geohash_sql('lat', 'lng', 4)} AS geohash FROM backfilled
)"""

KEPT_WEATHER_CTE = f"""
weather_cells AS (
  SELECT *, {geohash_sql('lat', 'lng', 4)} AS cell FROM weather
), kept_weather AS (
  SELECT cell AS geohash, wthr_date, lat, lng, avg_tmpr_f, avg_tmpr_c FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cell, wthr_date
      ORDER BY lat ASC NULLS LAST, lng ASC NULLS LAST, avg_tmpr_f ASC NULLS LAST, avg_tmpr_c ASC NULLS LAST
    ) AS rn FROM weather_cells
  ) WHERE rn = 1
)"""

ENRICHED_SELECT = f"""
SELECT g.id, g.franchise_id, g.franchise_name, g.restaurant_franchise_id, g.country, g.city,
       g.lat, g.lng, g.geohash, k.lat AS wthr_lat, k.lng AS wthr_lng, k.avg_tmpr_f, k.avg_tmpr_c,
       k.wthr_date,
       CAST(year({parse_ymd_sql('k.wthr_date')}) AS INTEGER) AS year,
       CAST(month({parse_ymd_sql('k.wthr_date')}) AS INTEGER) AS month,
       CAST(day({parse_ymd_sql('k.wthr_date')}) AS INTEGER) AS day
FROM geohashed g LEFT JOIN kept_weather k ON g.geohash = k.geohash"""

USABLE_CTE = f"""
usable_raw AS (
  SELECT lat, lng, avg_tmpr_f, avg_tmpr_c, {parse_ymd_sql('wthr_date')} AS obs_date,
         {geohash_sql('lat', 'lng', 4)} AS geohash
  FROM weather
), usable AS (
  SELECT DISTINCT geohash, lat, lng, obs_date, avg_tmpr_c FROM usable_raw
  WHERE geohash IS NOT NULL AND obs_date IS NOT NULL AND avg_tmpr_c IS NOT NULL
    AND NOT isnan(avg_tmpr_c)
    AND NOT (avg_tmpr_f IS NOT NULL AND NOT isnan(avg_tmpr_f) AND abs(avg_tmpr_c - (avg_tmpr_f - 32) * 5 / 9) > 0.1)
), daily AS (
  SELECT geohash, obs_date, count(*) AS n_obs, min(avg_tmpr_c) AS min_c, max(avg_tmpr_c) AS max_c,
         avg(avg_tmpr_c) AS mean_c
  FROM usable GROUP BY geohash, obs_date
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """Join CTE fragments and a final SELECT into one statement."""
    return "WITH " + ",".join(ctes) + "\n" + body
