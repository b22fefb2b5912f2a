"""Jobs of the enrichment flow over the input tables, each returning a DataFrame.

Every function takes a Spark session and the folder holding the input
tables (``restaurants``, ``weather``, ``geocode_replies`` as Parquet).
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.geohash import geohash_sql as _gh_sql
from geoenrich.operators import clean as clean_ops
from geoenrich.operators.enrich import add_geohash as add_geohash_op
from geoenrich.operators.enrich import enrich_with_weather as enrich_op
from geoenrich.operators.weather import in_folder_window, one_per_cell_day, with_cell
from geoenrich.plans import pipeline
from geoenrich.plans import reference_ctes as _c
from geoenrich.schemas import ENRICHED_COLUMNS, RESTAURANT_COLUMNS
from geoenrich.sources import files
from geoenrich.sources.scratch import fresh_dir, materialize
from geoenrich.sources.tables import restaurants, weather


def add_geohash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every restaurant row as delivered, duplicates included, with its 4-character geohash."""
    return add_geohash_op(restaurants(spark, tables_dir).select(*RESTAURANT_COLUMNS), 4)


def weather_one_per_cell_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weather reading per geohash cell and raw date text, chosen by a fixed order."""
    return one_per_cell_day(weather(spark, tables_dir), 4)


def enrich_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant rows as delivered joined to their cell's daily weather (left join)."""
    sites = add_geohash_op(restaurants(spark, tables_dir).select(*RESTAURANT_COLUMNS), 4)
    return enrich_op(sites, weather(spark, tables_dir), 4)


def run_all_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full job into a fresh output folder and read the partitioned result back."""
    out = fresh_dir(spark, "enriched")
    pipeline.run(spark, tables_dir, out)
    return files.read_partitioned(spark, out)


def enriched_by_cells(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Output rows of one restaurant id for all that have equally many rows in the same cells.

    Such ids get the same weather on the same dates, so counts over the output
    need only one of them.  Returns its output rows and a table of
    ``_id, n_alike``: the id and for how many it stands.  The null id stands
    for itself.
    """
    stages = pipeline.build_from_tables(spark, tables_dir)
    per_cell = stages.geohashed.groupBy("id", "geohash").agg(F.count(F.lit(1)).alias("n"))
    cells = per_cell.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("geohash", "n"))).alias("_cells"))
    alike = cells.groupBy("_cells", F.col("id").isNull()).agg(F.min("id").alias("_id"), F.count(F.lit(1)).alias("n_alike"))
    alike = materialize(alike.select("_id", "n_alike"))
    sites = materialize(stages.geohashed.join(alike, F.col("id").eqNullSafe(F.col("_id")), "left_semi"))
    return enrich_op(sites, stages.weather_loaded, stages.precision), alike


def enrich_date_window(
    spark: SparkSession, tables_dir: str, first: str = "2017-09-01", last: str = "2017-09-07"
) -> DataFrame:
    """The full job with weather limited to delivery folders from ``first`` to ``last``.

    The window is a predicate on the folder columns, so on a
    ``year=/month=/day=`` tree only those folders are listed and read, and on
    a flat file it is pushed into the Parquet scan.  Late rows delivered in
    the window count even when their date lies before it.
    """
    out = fresh_dir(spark, "enriched-window")
    pipeline.run(spark, tables_dir, out, weather_filter=in_folder_window(first, last))
    return files.read_partitioned(spark, out)


def partial_rerun_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full run, then a rerun on September 2017 folders into the same output.

    The rerun replaces exactly the partitions it has rows for, the null
    partition included; all other dates keep the first run's rows.
    """
    out = fresh_dir(spark, "enriched-rerun")
    pipeline.run(spark, tables_dir, out)
    pipeline.run(spark, tables_dir, out, weather_filter=in_folder_window("2017-09-01", "2017-09-30"))
    return files.read_partitioned(spark, out)


class NotStopped(RuntimeError):
    """The run that was to be stopped finished first."""


def stop_part_way(spark: SparkSession, job: Callable[[], None]) -> None:
    """Start ``job`` and cancel it once some of its tasks have finished; raises :class:`NotStopped` if it completes.

    Jobs are cancelled until the run ends, because one that is about to start
    is not hit by a single cancellation.
    """
    sc = spark.sparkContext
    group = f"to-be-stopped-{time.time_ns()}"
    ended: list[BaseException | None] = []

    def run() -> None:
        sc.setJobGroup(group, "run to be stopped", interruptOnCancel=True)
        try:
            job()
            ended.append(None)
        except BaseException as exc:  # the cancellation surfaces here
            ended.append(exc)

    def finished_tasks() -> int:
        tracker = sc.statusTracker()
        jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(group)]
        stages = [tracker.getStageInfo(s) for j in jobs if j for s in j.stageIds]
        return sum(s.numCompletedTasks for s in stages if s)

    thread = InheritableThread(target=run, daemon=True)
    thread.start()
    while thread.is_alive() and not finished_tasks():
        time.sleep(0.01)
    while thread.is_alive():
        sc.cancelJobGroup(group)
        thread.join(0.05)
    if ended[0] is None:
        raise NotStopped("the run completed before it could be stopped")
    if "cancel" not in str(ended[0].__cause__ or ended[0]).lower():
        raise ended[0]


def restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a run part-way, start it again, and return what the output then holds.

    The first run is cancelled when some of its tasks have finished, leaving
    whatever a killed job leaves behind (staged files, maybe committed
    partitions).  The restart writes the same output with the same inputs; the
    commit protocol hides staged files from readers and dynamic overwrite
    replaces every partition the run has rows for, so the result equals one
    uninterrupted run.
    """
    out = fresh_dir(spark, "enriched-restart")
    stop_part_way(spark, lambda: pipeline.run(spark, tables_dir, out))
    pipeline.run(spark, tables_dir, out)
    return files.read_partitioned(spark, out)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count after each stage of the full job."""
    return pipeline.stage_counts(pipeline.build_from_tables(spark, tables_dir))


def _geohashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.build_from_tables(spark, tables_dir).geohashed


def geohash_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled restaurants with and without a geohash."""
    g = _geohashed(spark, tables_dir)
    return g.agg(
        F.count("geohash").alias("n_with"),
        F.count_if(F.col("geohash").isNull()).alias("n_without"),
    )


def key_preservation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the weather join lost any restaurant id.

    Distinct ids of both sides meet in one full outer join, and a single
    aggregate counts ids before, after and lost.
    """
    stages = pipeline.build_from_tables(spark, tables_dir)
    before = stages.geohashed.select("id").where(F.col("id").isNotNull()).distinct().withColumn("_b", F.lit(True))
    after = stages.enriched.select("id").where(F.col("id").isNotNull()).distinct().withColumn("_a", F.lit(True))
    both = before.join(after, "id", "full_outer")
    return both.agg(
        F.count("_b").alias("ids_before"),
        F.count("_a").alias("ids_after"),
        F.count_if(F.col("_b") & F.col("_a").isNull()).alias("ids_lost"),
    ).withColumn("preserved", F.col("ids_lost") == 0)


def grain_uniqueness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the output holds at most one row per (id, wthr_date), nulls as values."""
    e, alike = enriched_by_cells(spark, tables_dir)
    per_key = e.groupBy("id", "wthr_date").agg(F.count(F.lit(1)).alias("n")).join(alike, F.col("id").eqNullSafe(F.col("_id")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return per_key.agg(
        F.sum(F.col("n") * F.col("n_alike")).alias("n_rows"),
        total("n_alike").alias("n_keys"),
        total(F.when(F.col("n") > 1, F.col("n_alike"))).alias("n_repeated_keys"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "n_keys",
        "n_repeated_keys",
        (F.coalesce("n_rows", F.lit(0)) == F.col("n_keys")).alias("unique"),
    )


def preview_enriched_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` output rows by id, wthr_date and then every column, nulls last.

    Every restaurant row gives at least one output row, so only rows with one
    of the first ``n`` ids are joined with weather.  ``orderBy(...).limit(n)``
    plans as a top-k: each task keeps its best ``n`` rows and only those reach
    the final merge.
    """
    stages = pipeline.build_from_tables(spark, tables_dir)
    first = stages.geohashed.select(F.col("id").alias("_id")).orderBy(F.col("_id").asc_nulls_last()).limit(n).distinct()
    sites = materialize(stages.geohashed.join(first, F.col("id").eqNullSafe(F.col("_id")), "left_semi"))
    e = enrich_op(sites, stages.weather_loaded, stages.precision)
    order = ["id", "wthr_date"] + [c for c in ENRICHED_COLUMNS if c not in ("id", "wthr_date")]
    return e.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def enriched_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, weather matches and distinct ids per (year, month, day), null partition included."""
    e, alike = enriched_by_cells(spark, tables_dir)
    per_id = e.groupBy("year", "month", "day", "id").agg(F.count(F.lit(1)).alias("n"), F.count("wthr_lng").alias("m"))
    return per_id.join(alike, F.col("id").eqNullSafe(F.col("_id"))).groupBy("year", "month", "day").agg(
        F.sum(F.col("n") * F.col("n_alike")).alias("n_rows"),
        F.sum(F.col("m") * F.col("n_alike")).alias("n_matched"),
        F.sum(F.when(F.col("id").isNull(), 0).otherwise(F.col("n_alike"))).alias("n_ids"),
    )


def unmatched_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled restaurants that get no weather at all, and why.

    Weather cells are reduced to their distinct set (at most 2**20 at
    precision 4) before the anti join, so the weather is never joined row by
    row.
    """
    g = _geohashed(spark, tables_dir)
    cells = (
        with_cell(weather(spark, tables_dir))
        .select(F.col("geohash").alias("_cell"))
        .where(F.col("_cell").isNotNull())
        .distinct()
    )
    no_hash = g.where(F.col("geohash").isNull()).withColumn("reason", F.lit("no_geohash"))
    no_weather = (
        g.where(F.col("geohash").isNotNull())
        .join(cells, F.col("geohash") == F.col("_cell"), "left_anti")
        .withColumn("reason", F.lit("no_weather_in_cell"))
    )
    return no_hash.unionByName(no_weather)


def restaurants_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids and distinct franchises per non-null geohash cell."""
    g = _geohashed(spark, tables_dir)
    return (
        g.where(F.col("geohash").isNotNull())
        .groupBy("geohash")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            F.count_distinct("franchise_id").alias("n_franchises"),
        )
    )


def fill_default_coordinates(
    spark: SparkSession, tables_dir: str, default_lat: float = 0.0, default_lng: float = 0.0
) -> DataFrame:
    """Cleaned restaurants with null coordinates replaced by defaults, column by column."""
    cleaned = clean_ops.clean_restaurants(restaurants(spark, tables_dir))
    return clean_ops.fill_defaults(cleaned, {"lat": default_lat, "lng": default_lng})


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return; used by tests.
# ---------------------------------------------------------------------------

ENRICHED_ROWS_SQL = _c.with_ctes(
    _c.CLEANED_CTE,
    _c.PARSED_REPLIES_CTE,
    _c.BEST_HITS_CTE,
    _c.BACKFILLED_CTE,
    _c.GEOHASHED_CTE,
    _c.KEPT_WEATHER_CTE,
    body=_c.ENRICHED_SELECT,
)

RESTAURANTS_WITH_GEOHASH_SQL = (
    f"SELECT {_c.RESTAURANT_COLS}, {_gh_sql('lat', 'lng', 4)} AS geohash FROM restaurants"
)

WEATHER_ONE_PER_CELL_DAY_SQL = _c.with_ctes(
    _c.KEPT_WEATHER_CTE, body="SELECT geohash, wthr_date, lat, lng, avg_tmpr_f, avg_tmpr_c FROM kept_weather"
)

# Restaurant rows as delivered (no cleaning or backfill) joined to their cell's weather.
RAW_ENRICHED_ROWS_SQL = _c.with_ctes(
    f"\ngeohashed AS (\n  {RESTAURANTS_WITH_GEOHASH_SQL}\n)",
    _c.KEPT_WEATHER_CTE,
    body=_c.ENRICHED_SELECT,
)


def enriched_rows_sql(weather_where: str | None = None) -> str:
    """Reference SQL of the full job, optionally over weather rows passing ``weather_where``."""
    kept = _c.KEPT_WEATHER_CTE
    if weather_where:
        kept = kept.replace("FROM weather\n", f"FROM weather WHERE {weather_where}\n", 1)
    return _c.with_ctes(
        _c.CLEANED_CTE, _c.PARSED_REPLIES_CTE, _c.BEST_HITS_CTE, _c.BACKFILLED_CTE, _c.GEOHASHED_CTE, kept,
        body=_c.ENRICHED_SELECT,
    )


_WINDOW = "make_date(year, month, day) BETWEEN DATE '2017-09-01' AND DATE '2017-09-07'"
_SEPTEMBER = "make_date(year, month, day) BETWEEN DATE '2017-09-01' AND DATE '2017-09-30'"

ENRICH_DATE_WINDOW_SQL = enriched_rows_sql(_WINDOW)

PARTIAL_RERUN_SQL = f"""
WITH first_run AS ({enriched_rows_sql()}),
second_run AS ({enriched_rows_sql(_SEPTEMBER)})
SELECT * FROM first_run f
WHERE NOT EXISTS (
  SELECT 1 FROM second_run s
  WHERE s.year IS NOT DISTINCT FROM f.year AND s.month IS NOT DISTINCT FROM f.month AND s.day IS NOT DISTINCT FROM f.day
)
UNION ALL SELECT * FROM second_run"""

_GEOHASHED_CTES = [_c.CLEANED_CTE, _c.PARSED_REPLIES_CTE, _c.BEST_HITS_CTE, _c.BACKFILLED_CTE, _c.GEOHASHED_CTE]
_ENRICHED_CTES = _GEOHASHED_CTES + [_c.KEPT_WEATHER_CTE, f"\nenriched AS ({_c.ENRICHED_SELECT})"]

STAGE_ROW_COUNTS_SQL = _c.with_ctes(
    *_ENRICHED_CTES,
    body="""SELECT 'loaded' AS stage, count(*) AS n_rows FROM restaurants
UNION ALL SELECT 'deduplicated', count(*) FROM (SELECT DISTINCT * FROM restaurants)
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'to_geocode', count(*) FROM cleaned WHERE lat IS NULL OR lng IS NULL
UNION ALL SELECT 'backfilled', count(*) FROM backfilled
UNION ALL SELECT 'geohashed', count(*) FROM geohashed
UNION ALL SELECT 'weather_loaded', count(*) FROM weather
UNION ALL SELECT 'weather_deduplicated', count(*) FROM kept_weather
UNION ALL SELECT 'joined', count(*) FROM enriched""",
)

GEOHASH_COVERAGE_SQL = _c.with_ctes(
    *_GEOHASHED_CTES,
    body="SELECT count(geohash) AS n_with, count(*) FILTER (WHERE geohash IS NULL) AS n_without FROM geohashed",
)

KEY_PRESERVATION_SQL = _c.with_ctes(
    *_ENRICHED_CTES,
    body="""SELECT b.n AS ids_before, a.n AS ids_after, l.n AS ids_lost, l.n = 0 AS preserved FROM
  (SELECT count(DISTINCT id) AS n FROM geohashed) b,
  (SELECT count(DISTINCT id) AS n FROM enriched) a,
  (SELECT count(*) AS n FROM (SELECT DISTINCT id FROM geohashed WHERE id IS NOT NULL
                              EXCEPT SELECT DISTINCT id FROM enriched)) l""",
)

GRAIN_UNIQUENESS_SQL = _c.with_ctes(
    *_ENRICHED_CTES,
    body="""SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(*) AS n_keys,
       count(*) FILTER (WHERE n > 1) AS n_repeated_keys, coalesce(sum(n), 0) = count(*) AS "unique"
FROM (SELECT id, wthr_date, count(*) AS n FROM enriched GROUP BY id, wthr_date)""",
)

PREVIEW_SQL = _c.with_ctes(
    *_ENRICHED_CTES,
    body="SELECT * FROM enriched ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in ["id", "wthr_date"] + [c for c in ENRICHED_COLUMNS if c not in ("id", "wthr_date")])
    + " LIMIT 20",
)

PARTITION_COUNTS_SQL = _c.with_ctes(
    *_ENRICHED_CTES,
    body="""SELECT year, month, day, count(*) AS n_rows, count(wthr_lng) AS n_matched, count(DISTINCT id) AS n_ids
FROM enriched GROUP BY year, month, day""",
)

UNMATCHED_SQL = _c.with_ctes(
    *_GEOHASHED_CTES,
    _c.KEPT_WEATHER_CTE,
    body=f"""SELECT {_c.RESTAURANT_COLS}, geohash, 'no_geohash' AS reason FROM geohashed WHERE geohash IS NULL
UNION ALL
SELECT {_c.RESTAURANT_COLS}, geohash, 'no_weather_in_cell' FROM geohashed g
WHERE geohash IS NOT NULL AND NOT EXISTS (SELECT 1 FROM weather_cells w WHERE w.cell = g.geohash)""",
)

RESTAURANTS_PER_CELL_SQL = _c.with_ctes(
    *_GEOHASHED_CTES,
    body="""SELECT geohash, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT franchise_id) AS n_franchises
FROM geohashed WHERE geohash IS NOT NULL GROUP BY geohash""",
)

FILL_DEFAULTS_SQL = _c.with_ctes(
    _c.CLEANED_CTE,
    body="""SELECT id, franchise_id, franchise_name, restaurant_franchise_id, country, city,
       coalesce(lat, 0.0) AS lat, coalesce(lng, 0.0) AS lng FROM cleaned""",
)
