"""Streaming jobs over small files written one run after another."""

from __future__ import annotations

import datetime

from geoenrich.operators.weather import in_folder_window
from geoenrich.schemas import GEOCODE_REPLY_SCHEMA, WEATHER_SCHEMA
from geoenrich.operators.enrich import add_geohash
from geoenrich.streaming.geocode_cache import GeocodeCacheJob


def append(spark, folder, schema, rows):
    filled = [tuple(row.get(name) for name in schema.fieldNames()) for row in rows]
    spark.createDataFrame(filled, schema).coalesce(1).write.mode("append").parquet(folder)


def reading(day, lat=52.0, lng=4.0, **changes):
    row = {"lat": lat, "lng": lng, "avg_tmpr_f": 50.0, "avg_tmpr_c": 10.0, "wthr_date": f"2017-08-{day:02d}", "year": 2017, "month": 8, "day": day}
    return row | changes


def test_cache_keeps_replies_that_arrive_late_and_survives_an_idle_restart(spark, tmp_path):
    source, work = str(tmp_path / "replies"), str(tmp_path / "work")
    for request_id, hour in ((2, 12), (1, 9)):  # the earlier reply of the day comes second
        reply = {"request_id": request_id, "address": "A", "requested_at": datetime.datetime(2017, 8, 1, hour), "http_status": 500}
        append(spark, source, GEOCODE_REPLY_SCHEMA, [reply])
        last = GeocodeCacheJob(source, work).run(spark)
    assert last == 1
    job = GeocodeCacheJob(source, work)
    (row,) = job.result(spark, job.run(spark)).collect()
    assert (row.n_requests, row.last_requested_at.hour) == (2, 12)


def test_date_window_reaches_the_scan(spark, tmp_path, capsys):
    folder = str(tmp_path / "weather")
    append(spark, folder, WEATHER_SCHEMA, [reading(day) for day in range(1, 20)])
    window = spark.read.parquet(folder).where(in_folder_window("2017-08-05", "2017-08-07"))
    assert sorted(r.day for r in window.collect()) == [5, 6, 7]
    window.explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert all(f"({name}," in pushed for name in ("year", "month", "day"))
