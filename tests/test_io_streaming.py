"""CSV round trips, a batch merge with a stop and restart, and streaming jobs on a small feed."""

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spokeshare.plans import economics, quality
from spokeshare.sources.csv import read_stations_csv, read_trips_csv, write_csv
from spokeshare.sources.tables import MissingColumnError
from spokeshare.streaming import feed
from tests import fixtures as fx

T = dt.datetime


def _feed_rows():
    # Made-up feed: a correction, an exact repeat, a late arrival and odd text.
    return [
        (T(2025, 6, 1, 8, 0, 0, 123456), 10.0, 1, "classic", "Annual Member", 1, T(2025, 6, 1, 9)),
        (T(2025, 6, 1, 8, 0, 0, 123456), 12.5, 1, "classic", "Annual Member", 1, T(2025, 6, 3, 9)),
        (T(2025, 6, 2, 8), 7.0, 2, " Electric", 'says "hi", ok', 2, T(2025, 6, 2, 9)),
        (T(2025, 6, 2, 8), 7.0, 2, " Electric", 'says "hi", ok', 2, T(2025, 6, 2, 9)),
        (T(2025, 6, 2, 9), 3.0, None, "NA", "line\nbreak", 3, T(2025, 7, 20, 9)),
        (None, None, 1, None, None, 4, T(2025, 6, 4, 9)),
    ]


def test_trips_csv_round_trip(spark, scratch):
    trips = fx.trips(spark, _feed_rows())
    path = os.path.join(scratch, "trips_csv")
    shuffled = trips.select(*reversed(trips.columns)).withColumn("extra", F.lit("x"))
    write_csv(shuffled, path)
    back = read_trips_csv(spark, path)
    assert back.columns == trips.columns
    assert sorted(back.collect(), key=repr) == sorted(trips.collect(), key=repr)


def test_trips_csv_files_without_line_breaks_are_split_among_tasks(spark, scratch):
    # Made-up trips: one file of 200 plain lines, and one in which fields hold breaks of both kinds.
    day = T(2025, 6, 1)
    plain = fx.trips(spark, [(day, 1.0, 1, 'a "b", c', " Casual ", i, day) for i in range(200)])
    broken = fx.trips(spark, [(day, 1.0, 1, "line\nbreak", "one\rreturn", 200 + i, day) for i in range(3)])
    path = os.path.join(scratch, "split files")
    for name, trips in (("plain", plain), ("broken", broken)):
        write_csv(trips, os.path.join(path, name), files=1)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        assert read_trips_csv(spark, os.path.join(path, "plain")).rdd.getNumPartitions() > 2
        both = read_trips_csv(spark, os.path.join(path, "*")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(both, key=repr) == sorted(plain.union(broken).collect(), key=repr)


def test_stations_csv_booleans_and_missing_column(spark, scratch):
    path = os.path.join(scratch, "stations.csv")
    with open(path, "w") as f:
        f.write('ward,has_charging,station_id,area_type,station_name\n')
        f.write('"O\'Neil, East",True,1,urban," King St & 1st "\n')
        f.write('Ward 2,false,2,,\n')
        f.write('Ward 3,,3,suburban,plain\n')
    rows = {r.station_id: r for r in read_stations_csv(spark, path).collect()}
    assert rows[1].ward == "O'Neil, East" and rows[1].station_name == " King St & 1st "
    assert (rows[1].has_charging, rows[2].has_charging, rows[3].has_charging) == (True, False, None)
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as f:
        f.write("station_id,ward\n1,W\n")
    with pytest.raises(MissingColumnError):
        read_stations_csv(spark, bad)


@pytest.mark.parametrize("run", [feed.ingest_trip_versions, feed.stream_daily_departures])
def test_state_per_trip_lies_on_disk(spark, scratch, run):
    source, checkpoint = os.path.join(scratch, "feed"), os.path.join(scratch, "checkpoint")
    fx.trips(spark, _feed_rows()).write.parquet(source)
    provider = f"{feed.STATE_STORE}.providerClass"
    before = spark.conf.get(provider, None)
    run(spark, source, os.path.join(scratch, "out"), checkpoint)
    assert glob.glob(os.path.join(checkpoint.replace("file:", ""), "state", "0", "*", "*.changelog"))
    assert spark.conf.get(provider, None) == before


def test_merge_goes_on_after_a_stop_within_a_batch(spark, scratch):
    trips = fx.trips(spark, _feed_rows())
    days = sorted(r.d for r in trips.select(F.to_date("received_at").alias("d")).distinct().collect())
    src, table, ckpt = (os.path.join(scratch, n) for n in ("src", "table", "ckpt"))
    _write_feed(spark, trips, src, days)
    # The third day's file is cut short for the test, so its batch stops after the day before is read.
    third = sorted(glob.glob(os.path.join(src, "*", "*.parquet")), key=os.path.getmtime)[2]
    arrived = os.path.getmtime(third)
    with open(third, "rb") as f:
        whole = f.read()
    with open(third, "wb") as f:
        f.write(whole[:100])
    os.utime(third, (arrived, arrived))
    with pytest.raises(StreamingQueryException):
        feed.start_trip_merge(spark, src, table, ckpt, 2).awaitTermination()
    early = trips.where(F.to_date("received_at") <= F.lit(days[1]))
    assert sorted(feed.latest_trips(spark, table).collect()) == sorted(quality.dedupe_trips(early).collect())
    with open(third, "wb") as f:
        f.write(whole)
    for _ in range(2):  # the second start finds nothing to do
        feed.start_trip_merge(spark, src, table, ckpt, 2).awaitTermination()
        assert spark.read.parquet(table).count() == trips.count()
    assert sorted(feed.latest_trips(spark, table).collect()) == sorted(quality.dedupe_trips(trips).collect())


def _write_feed(spark, trips, src, days, first=0):
    for i, d in enumerate(days, start=first):
        part = trips.where(F.to_date("received_at") == F.lit(d))
        out = os.path.join(src, f"day={i:03d}")
        part.coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            os.utime(os.path.join(out, f), (1_700_000_000 + i, 1_700_000_000 + i))


def test_stream_versions_and_restart(spark, scratch):
    trips = fx.trips(spark, _feed_rows())
    days = sorted(r.d for r in trips.select(F.to_date("received_at").alias("d")).distinct().collect())
    src, versions, ckpt = (os.path.join(scratch, n) for n in ("src", "versions", "ckpt"))
    _write_feed(spark, trips, src, days[:2])
    feed.ingest_trip_versions(spark, src, versions, ckpt)
    _write_feed(spark, trips, src, days[2:], first=2)
    feed.ingest_trip_versions(spark, src, versions, ckpt)
    stored = spark.read.parquet(versions)
    assert stored.count() == 5  # one exact repeat dropped, both versions of trip 1 kept
    assert sorted(feed.latest_trips(spark, versions).collect()) == sorted(quality.dedupe_trips(trips).collect())


def test_stream_monthly_revenue_matches_batch(spark, scratch):
    trips = fx.trips(spark, [(T(2025, 6 + i % 3, 1 + i % 27), 5.0, 1, ("classic", "electric", "x")[i % 3], "Casual",
                              i, T(2025, 6, 1) + dt.timedelta(days=i)) for i in range(60)])
    bt = fx.bike_types(spark)
    days = sorted(r.d for r in trips.select(F.to_date("received_at").alias("d")).distinct().collect())
    src = os.path.join(scratch, "src")
    _write_feed(spark, trips, src, days)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    feed.stream_monthly_revenue(spark, src, bt, out, ckpt, files_per_batch=7)
    got = sorted(spark.read.parquet(out).collect())
    assert got == sorted(economics.monthly_revenue_share(trips, bt).collect())


def test_stream_alerts_match_batch(spark, scratch):
    trips = fx.trips(spark, [(T(2025, 6 + i % 2, 1 + i % 20), 5.0, 1, ("classic", "electric")[i % 2], "Casual",
                              i, T(2025, 6, 1) + dt.timedelta(days=i)) for i in range(40)])
    bt = fx.bike_types(spark, 1, 1)
    rules = spark.createDataFrame(
        [(1, "electric", "trips_per_bike_per_day", "below", 1.5), (2, "classic", "revenue_per_trip", "above", 1.0),
         (3, "electric", "dock_cost", "above", 9000.0)],
        "rule_id int, bike_type string, metric string, direction string, threshold double")
    days = sorted(r.d for r in trips.select(F.to_date("received_at").alias("d")).distinct().collect())
    src = os.path.join(scratch, "src")
    _write_feed(spark, trips, src, days)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    feed.stream_threshold_alerts(spark, src, bt, rules, out, ckpt, files_per_batch=10)
    got = sorted(tuple(r) for r in feed.current_alerts(spark, out).collect())
    want = sorted(tuple(r)[:-1] for r in economics.monthly_threshold_monitor(trips, bt, rules).collect() if r.breached)
    assert got == want and len(want) > 0
    changes = spark.read.parquet(os.path.join(out, "changes"))
    assert changes.where(F.col("change") == "raised").count() >= len(want)


def test_script_report_job_writes_readable_csv(spark, sf001, scratch):
    from spokeshare import jobs
    from spokeshare.plans import report
    from spokeshare.sources.csv import CSV_OPTIONS

    out = os.path.join(scratch, "report")
    counts = {r.output_name: r.rows for r in report.script_report_job(spark, sf001, out).collect()}
    assert set(counts) == {"utilization_by_bike_type", "unit_economics", "adoption_by_user_type",
                           "ebike_share_by_ward", "scenario_comparison", "trip_characteristics"}
    back = spark.read.options(**CSV_OPTIONS).csv(os.path.join(out, "scenario_comparison"))
    want = jobs.scenario_comparison(spark, sf001)
    assert back.count() == counts["scenario_comparison"] == want.count()
    notes = {r.scenario_id: r.notes for r in back.collect()}
    assert sorted(notes.items(), key=repr) == sorted(
        ((str(r.scenario_id), r.notes) for r in want.collect()), key=repr)
    again = {r.output_name: r.rows for r in report.script_report_job(spark, sf001, out).collect()}
    assert again == counts


def test_missing_input_fails_before_writing(spark, scratch):
    from spokeshare.plans import report

    out = os.path.join(scratch, "report")
    with pytest.raises(Exception):
        report.script_report_job(spark, os.path.join(scratch, "no-such-folder"), out)
    assert not os.path.exists(out)


def test_stream_daily_departures_retracts_corrections(spark, scratch):
    rows = _feed_rows() + [
        # Made-up correction that moves trip 2 to another station and type.
        (T(2025, 6, 2, 8), 7.5, 5, "classic", "Casual", 2, T(2025, 6, 6, 9)),
    ]
    trips = fx.trips(spark, rows)
    days = sorted(r.d for r in trips.select(F.to_date("received_at").alias("d")).distinct().collect())
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    _write_feed(spark, trips, src, days[:3])
    feed.stream_daily_departures(spark, src, out, ckpt)
    _write_feed(spark, trips, src, days[3:], first=3)
    feed.stream_daily_departures(spark, src, out, ckpt)
    got = sorted((tuple(r) for r in feed.current_departures(spark, out).collect()), key=repr)
    want = sorted((tuple(r) for r in feed.daily_departures(quality.dedupe_trips(trips)).collect()), key=repr)
    assert got == want
