"""Structured Streaming jobs over the trip feed.

The feed arrives as Parquet files in arrival (``received_at``) order. Each job reads it with
``readStream``, keeps its state in Spark's state store under a checkpoint folder, and runs with
``availableNow`` so a call processes everything that has arrived and stops; calling again after
a stop (or a crash) resumes from the checkpoint without reprocessing or skipping a file.

- :func:`ingest_trip_versions` keeps every distinct record version exactly once (exact
  repeats dropped by streaming deduplication on ``(trip_id, received_at)``) in a Parquet table
  written by the exactly-once file sink; :func:`latest_trips` resolves it to the latest version
  per trip.
- :func:`start_trip_merge` adds daily arrival batches to a trip table without any state: the sink
  records the batches that are in, and :func:`latest_trips` lets later versions replace earlier ones.
- :func:`stream_monthly_revenue` keeps the ``(month, bike_type)`` trip counts as streaming
  state and rewrites the small revenue table after every micro-batch.
- :func:`stream_threshold_alerts` keeps ``(month, bike_type, date)`` counts as state, re-evaluates
  the alert rules after every micro-batch and logs alerts raised and cleared.
- :func:`stream_daily_departures` keeps each trip's latest version as state and publishes the
  trips that a micro-batch changed; :func:`current_departures` counts the latest of each.

No record is ever too late: corrections and backfilled files count whenever they arrive. So the
two per-trip states hold an entry for every record version or trip and grow with the feed. They
are spread over the shuffle partitions and lie on the executors' disks, in Spark's RocksDB state
store, unless the session names another (see :data:`TRIP_STATE`). The monthly
aggregates are bounded by months x types (x dates), independent of the number of trips.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from spokeshare.functions.calendar import month_start, trip_date
from spokeshare.operators.dedupe import latest_per_key
from spokeshare.plans.economics import evaluate_rules, monthly_metric_values, revenue_shares
from spokeshare.sources.tables import TRIPS_SCHEMA

#: The file source skips files whose modification time is this far behind the newest it has read.
#: The default of a week would lose backfills.
OLDEST_FILE = "36500d"

STATE_STORE = "spark.sql.streaming.stateStore"
#: Settings for state that grows with the feed. Spark's default store holds all of it in the heap; this
#: one keeps it on disk behind small write buffers, and saves only the changes of each micro-batch.
TRIP_STATE = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.writeBufferSizeMB": "16",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """The trip feed as a stream of typed rows, oldest files first."""
    reader = spark.readStream.schema(TRIPS_SCHEMA).option("maxFileAge", OLDEST_FILE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).select(*TRIPS_SCHEMA.fieldNames())


def _run(writer, name: str, settings: dict[str, str] | None = None) -> None:
    """Run to the end of what has arrived, with `settings` where the session has none of its own."""
    conf = SparkSession.active().conf
    added = {k: v for k, v in (settings or {}).items() if conf.get(k, None) is None}
    for key, value in added.items():
        conf.set(key, value)
    try:
        q = writer.trigger(availableNow=True).queryName(name).start()
    finally:  # a query keeps the settings that it started with
        for key in added:
            conf.unset(key)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def ingest_trip_versions(
    spark: SparkSession, source_dir: str, versions_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = 1,
) -> None:
    """Append every new distinct record version of the feed to ``versions_dir`` exactly once."""
    versions = read_feed(spark, source_dir, files_per_batch).dropDuplicates(["trip_id", "received_at"])
    writer = (
        versions.writeStream.format("parquet")
        .outputMode("append")
        .option("path", versions_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    _run(writer, "trip_versions", TRIP_STATE)


def start_trip_merge(
    spark: SparkSession, batches_dir: str, table_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Start adding all batches that have arrived to the trip table in ``table_dir``; await the result.

    It may be stopped at any point, also within a batch. The next start goes on with the first batch
    that is not recorded as complete, and readers never see files of an incomplete one. Read the table
    with :func:`latest_trips`: a trip's later ``received_at`` wins, older or equal records change nothing.
    """
    writer = (
        read_feed(spark, batches_dir, files_per_batch)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return writer.trigger(availableNow=True).queryName("trip_merge").start()


def latest_trips(spark: SparkSession, versions_dir: str) -> DataFrame:
    """The deduplicated trip table: the latest stored version of every trip id."""
    return latest_per_key(spark.read.parquet(versions_dir), ["trip_id"], "received_at")


def daily_departures(trips: DataFrame) -> DataFrame:
    """Departures per (date, start station, bike type) over trips with a start time."""
    return (
        trips.where(F.col("trip_start_time").isNotNull())
        .groupBy(trip_date().alias("trip_date"), "start_station_id", "bike_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def stream_monthly_revenue(
    spark: SparkSession, source_dir: str, bike_types: DataFrame, result_dir: str,
    checkpoint_dir: str, files_per_batch: int | None = 1,
) -> None:
    """Keep monthly revenue per listed bike type current while the feed streams in.

    Repeats count, as in the batch analysis. Counts live in the state store (complete mode, a
    bounded months x types table), and each micro-batch rewrites ``result_dir``.
    """
    listed = bike_types.select("bike_type")
    counts = (
        read_feed(spark, source_dir, files_per_batch)
        .join(listed, "bike_type")
        .groupBy(month_start().alias("month"), "bike_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        revenue_shares(batch, bike_types).write.mode("overwrite").parquet(result_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    _run(writer, "monthly_revenue")


def stream_threshold_alerts(
    spark: SparkSession, source_dir: str, bike_types: DataFrame, alert_rules: DataFrame,
    result_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1,
) -> None:
    """Re-evaluate monthly alert rules after every micro-batch of the feed.

    ``result_dir/snapshots/batch_id=N`` holds the breaching ``(month, rule)`` rows after batch N,
    and ``result_dir/published/batch_id=N`` one row to say so, since a batch may leave no alert;
    ``result_dir/changes/batch_id=N`` records the alerts raised or cleared by batch ``N``
    (rewritten idempotently if a batch is replayed after a failure).
    """
    mtd = (
        read_feed(spark, source_dir, files_per_batch)
        .where(F.col("trip_start_time").isNotNull())
        .groupBy(month_start().alias("month"), "bike_type", trip_date().alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        batch = batch.persist()
        try:
            values = monthly_metric_values(batch, bike_types)
            alerts = evaluate_rules(values, batch.select("month").distinct(), alert_rules)
            alerts = alerts.where("breached").drop("breached").persist()
            try:
                alerts.write.mode("overwrite").parquet(_snapshot(result_dir, batch_id))
                previous = _snapshot_or_empty(spark_, result_dir, batch_id - 1, alerts)
                keys = ["month", "rule_id"]
                raised = alerts.join(previous.select(*keys), keys, "left_anti").withColumn(
                    "change", F.lit("raised")
                )
                cleared = previous.join(alerts.select(*keys), keys, "left_anti").withColumn(
                    "change", F.lit("cleared")
                )
                raised.unionByName(cleared).write.mode("overwrite").parquet(
                    os.path.join(result_dir, "changes", f"batch_id={batch_id}")
                )
                spark_.range(1).write.mode("overwrite").parquet(
                    os.path.join(result_dir, "published", f"batch_id={batch_id}")
                )
            finally:
                alerts.unpersist()
        finally:
            batch.unpersist()

    writer = (
        mtd.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    _run(writer, "threshold_alerts")


def _snapshot(result_dir: str, batch_id: int) -> str:
    return os.path.join(result_dir, "snapshots", f"batch_id={batch_id}")


def _snapshot_or_empty(spark: SparkSession, result_dir: str, batch_id: int, like: DataFrame):
    if batch_id < 0:
        return spark.createDataFrame([], like.schema)
    try:
        return spark.read.schema(like.schema).parquet(_snapshot(result_dir, batch_id))
    except AnalysisException:
        return spark.createDataFrame([], like.schema)


def current_alerts(spark: SparkSession, result_dir: str) -> DataFrame:
    """The breaching ``(month, rule)`` rows after the most recent micro-batch; none if it cleared all."""
    published = spark.read.parquet(os.path.join(result_dir, "published"))
    last = published.agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(_snapshot(result_dir, last))


def stream_daily_departures(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = 1,
) -> None:
    """Keep the latest version of every trip as state and publish the trips that change.

    Each micro-batch writes the current version of the trips it touched to
    ``result_dir/trips/batch_id=N`` (rewritten idempotently on replay), so its cost follows the
    batch and not the feed so far.
    """
    version = F.struct("trip_start_time", "start_station_id", "bike_type")
    latest = (
        read_feed(spark, source_dir, files_per_batch)
        .groupBy("trip_id")
        .agg(F.max_by(version, "received_at").alias("version"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = os.path.join(result_dir, "trips", f"batch_id={batch_id}")
        batch.select("trip_id", "version.*").write.mode("overwrite").parquet(changed)

    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    _run(writer, "daily_departures", TRIP_STATE)


def current_departures(spark: SparkSession, result_dir: str) -> DataFrame:
    """Daily departures after the most recent micro-batch, each trip in its latest version."""
    trips = spark.read.parquet(os.path.join(result_dir, "trips"))
    version = F.struct("trip_start_time", "start_station_id", "bike_type")
    latest = trips.groupBy("trip_id").agg(F.max_by(version, "batch_id").alias("version"))
    return daily_departures(latest.select("version.*"))
