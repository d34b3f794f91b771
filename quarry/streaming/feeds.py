"""Streaming forms of the trade-feed jobs.

Responses arrive as files (one stream source folder). Each micro-batch is
first stored in the raw store, partitioned by day with the batch id
innermost (``date=<d>/epoch=<id>``), so a batch replayed after a failure
replaces its own earlier attempt instead of adding rows twice. The outputs
that group records by minute or hour are then rebuilt for exactly the
minutes or hours the batch touched, from *all* stored raw responses of those
periods, read by pruning the raw store to the touched days and hours, and
written with dynamic partition overwrite: a period that receives records in
several batches ends up with all of them once, and a batch's work does not
grow with the history kept in the raw store. Progress lives in the
checkpoint, so a stopped query resumes with the next unprocessed file.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import trades as T
from quarry.sources.feeds import VENUE_FIELDS
from quarry.sources.sinks import write_partitions

RESPONSE_SCHEMA = "venue string, fetched_at timestamp, landed_at timestamp, status int, body string"


def response_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Responses read as a stream from Parquet files under ``source`` (oldest files first).

    The session clock is pinned to UTC, in which all feed periods are defined.
    """
    T.in_utc(spark)
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


RAW_LAYOUT = ["date", "epoch"]


def store_epoch(batch: DataFrame, root: str, epoch_id: int) -> DataFrame:
    """Store one micro-batch under ``root/date=<d>/epoch=<id>`` and return it as stored.

    Dynamic partition overwrite replaces only this epoch's folders, so a batch
    replayed after a failure replaces its own earlier attempt instead of adding
    rows twice; other epochs are untouched. Rows are sorted by hour inside
    each file, so Parquet statistics skip other hours of the day on read.
    """
    hour = T.hour_of(F.col("fetched_at"))
    labelled = batch.select(
        "*",
        F.date_format(hour, T.HOUR_LABEL).alias("hour"),
        F.date_format(hour, "yyyyMMdd").alias("date"),
        F.lit(epoch_id).cast("bigint").alias("epoch"),
    )
    write_partitions(labelled, root, RAW_LAYOUT, sort_within=["hour"])
    return stored_raw(batch.sparkSession, root, epoch=epoch_id)


def stored_raw(spark: SparkSession, root: str, hours: list[str] | None = None, epoch: int | None = None) -> DataFrame:
    """Stored responses with their ``hour`` label, optionally only some hours or one epoch.

    Hour labels prune the day folders first, then row groups by statistics.
    """
    df = spark.read.schema(RESPONSE_SCHEMA + ", hour string, date string, epoch bigint").option("basePath", root).parquet(root)
    if hours is not None:
        df = df.where(F.col("date").isin(sorted({h[:8] for h in hours})) & F.col("hour").isin(hours))
    if epoch is not None:
        df = df.where(F.col("epoch") == epoch)
    return df.drop("date")


def _touched_hours(this: DataFrame) -> list[str]:
    """Hour labels present in one micro-batch: a handful of values, bounded by the batch's time span."""
    return [r.hour for r in this.select("hour").distinct().collect()]


def _of_touched_hours(this: DataFrame, raw_root: str) -> DataFrame:
    """All stored responses of the venues and hours that one stored micro-batch touches."""
    touched = this.select("venue", "hour").distinct()
    candidates = stored_raw(this.sparkSession, raw_root, hours=_touched_hours(this))
    return candidates.join(touched, ["venue", "hour"], "left_semi").drop("hour", "epoch")


def _write_hours(records: DataFrame, hourly_root: str) -> None:
    """Replace the hours of ``records`` in the hourly store."""
    rows = records.select("venue", F.date_format("hour", T.HOUR_LABEL).alias("hour"), *T.TRADE_COLUMNS)
    write_partitions(rows, hourly_root, ["venue", "hour"])


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- Minute landing ------------------------------------------------------

def land_minutes_stream(stream: DataFrame, raw_root: str, landing_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Land every venue's records as CSV per minute, rebuilding each minute a batch touches.

    The responses of these minutes are read and matched once and kept on the executors' disks until
    every venue has landed, since each venue's files are a write of their own.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        this = store_epoch(batch, raw_root, epoch_id)
        touched = this.select("venue", "hour", T.minute_of(F.col("fetched_at")).alias("_m")).distinct().persist()
        try:
            candidates = stored_raw(batch.sparkSession, raw_root, hours=_touched_hours(touched))
            affected = candidates.join(
                touched, (candidates.venue == touched.venue) & (T.minute_of(candidates.fetched_at) == touched._m), "left_semi"
            ).drop("hour", "epoch").persist(StorageLevel.DISK_ONLY)
            try:
                T.land_raw(affected, landing_root)
            finally:
                affected.unpersist()
        finally:
            touched.unpersist()

    return _run(stream, handle, checkpoint, available_now)


# --- Hourly compaction ---------------------------------------------------

def compact_hours_stream(stream: DataFrame, raw_root: str, hourly_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Publish normalized trades per venue and hour, rebuilding each hour a batch touches."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        this = store_epoch(batch, raw_root, epoch_id)
        _write_hours(T.normalized_records(_of_touched_hours(this, raw_root)), hourly_root)

    return _run(stream, handle, checkpoint, available_now)


# --- Late routing --------------------------------------------------------

def route_late_stream(stream: DataFrame, raw_root: str, hourly_root: str, late_root: str, checkpoint: str,
                      grace_minutes: int = 60, available_now: bool = True) -> StreamingQuery:
    """Publish on-time records in the hourly store and late ones under ``late_root``.

    The hourly store has the layout of :func:`compact_hours_stream`; hours that a batch
    touches are rebuilt from all their on-time responses. Late records go to one
    folder per batch. So nothing is dropped and a replayed batch adds nothing twice.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        this = store_epoch(batch, raw_root, epoch_id)
        hours = T.late_records(_of_touched_hours(this, raw_root), grace_minutes)
        _write_hours(hours.where(~F.col("late")), hourly_root)
        late = T.late_records(this.drop("hour", "epoch"), grace_minutes).where("late")
        late.write.mode("overwrite").parquet(f"{late_root}/epoch={epoch_id}")

    return _run(stream, handle, checkpoint, available_now)


def routed_records(spark: SparkSession, hourly_root: str, late_root: str) -> DataFrame:
    """Both stores read back: ``venue, hour, time, ID, price, amount, type, late``."""
    schema = "venue string, hour timestamp, time timestamp, ID string, price double, amount double, type string, late boolean, epoch bigint"
    late = spark.read.schema(schema).parquet(late_root).drop("epoch")
    return T.read_compacted(spark, hourly_root).withColumn("late", F.lit(False)).unionByName(late)


__all__ = [
    "VENUE_FIELDS",
    "compact_hours_stream",
    "land_minutes_stream",
    "response_stream",
    "route_late_stream",
    "routed_records",
]
