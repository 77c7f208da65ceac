"""The ride stream consumer: topic records to flat, enriched and aggregated tables.

Queries (each named, each with its own checkpoint under ``root/checkpoints``):

* ``rides_ingest``   - decode the ride topic; per micro-batch write the flat rides
  table, the quarantine of undecodable records and the enriched rides table
  (the venue table is re-read for every micro-batch, so new venues apply at once).
  Each batch writes to its own ``batch_id=N`` folder with overwrite, so a batch
  replayed after a failure replaces its own output instead of duplicating it.
* ``specials_ingest`` - flatten the special event feed to the venue table.
* ``special_messages_ingest`` - decode the special event topic to the venue table, with a quarantine of its own.
* ``user_vectors``   - 10-second user windows with a 20-second watermark, appended
  to a Parquet table by the exactly-once file sink.

``availableNow`` triggers give a backfill that stops once it has caught up.  A
backfill of user windows ends with one row from the far future, which closes the
windows that the last events left open.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Condition

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from ridepulse.operators.specials import flatten_specials
from ridepulse.operators.venues import enrich_ride_events
from ridepulse.session import ensure_checkpoint_dir
from ridepulse.sources.avro import COORDINATES, FLAT_RIDE, FLAT_SPECIAL, decode_ride_messages, decode_special_messages
from ridepulse.sources.kafka import parquet_stream
from ridepulse.sources.schemas import SPECIAL_EVENT
from ridepulse.sources.sinks import make_folder, snapshot_versions
from ridepulse.sources.tables import expand_paths
from ridepulse.streaming.vectors import VECTOR_COLUMNS, merge_latest, user_vectors
from ridepulse.streaming.windows import DEFAULT_WATERMARK

QUARANTINE_COLUMNS = ["partition", "offset", "broker_timestamp", "raw_value", "decode_error"]


@dataclass
class ConsumerPaths:
    root: str
    rides: str = field(init=False)
    quarantine: str = field(init=False)
    enriched: str = field(init=False)
    specials: str = field(init=False)
    special_quarantine: str = field(init=False)
    vectors: str = field(init=False)
    latest: str = field(init=False)
    closing: str = field(init=False)

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.rides, self.quarantine, self.enriched = f"{r}/rides", f"{r}/quarantine", f"{r}/enriched"
        self.specials, self.special_quarantine = f"{r}/special_events", f"{r}/special_quarantine"
        self.vectors, self.latest, self.closing = f"{r}/user_vectors", f"{r}/latest_user_vectors", f"{r}/closing"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


LOG = logging.getLogger(__name__)


def good_rows(decoded: DataFrame, flat: T.StructType = FLAT_RIDE) -> DataFrame:
    return decoded.where(F.col("decode_error").isNull()).select(*flat.fieldNames())


def quarantined(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("decode_error").isNotNull()).select(*QUARANTINE_COLUMNS)


def nest_rides(flat: DataFrame) -> DataFrame:
    """Flat rides with the nested columns that the ride operators read: both places and the distance."""
    place = lambda end: F.struct(F.col(f"{end}_latitude").alias("latitude"), F.col(f"{end}_longitude").alias("longitude"))
    return flat.select("event_id", "ride_id", "user_id", "timestamp", place("pickup").alias("pickup_location"),
                       place("dropoff").alias("dropoff_location"), F.struct("distance_km").alias("ride_details"))


def enrich_flat(flat: DataFrame, specials: DataFrame) -> DataFrame:
    return enrich_ride_events(nest_rides(flat), specials)


def _ingest_batch(spark: SparkSession, paths: ConsumerPaths, specials_source: str | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good = good_rows(batch)
            good.write.mode("overwrite").parquet(f"{paths.rides}/batch_id={batch_id}")
            quarantined(batch).write.mode("overwrite").parquet(f"{paths.quarantine}/batch_id={batch_id}")
            if specials_source is not None:
                specials = spark.read.schema(SPECIAL_EVENT).parquet(specials_source)
                enrich_flat(good, specials).write.mode("overwrite").parquet(
                    f"{paths.enriched}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def start_rides_ingest(messages: DataFrame, paths: ConsumerPaths, specials_source: str | None = None,
                       available_now: bool = True, processing_time: str = "20 seconds",
                       name: str = "rides_ingest") -> StreamingQuery:
    """Decode topic records and write flat rides, quarantine and (optionally) enriched rides."""
    spark = messages.sparkSession
    decoded = decode_ride_messages(messages)
    w = decoded.writeStream.queryName(name).option("checkpointLocation", paths.checkpoint(name))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.foreachBatch(_ingest_batch(spark, paths, specials_source)).start()


def start_special_messages_ingest(messages: DataFrame, paths: ConsumerPaths, available_now: bool = True,
                                  name: str = "special_messages_ingest") -> StreamingQuery:
    """Decode the special event topic and write the flat venue events and the quarantine."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good_rows(batch, FLAT_SPECIAL).write.mode("overwrite").parquet(f"{paths.specials}/batch_id={batch_id}")
            quarantined(batch).write.mode("overwrite").parquet(f"{paths.special_quarantine}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    w = decode_special_messages(messages).writeStream.queryName(name).option("checkpointLocation", paths.checkpoint(name))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="20 seconds")
    return w.foreachBatch(write).start()


def start_enrichment(events: DataFrame, specials: DataFrame, paths: ConsumerPaths, watermark: str = DEFAULT_WATERMARK,
                     available_now: bool = True, name: str = "rides_enrichment") -> StreamingQuery:
    """Add calendar parts and the venue relation to a stream of ride events and write the enriched table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        enrich_ride_events(batch, specials).write.mode("overwrite").parquet(f"{paths.enriched}/batch_id={batch_id}")

    w = events.withWatermark("timestamp", watermark).writeStream.queryName(name).option("checkpointLocation", paths.checkpoint(name))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="20 seconds")
    return w.foreachBatch(write).start()


def start_specials_ingest(spark: SparkSession, specials_source: str, paths: ConsumerPaths,
                          available_now: bool = True, name: str = "specials_ingest") -> StreamingQuery:
    """Flatten the special event feed into the venue event table (file sink, exactly once)."""
    feed = parquet_stream(spark, specials_source, SPECIAL_EVENT)
    w = (flatten_specials(feed).writeStream.queryName(name).format("parquet")
         .option("path", paths.specials).option("checkpointLocation", paths.checkpoint(name)).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="20 seconds")
    return w.start()


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large aggregation state in RocksDB (off-heap, spill-friendly) unless a provider is chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


class LateRows(StreamingQueryListener):
    """Adds up the rows that stateful operators dropped as late, over every progress report of every query."""

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()
        self.ended: set[str] = set()
        self.change = Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        with self.change:
            self.dropped[str(event.progress.id)] += sum(int(o.numRowsDroppedByWatermark) for o in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self.change:
            self.ended.add(str(event.runId))
            self.change.notify_all()

    def of(self, query: StreamingQuery, timeout: float = 60) -> int:
        """Late rows of a query that has ended, over all its runs since this listener was added."""
        with self.change:
            if not self.change.wait_for(lambda: str(query.runId) in self.ended, timeout):
                raise TimeoutError(f"no report on the end of query {query.name}")
            return self.dropped[str(query.id)]


@contextmanager
def late_rows(spark: SparkSession) -> Iterator[LateRows]:
    """Count late rows of the queries that run meanwhile."""
    listener = LateRows()
    spark.streams.addListener(listener)
    try:
        yield listener
    finally:
        spark.streams.removeListener(listener)


def start_user_vectors(events: DataFrame, users_static: DataFrame, paths: ConsumerPaths,
                       watermark: str = DEFAULT_WATERMARK, available_now: bool = True,
                       name: str = "user_vectors") -> StreamingQuery:
    """Append closed user windows of a stream of ride events to the user vectors table."""
    use_rocksdb_state(events.sparkSession)
    w = (user_vectors(events, users_static, watermark=watermark).writeStream.queryName(name).format("parquet").option("path", paths.vectors)
         .option("checkpointLocation", paths.checkpoint(name)).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_latest_vectors(events: DataFrame, users_static: DataFrame, paths: ConsumerPaths, watermark: str = DEFAULT_WATERMARK,
                         available_now: bool = True, name: str = "latest_user_vectors") -> StreamingQuery:
    """Merge closed user windows into the snapshot that keeps each user's latest one.

    Every micro-batch makes a new version of the snapshot, which carries the batch's number; a batch that is replayed
    finds its version and changes nothing.  Readers see a version once it is complete, and older ones stay until the
    owner of the table deletes them.
    """
    spark = events.sparkSession
    use_rocksdb_state(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, paths.latest)

    w = (user_vectors(events, users_static, watermark=watermark).writeStream.queryName(name)
         .option("checkpointLocation", paths.checkpoint(name)).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.foreachBatch(write).start()


def merge_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Merge the windows of one micro-batch into the snapshot at ``root``, unless it has them."""
    spark, number = batch.sparkSession, f"version={batch_id:015d}"
    versions = snapshot_versions(spark, root)
    if versions and versions[-1].rsplit("/", 1)[-1] >= number:
        return
    before = spark.read.parquet(versions[-1]) if versions else None
    merge_latest(before, batch).write.parquet(f"{root}/{number}")


def backfill_windows(start, events: DataFrame, users_static: DataFrame, paths: ConsumerPaths, watermark: str = DEFAULT_WATERMARK) -> int:
    """Run ``start_user_vectors`` or ``start_latest_vectors`` over all that ``events`` has, close every window, and return the late rows.

    Append mode gives out a window once a later event has closed it.  The first run reads the events, the second one a
    single row of the far future, so this is for histories that have ended.
    """
    spark = events.sparkSession
    make_folder(spark, paths.closing)
    ending = spark.readStream.schema(events.schema).parquet(paths.closing)
    with late_rows(spark) as late:
        start(events.unionByName(ending), users_static, paths, watermark=watermark).awaitTermination()
        if not any(expand_paths(spark, f"{paths.closing}/*.parquet")):
            last = {"timestamp": F.lit("9999-01-01").cast("timestamp"), "user_id": F.lit("")}
            row = spark.range(1).select(*[last.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in events.schema.fields])
            row.write.mode("append").parquet(paths.closing)
        query = start(events.unionByName(ending), users_static, paths, watermark=watermark)
        query.awaitTermination()
        dropped = late.of(query)
    LOG.info("%s: %d rows came too late for their window", query.name, dropped)
    return dropped


def list_active_queries(spark: SparkSession) -> list[tuple[str, str]]:
    return [(q.name, q.id) for q in spark.streams.active]


def stop_query(spark: SparkSession, name: str) -> bool:
    for q in spark.streams.active:
        if q.name == name:
            q.stop()
            return True
    return False


def stop_all_queries(spark: SparkSession) -> int:
    n = 0
    for q in list(spark.streams.active):
        q.stop()
        n += 1
    return n


def read_flat_rides(spark: SparkSession, paths: ConsumerPaths) -> DataFrame:
    return spark.read.schema(FLAT_RIDE).parquet(paths.rides).select(*FLAT_RIDE.fieldNames())


def read_quarantine(spark: SparkSession, paths: ConsumerPaths) -> DataFrame:
    return spark.read.schema(T.StructType(COORDINATES)).parquet(paths.quarantine).select(*QUARANTINE_COLUMNS)


def read_flat_specials(spark: SparkSession, paths: ConsumerPaths) -> DataFrame:
    return spark.read.schema(FLAT_SPECIAL).parquet(paths.specials).select(*FLAT_SPECIAL.fieldNames())


def read_enriched(spark: SparkSession, paths: ConsumerPaths) -> DataFrame:
    return spark.read.parquet(paths.enriched).drop("batch_id")


def read_user_vectors(spark: SparkSession, paths: ConsumerPaths) -> DataFrame:
    return spark.read.parquet(paths.vectors).select(*VECTOR_COLUMNS)


def run_consumer(spark: SparkSession, messages: DataFrame, specials_source: str, users_static: DataFrame,
                 root: str, watermark: str = DEFAULT_WATERMARK) -> dict:
    """Run every consumer query as a backfill to completion; return paths and watermark drops."""
    paths = ConsumerPaths(root)
    running = [start_rides_ingest(messages, paths, specials_source), start_specials_ingest(spark, specials_source, paths)]
    dropped = backfill_windows(start_user_vectors, good_rows(decode_ride_messages(messages)), users_static, paths, watermark)
    for query in running:
        query.awaitTermination()
    return {"paths": paths, "dropped_by_watermark": dropped}


def late_event_audit(decoded: DataFrame, delay_seconds: int = 20, ranges: int | None = None) -> DataFrame:
    """Records whose event time lags the greatest earlier event time by more than ``delay_seconds``.

    Records are ordered by broker time, then partition, then offset.  The running
    maximum is a distributed prefix scan: the ordered records are cut into
    ``ranges`` key ranges of about equal size by range partitioning (sampled, so
    a burst in one minute is spread over several ranges); each range's maximum
    is carried forward over the range sequence (one row per range), and inside a
    range the running maximum is a window over that range alone.  The ranged
    records are written once to the checkpoint folder: both steps must see the
    same ranges, and range partitioning samples new ones each time it runs.
    """
    spark = decoded.sparkSession
    ensure_checkpoint_dir(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["broker_timestamp", "partition", "offset"]
    rec = decoded.where(F.col("decode_error").isNull()).select(
        "partition", "offset", "event_id", F.col("timestamp").alias("event_time"), "broker_timestamp")
    ranged = rec.repartitionByRange(n, *order).withColumn("_r", F.spark_partition_id()).checkpoint()
    per_range = ranged.groupBy("_r").agg(F.max("event_time").alias("_rmax"))
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    carried = per_range.select("_r", F.max("_rmax").over(before).alias("_before"))
    w = Window.partitionBy("_r").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    j = ranged.join(F.broadcast(carried), "_r", "left").withColumn("_inside", F.max("event_time").over(w))
    prior = F.greatest(F.col("_before"), F.col("_inside"))
    lateness = (F.unix_micros(prior) - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (j.withColumn("lateness_seconds", lateness).where(F.col("lateness_seconds") > delay_seconds)
            .select("partition", "offset", "event_id", "event_time", "lateness_seconds"))


# ---------------------------------------------------------------- generic stream sinks

def write_stream_to_memory(df: DataFrame, query_name: str, checkpoint: str, output_mode: str = "update"):
    """Expose a stream as a queryable in-memory table (small results only)."""
    return (df.writeStream.format("memory").queryName(query_name).outputMode(output_mode)
            .option("checkpointLocation", checkpoint).start())


def write_stream_to_parquet(df: DataFrame, query_name: str, path: str, checkpoint: str,
                            trigger_interval: str = "20 seconds", output_mode: str = "append"):
    """Checkpointed, exactly-once append to Parquet on a processing-time trigger."""
    return (df.writeStream.format("parquet").queryName(query_name).outputMode(output_mode)
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger_interval).start())


def write_stream_mirrored(df: DataFrame, query_name: str, uris: list[str], checkpoint: str,
                          trigger_interval: str = "20 seconds"):
    """Write every micro-batch to several locations (for example local storage and an object store).

    Each batch overwrites its own ``batch_id=N`` folder under every URI, so a
    replayed batch replaces its output; write errors fail the query.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for uri in uris:
                batch.write.mode("overwrite").parquet(f"{uri.rstrip('/')}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return (df.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger_interval).foreachBatch(write).start())


def write_stream_to_console(df: DataFrame, query_name: str, trigger_interval: str = "20 seconds",
                            output_mode: str = "append"):
    """Print appended rows of a stream (for inspection)."""
    return (df.writeStream.format("console").queryName(query_name).outputMode(output_mode)
            .option("truncate", False).trigger(processingTime=trigger_interval).start())
