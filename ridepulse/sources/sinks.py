"""File sinks: versioned Parquet snapshots, Avro container files, CSV and JSON Lines.

Snapshots are written to a new version folder and become visible only once
Spark has committed it (its ``_SUCCESS`` marker), so readers never see a half
written table and a failed write leaves the previous version in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.sources.schemas import RIDE_EVENT_SYMBOLS, ride_event_avro_schema_json
from ridepulse.sources.tables import AVRO_FORMAT


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_state(spark: SparkSession, path: str) -> str:
    """A file's or folder's place, size, number of files and time of change; it differs once the data is rewritten."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return f"{path} missing"
    summary = fs.getContentSummary(p)
    return f"{path} {summary.getLength()} {summary.getFileCount()} {fs.getFileStatus(p).getModificationTime()}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, if it isn't there, in whatever file system the path names."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def snapshot_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed versions of a snapshot table, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(st.getPath().toString())
    return sorted(out)


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the snapshot table at ``root``; return its path."""
    path = f"{root.rstrip('/')}/version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest committed version of a snapshot table, or None when there is none."""
    versions = snapshot_versions(spark, root)
    if not versions:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(versions[-1])


def write_version_folder(root: str) -> str:
    """Path of a new version folder under ``root`` (names sort by creation time)."""
    return f"{root.rstrip('/')}/version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_version_folder(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """The newest version folder under ``root`` that holds ``marker``, a file written last."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), marker)):
            best = st.getPath().toString() if best is None or st.getPath().toString() > best else best
    return best


def valid_ride_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type").isin(RIDE_EVENT_SYMBOLS))


def rejected_ride_events(events: DataFrame) -> DataFrame:
    return events.where(~F.coalesce(F.col("event_type").isin(RIDE_EVENT_SYMBOLS), F.lit(False)))


def write_ride_events_avro(events: DataFrame, path: str) -> int:
    """Write schema-valid ride events as Avro container files under the ride event schema.

    Returns the number of rejected rows (event types outside the schema's symbols).
    """
    schema = ride_event_avro_schema_json()
    valid_ride_events(events).write.format(AVRO_FORMAT).option("avroSchema", schema).mode("errorifexists").save(path)
    return rejected_ride_events(events).count()


def read_ride_events_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", ride_event_avro_schema_json()).load(path)


def export_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("header", True).csv(path)


def export_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").json(path)


# The written files read back hold exactly the schema-valid input rows.
EXPORT_RIDES_AVRO_SQL = """
SELECT * FROM ride_events
WHERE event_type IN ('RIDE_REQUESTED', 'DRIVER_ASSIGNED', 'RIDE_STARTED', 'RIDE_COMPLETED', 'RIDE_CANCELED_BY_USER',
                     'RIDE_CANCELED_BY_DRIVER', 'DRIVER_ARRIVED', 'PAYMENT_COMPLETED', 'USER_RATED_DRIVER',
                     'DRIVER_RATED_USER')
"""


def json_to_avro(spark: SparkSession, json_path: str, schema, avro_schema_json: str, out_path: str,
                 timestamp_columns: tuple[str, ...] = (), json_lines: bool = False) -> DataFrame:
    """Convert JSON to Avro container files under a named schema.

    By default each input file holds one JSON array of records (the generator's
    output); ``json_lines=True`` reads one record per line instead.  ``schema``
    is the Spark schema used to read the JSON; timestamp columns are written as
    epoch milliseconds when the Avro schema says timestamp-millis.  Returns the
    written rows read back.
    """
    df = spark.read.schema(schema).option("multiLine", not json_lines).json(json_path)
    for c in timestamp_columns:
        df = df.withColumn(c, F.col(c).cast("timestamp"))
    df.write.format(AVRO_FORMAT).option("avroSchema", avro_schema_json).mode("errorifexists").save(out_path)
    return spark.read.format(AVRO_FORMAT).option("avroSchema", avro_schema_json).load(out_path)
