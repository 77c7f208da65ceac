"""Readers for the ride tables stored as Parquet under one folder.

Every reader applies the explicit schema, so a projection of two nested leaves
reads two leaves (nested schema pruning) and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


class RideTables:
    """Lazy accessors for the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def scan_parquet(spark: SparkSession, uri: str, schema=None) -> DataFrame:
    """Read Parquet from a local path or an object-store URI."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(uri)


def expand_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a path or wildcard, in any file system that Spark can read."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(s.getPath().toString() for s in found or [])


def scan_json(spark: SparkSession, uri: str, schema, multiline: bool = True) -> DataFrame:
    """Read a JSON array file (or JSON Lines with ``multiline=False``) with a fixed schema.

    A missing path gives an empty table of that schema rather than an error.
    """
    if not expand_paths(spark, uri):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("multiLine", multiline).json(uri)


AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def scan_avro(spark: SparkSession, uri: str, avro_schema_json: str | None = None) -> DataFrame:
    """Read Avro container files, optionally under a given reader schema."""
    reader = spark.read.format(AVRO_FORMAT)
    if avro_schema_json:
        reader = reader.option("avroSchema", avro_schema_json)
    return reader.load(uri)


_FORMATS = {".parquet": "parquet", ".json": "json", ".avro": AVRO_FORMAT, ".csv": "csv"}


def scan_glob(spark: SparkSession, pattern: str, schema=None, fallback: str | None = None) -> DataFrame:
    """Expand a wildcard, read each file format once and union the results by name.

    Files whose extension is unknown are skipped; when the first pattern matches
    nothing, ``fallback`` is tried.  Columns missing from a format come back null.
    """
    paths = expand_paths(spark, pattern)
    if not paths and fallback:
        return scan_glob(spark, fallback, schema=schema)
    by_format: dict[str, list[str]] = {}
    for p in paths:
        fmt = _FORMATS.get(os.path.splitext(p)[1].lower())
        if fmt:
            by_format.setdefault(fmt, []).append(p)
    frames = []
    for fmt, files in sorted(by_format.items()):
        reader = spark.read.format(fmt)
        if schema is not None and fmt != AVRO_FORMAT:
            reader = reader.schema(schema)
        if fmt == "json":
            reader = reader.option("multiLine", True)
        if fmt == "csv":
            reader = reader.option("header", True)
        frames.append(reader.load(files))
    if not frames:
        if schema is None:
            raise FileNotFoundError(pattern)
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def conform_columns(df: DataFrame, defaults: dict, types: dict | None = None) -> DataFrame:
    """Tolerant loading: add absent columns with a default and type the given ones.

    ``types`` maps a column to a Spark type name; values that do not parse
    become null (``try_cast``) instead of failing the job.
    """
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    out = df.withColumns(missing) if missing else df
    for c, t in (types or {}).items():
        if c in out.columns:
            out = out.withColumn(c, F.col(c).try_cast(t))
    return out


# Defaults the analytics pages fill in for absent columns.
PAGE_DEFAULTS = {"timestamp": "2023-01-01 00:00:00", "pickup_latitude": 40.0, "pickup_longitude": -3.0,
                 "dropoff_latitude": 40.0, "dropoff_longitude": -3.0, "traffic_level": "MEDIUM"}


def read_rides_tolerant(spark: SparkSession, pattern: str, schema) -> DataFrame:
    """Ride files of any known format and column set, conformed to ``schema``.

    Absent location, time and traffic columns get the page defaults, other
    absent numbers 0 and absent text null; values that do not parse as the
    declared type become null instead of failing the job.
    """
    raw = scan_glob(spark, pattern)
    defaults = {f.name: PAGE_DEFAULTS.get(f.name, 0 if isinstance(
        f.dataType, (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)) else None) for f in schema.fields}
    out = conform_columns(raw, defaults, {f.name: f.dataType.simpleString() for f in schema.fields})
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
