"""Kafka topic source and sink options (SASL_SSL / PLAIN, as event hubs expose them).

Credentials always come from the caller; nothing here stores or prints them.
The connector jar must be on the classpath; ``topic_file_source`` reads the
same record shape (key, value, topic, partition, offset, timestamp) from files,
which is how the jobs are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.sources.schemas import TOPIC_RECORD


def kafka_options(bootstrap_servers: str, username: str | None = None, password: str | None = None,
                  mechanism: str = "PLAIN") -> dict:
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if username is not None:
        opts.update({
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": mechanism,
            "kafka.sasl.jaas.config": (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{username}" password="{password}";'),
        })
    return opts


def kafka_source(spark: SparkSession, topic: str, bootstrap_servers: str, username: str | None = None,
                 password: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a topic from the earliest offset, tolerating deleted offsets."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(bootstrap_servers, username, password).items():
        reader = reader.option(k, v)
    return (reader.option("subscribe", topic).option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "false").load())


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream path for ``path``: a folder as is, a single file as a one-file glob.

    File stream sources watch folders; a single file is matched with a glob whose last character is a one-letter class,
    which matches exactly that file.  Spark's own file system tells which of the two it is, wherever the data lies.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return f"{path[:-1]}[{path[-1]}]" if files.exists(place) and files.getFileStatus(place).isFile() else path


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def topic_file_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of topic-shaped records read from Parquet files (for backfills and tests)."""
    return parquet_stream(spark, path, TOPIC_RECORD, max_files_per_trigger)


def publish(df: DataFrame, topic: str, bootstrap_servers: str, username: str | None = None,
            password: str | None = None) -> None:
    """Write (key, value) rows to a topic."""
    writer = df.select("key", "value").write.format("kafka")
    for k, v in kafka_options(bootstrap_servers, username, password).items():
        writer = writer.option(k, v)
    writer.option("topic", topic).save()
