"""ridepulse: ride-hailing event analytics as composable Spark DataFrame jobs.

Sub-packages:

* ``sources``   - explicit schemas, table readers, Avro codecs, Kafka and file sinks
* ``functions`` - column expressions shared by the operators (calendar, geometry, stats)
* ``operators`` - the analytics themselves, each a ``DataFrame -> DataFrame`` function
* ``streaming`` - Structured Streaming jobs: ingestion, windows, user vectors, consumer
* ``plans``     - runnable jobs of ``(spark, data_dir)`` that read tables and call operators
"""

__version__ = "0.1.0"
