"""Schemas, table readers, Avro codecs, Kafka options and sinks."""
