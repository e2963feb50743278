"""Streaming sources: the live ping topic and landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the ping topic as landed: message position and partition,
# topic, key and value as text, and the arrival time.
MESSAGE_COLUMNS = ["msg_offset", "msg_partition", "topic", "key", "value", "received_at"]

LANDED_MESSAGE = T.StructType([
    T.StructField("msg_offset", T.LongType()), T.StructField("msg_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("received_at", T.TimestampType()),
])


def read_message_stream(spark: SparkSession, topic: str = "data_stream", format: str = "kafka",
                        options: dict | None = None, path: str | None = None,
                        schema: T.StructType = LANDED_MESSAGE) -> DataFrame:
    """Subscribe to ``topic`` with key and value as text.

    ``format="kafka"`` reads the broker named in ``options``
    (``kafka.bootstrap.servers`` ...) and needs the Kafka connector on the
    class path.  Any file format instead replays landed messages from
    ``path`` (files of ``LANDED_MESSAGE`` rows); pass
    ``{"maxFilesPerTrigger": "1"}`` to take one file per micro-batch.
    """
    options = dict(options or {})
    if format == "kafka":
        raw = (spark.readStream.format("kafka").option("subscribe", topic)
               .options(**options).load())
        return raw.select(F.col("offset").alias("msg_offset"),
                          F.col("partition").alias("msg_partition"), "topic",
                          F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("received_at"))
    landed = spark.readStream.format(format).schema(schema).options(**options).load(path)
    return (landed.where(F.col("topic") == F.lit(topic))
            .select(*[F.col(c) for c in MESSAGE_COLUMNS]))


def read_file_stream(spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet",
                     files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed files as a stream, oldest file first."""
    reader = spark.readStream.format(format).schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(path)
