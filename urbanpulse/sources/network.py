"""Road network import from a network XML file.

The network lists ``<node id x y/>`` and ``<link id from to length .../>``
elements.  Spark's XML reader turns each element into a row, attributes
prefixed with ``_``; attributes are read as text and typed here.  An XML
file is read by one task, so a network is imported once and stored as
Parquet for every later job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.parsing import to_double, whole_number

_LINK_XML = T.StructType([T.StructField(f"_{a}", T.StringType())
                          for a in ["id", "from", "to", "length"]])
_NODE_XML = T.StructType([T.StructField(f"_{a}", T.StringType()) for a in ["id", "x", "y"]])


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """Every ``link`` element → ``link_id, from_node, to_node, length``.
    Parallel links and loops are all kept."""
    raw = spark.read.format("xml").option("rowTag", "link").schema(_LINK_XML).load(path)
    return raw.select(whole_number("_id").alias("link_id"),
                      whole_number("_from").alias("from_node"),
                      whole_number("_to").alias("to_node"),
                      to_double("_length").alias("length"))


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Every ``node`` element → ``node_id, x, y``."""
    raw = spark.read.format("xml").option("rowTag", "node").schema(_NODE_XML).load(path)
    return raw.select(whole_number("_id").alias("node_id"),
                      to_double("_x").alias("x"), to_double("_y").alias("y"))


def import_table(df: DataFrame, output: str) -> DataFrame:
    """Store an imported table as Parquet and return the stored copy."""
    df.write.mode("overwrite").parquet(output)
    return df.sparkSession.read.parquet(output)


def import_links(spark: SparkSession, xml_path: str, output: str) -> DataFrame:
    return import_table(read_links(spark, xml_path), output)


def import_nodes(spark: SparkSession, xml_path: str, output: str) -> DataFrame:
    return import_table(read_nodes(spark, xml_path), output)
