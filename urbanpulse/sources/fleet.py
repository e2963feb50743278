"""The bus position feed, landed one row per fetch.

Each snapshot lists every line (sign, id, direction, terminals, vehicle
count) with its vehicles (prefix, accessible flag, position time,
latitude, longitude).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VEHICLE = T.StructType([
    T.StructField("p", T.LongType()), T.StructField("a", T.BooleanType()),
    T.StructField("ta", T.StringType()), T.StructField("py", T.DoubleType()),
    T.StructField("px", T.DoubleType()),
])
_LINE = T.StructType([
    T.StructField("c", T.StringType()), T.StructField("cl", T.LongType()),
    T.StructField("sl", T.IntegerType()), T.StructField("lt0", T.StringType()),
    T.StructField("lt1", T.StringType()), T.StructField("qv", T.IntegerType()),
    T.StructField("vs", T.ArrayType(_VEHICLE)),
])
# The bus feed's fixed nested schema, as landed one row per fetch.
FLEET_SNAPSHOT = T.StructType([
    T.StructField("snapshot_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("hr", T.StringType()), T.StructField("l", T.ArrayType(_LINE)),
])



def read_fleet_snapshots(spark: SparkSession, location: str, format: str = "parquet") -> DataFrame:
    """Landed bus-feed snapshots under the feed's fixed schema."""
    return spark.read.schema(FLEET_SNAPSHOT).format(format).load(location)
