"""Readers for the data collector's resource envelopes.

The collector answers a capability query with ``{"resources": [{"uuid":
..., "capabilities": {<capability>: [reading, ...]}}]}``.  Landed answers
are stored either as rows of ``uuid, capabilities`` (Parquet or JSON Lines)
or as the raw envelope files.  Both readers return one row per resource.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LAT_LON_TEXT = T.StructType([
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
])

# One reading of capability ``edge_monitoring``: the average speed on the
# road segment from origin to destination in hour ``ref_hour`` of ``date``.
SEGMENT_READING = T.StructType([
    T.StructField("origin", _LAT_LON_TEXT),
    T.StructField("destination", _LAT_LON_TEXT),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("ref_hour", T.DoubleType()),
    T.StructField("date", T.StringType()),
])

# One reading of capability ``current_location``: a vehicle at road node
# ``nodeID`` at logical time ``tick`` (seconds, as text).
PING_READING = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("date", T.StringType()),
    T.StructField("nodeID", T.DoubleType()),
    T.StructField("tick", T.StringType()),
])

CAPABILITY_SCHEMAS = {
    "edge_monitoring": SEGMENT_READING,
    "current_location": PING_READING,
}


def resource_schema(capability: str, reading: T.StructType | None = None) -> T.StructType:
    """``uuid, capabilities: {<capability>: array<reading>}``."""
    reading = reading or CAPABILITY_SCHEMAS[capability]
    return T.StructType([
        T.StructField("uuid", T.StringType()),
        T.StructField("capabilities", T.StructType([
            T.StructField(capability, T.ArrayType(reading)),
        ])),
    ])


def read_capability(spark: SparkSession, location: str, capability: str,
                    reading: T.StructType | None = None,
                    format: str = "parquet") -> DataFrame:
    """Resources that answered for one capability, under its declared schema.

    Only ``uuid`` and the one capability are read, so Parquet prunes every
    other nested field at the scan.
    """
    schema = resource_schema(capability, reading)
    return spark.read.schema(schema).format(format).load(location)


def read_resources(spark: SparkSession, location: str, multi_line: bool = False,
                   sampling_ratio: float = 1.0) -> DataFrame:
    """Landed collector envelopes ``{"resources": [...]}`` with an inferred
    schema, one row per resource (``uuid``, ``capabilities``, ...).

    Envelopes are JSON Lines (one answer per line, so large files split);
    ``multi_line`` reads files holding one pretty-printed answer each.
    Inference reads the input once before the job; on very large landings
    pass a ``sampling_ratio`` below 1 or use :func:`read_capability` with the
    declared schema instead.
    """
    envelopes = (spark.read.option("multiLine", multi_line)
                 .option("samplingRatio", sampling_ratio).json(location))
    return envelopes.select(F.explode("resources").alias("resource")).select("resource.*")
