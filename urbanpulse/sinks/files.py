"""File sinks: document collections as JSON Lines, Extended JSON dumps, and
CSV tables.  All writes run on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.relational import JSON_OPTIONS
from ..sources.documents import DATE_KEY as _DATE
from ..sources.documents import OID_KEY as _OID


def write_documents(df: DataFrame, location: str, format: str = "json",
                    options: dict | None = None) -> None:
    """Append one document per row to a collection.

    With ``format="json"`` the collection is a folder of JSON Lines files
    (nulls written out, so every document has every field).  Any other
    format name is handed to the DataFrame writer, e.g. a document-store
    connector when its package is on the class path.
    """
    writer = df.write.mode("append").format(format)
    if format == "json":
        writer = writer.options(**JSON_OPTIONS)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(location)


def read_json_documents(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a JSON Lines collection under a known schema."""
    return spark.read.schema(schema).json(location)


def to_extended_json(df: DataFrame, id_field: str = "_id") -> DataFrame:
    """Wrap ``_id`` as ``{"$oid": ...}`` and every timestamp as
    ``{"$date": <ISO-8601 UTC with microseconds>}``; other fields as is."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name == id_field and isinstance(f.dataType, T.StringType):
            cols.append(F.when(c.isNotNull(), F.struct(c.alias(_OID))).alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            text = F.date_format(F.to_utc_timestamp(c, F.current_timezone()),
                                 "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
            cols.append(F.when(c.isNotNull(), F.struct(text.alias(_DATE))).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def export_json(df: DataFrame, path: str) -> None:
    """Dump documents as Extended JSON Lines that
    :func:`urbanpulse.sources.documents.read_documents` reads back
    unchanged; NaN is written as the text ``"NaN"``."""
    to_extended_json(df).write.mode("overwrite").json(path)


def write_single_csv(df: DataFrame, path: str, order: str, header: bool = True) -> None:
    """Write ``df`` as one CSV file in ``order``, a column that is not written
    itself; fields are quoted where needed.  The one task that writes also sorts,
    and spills what exceeds its memory."""
    (df.repartition(1).sortWithinPartitions(order).drop(order).write.mode("overwrite").option("header", header)
     .option("quoteAll", False).option("escape", '"').csv(path))
