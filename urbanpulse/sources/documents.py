"""Document collections: JSON Lines dumps with Extended JSON wrappers.

Object ids are written as ``{"$oid": ...}`` and dates as
``{"$date": <ISO-8601 UTC>}``; the reader unwraps both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Extended JSON wrapper keys for object ids and dates.
OID_KEY = "$oid"
DATE_KEY = "$date"
_OID, _DATE = OID_KEY, DATE_KEY


def _wire_field(f: T.StructField, id_field: str) -> T.StructField:
    if f.name == id_field and isinstance(f.dataType, T.StringType):
        return T.StructField(f.name, T.StructType([T.StructField(_OID, T.StringType())]))
    if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
        return T.StructField(f.name, T.StructType([T.StructField(_DATE, T.StringType())]))
    return f


def _unwrap(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StructType) and [x.name for x in f.dataType.fields] == [_OID]:
            cols.append(c.getField(_OID).alias(f.name))
        elif isinstance(f.dataType, T.StructType) and [x.name for x in f.dataType.fields] == [_DATE]:
            cols.append(c.getField(_DATE).try_cast("timestamp").alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def _numbers_with_nan(spark: SparkSession, location: str, schema: T.StructType, sampling_ratio: float) -> T.StructType:
    """The inferred schema with every text field that really holds numbers made a double.

    NaN and infinities can only be written as text, which turns a whole field of
    numbers into text.  One pass finds the fields whose only texts are those.
    """
    quote = lambda name: '"' if "'" in name else "'"
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType) and quote(f.name) not in f.name]
    if not texts:
        return schema
    lines = spark.read.text(location)
    lines = lines.sample(sampling_ratio, 0) if sampling_ratio < 1 else lines
    values = lines.select(F.try_parse_json("value").alias("v")).select(
        *[F.try_variant_get("v", f"$[{quote(n)}{n}{quote(n)}]", "variant").alias(f"v{i}") for i, n in enumerate(texts)])
    kinds = values.select(*[c for i in range(len(texts)) for c in (
        F.schema_of_variant(f"v{i}").alias(f"kind{i}"), F.try_variant_get(f"v{i}", "$", "string").alias(f"text{i}"))])
    number = lambda i: F.col(f"kind{i}").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    odd = lambda i: (F.col(f"kind{i}") == "VOID") | F.col(f"text{i}").isin("NaN", "Infinity", "-Infinity")
    found = kinds.agg(*[(F.coalesce(F.bool_or(number(i)), F.lit(False)) & F.coalesce(F.bool_and(number(i) | odd(i)), F.lit(False))).alias(str(i))
                        for i in range(len(texts))]).first()
    numeric = {n for i, n in enumerate(texts) if found[str(i)]}
    return T.StructType([T.StructField(f.name, T.DoubleType() if f.name in numeric else f.dataType) for f in schema.fields])


def read_documents(spark: SparkSession, location: str, format: str = "json",
                   schema: T.StructType | None = None, id_field: str = "_id",
                   sampling_ratio: float = 1.0) -> DataFrame:
    """A document collection, ``$oid`` and ``$date`` wrappers unwrapped.

    Without ``schema`` the schema is inferred, which reads the files once
    first (``sampling_ratio`` below 1 reads a sample); a top-level field of numbers
    stays one if some are written as ``"NaN"``.  With ``schema``, documents
    are parsed directly under the wire form of that schema and cast to it.
    """
    if format != "json":
        reader = spark.read.format(format)
        return (reader.schema(schema) if schema is not None else reader).load(location)
    if schema is None:
        inferred = spark.read.option("samplingRatio", sampling_ratio).json(location).schema
        return _unwrap(spark.read.schema(_numbers_with_nan(spark, location, inferred, sampling_ratio)).json(location))
    wire = T.StructType([_wire_field(f, id_field) for f in schema.fields])
    docs = _unwrap(spark.read.schema(wire).json(location))
    return docs.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
