"""Generic table operators used by configured jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Published and stored JSON keeps microseconds and writes nulls.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def where_query(df: DataFrame, query: str) -> DataFrame:
    """Keep rows for which the SQL predicate is true (null and false drop)."""
    return df.where(query)


def select_query(df: DataFrame, query: str | list[str]) -> DataFrame:
    """Project one SQL expression (a column, nested path or ``*``) or a list
    of them."""
    exprs = [query] if isinstance(query, str) else list(query)
    return df.selectExpr(*exprs)


def drop_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating column, in any of
    ``subset`` (default: every top-level column).  Empty arrays and arrays
    holding nulls are kept."""
    return df.na.drop(how="any", subset=subset)


def get_array_item(df: DataFrame, column: str, position: int,
                   output: str | None = None) -> DataFrame:
    """The element at a zero-based ``position`` of an array column, null
    when out of range (never an error).  Written to ``output``; without it
    the array column is replaced."""
    item = F.get(F.col(column), F.lit(position))
    if output is None:
        return df.withColumn(column, item)
    return df.withColumn(output, item).drop(column)


def select_features(df: DataFrame, features: list[str], drop_nil: bool = True) -> DataFrame:
    """The columns to publish, by default only complete rows (no null or NaN)."""
    out = df.select(*features)
    return drop_nulls(out) if drop_nil else out


def feature_payloads(df: DataFrame, features: list[str], batch_key,
                     result_feature: str = "data", sort_by: list[str] | None = None,
                     key_name: str = "batch") -> DataFrame:
    """One row per batch key with ``entries``, the batch's feature structs
    sorted by ``sort_by`` (default: the features in order), and ``payload``,
    the JSON text of ``{<result_feature>: entries}``."""
    sort_by = sort_by or features
    order = sort_by + [f for f in features if f not in sort_by]
    keyed = F.struct(*[F.col(c) for c in order])
    grouped = df.groupBy(batch_key.alias(key_name) if not isinstance(batch_key, str)
                         else F.col(batch_key).alias(key_name)).agg(
        F.array_sort(F.collect_list(keyed)).alias("__sorted"))
    entries = F.transform("__sorted", lambda e: F.struct(*[e[c].alias(c) for c in features]))
    return (grouped.withColumn("entries", entries).drop("__sorted")
            .withColumn("payload", F.to_json(F.struct(F.col("entries").alias(result_feature)), JSON_OPTIONS)))


def extract_documents(df: DataFrame, equals: dict, order: list, limit: int | None = 100_000) -> DataFrame:
    """Documents whose fields equal ``equals``, ordered by ``order`` (nulls
    last), first ``limit`` of them, or all with None.

    The equality filter reaches the scan; the ordered cap runs as a
    distributed top-k (each task keeps at most ``limit`` rows).
    """
    out = df
    for k, v in equals.items():
        out = out.where(F.col(k) == F.lit(v))
    keys = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    out = out.orderBy(*keys)
    return out if limit is None else out.limit(limit)


def extract_json_fields(df: DataFrame, fields: list[str], column: str = "value",
                        names: list[str] | None = None) -> DataFrame:
    """One text column per JSON field of ``column``; null when missing or
    malformed.  Top-level names are read in one pass with ``json_tuple``;
    paths (``$.a.b``) with ``get_json_object``."""
    names = names or [f.lstrip("$.").replace(".", "_") for f in fields]
    top = [(f, n) for f, n in zip(fields, names) if not f.startswith("$")]
    paths = [(f, n) for f, n in zip(fields, names) if f.startswith("$")]
    out = df
    if top:
        out = out.select("*", F.json_tuple(F.col(column), *[f for f, _ in top]).alias(*[n for _, n in top]))
    for f, n in paths:
        out = out.withColumn(n, F.get_json_object(F.col(column), f))
    return out
