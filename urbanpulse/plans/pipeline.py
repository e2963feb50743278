"""Configured jobs: a source, then transforms and sinks, in the order listed.

A job is a plain list of ``(step, options)`` pairs.  A source step
replaces the current table, a transform maps it, and a sink writes it and
passes it on unchanged; ``store`` passes on the stored copy, which spares later
sinks the work of all steps before it.  Steps only compose DataFrames, so the whole job is
planned by Catalyst as one query per sink (filters reach the scan, unused
columns are never read).  Callers may also pass their own callables
``DataFrame -> DataFrame`` as steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import readings as R
from ..operators import relational as O
from ..operators.stats import count_by_flag
from ..sinks import files as K
from ..sinks import publish as P
from ..sources.collector import fetch_resources, read_collector
from ..sources.documents import read_documents
from ..sources.resources import read_capability, read_resources
from .segments import anomaly_records, mad_anomalies, sigma_anomalies


def _source_table(spark, path, format="parquet", schema=None, options=None):
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


SOURCES: dict[str, Callable] = {
    "table": _source_table,
    "read_documents": lambda spark, location, **kw: read_documents(spark, location, **kw),
    "read_capability": lambda spark, location, capability, **kw: read_capability(
        spark, location, capability, **kw),
    "read_resources": lambda spark, location, **kw: read_resources(spark, location, **kw),
    "fetch_resources": lambda spark, urls, **kw: fetch_resources(spark, urls, **kw),
    "read_collector": lambda spark, urls, capability, **kw: read_collector(spark, urls, capability, **kw),
}

TRANSFORMS: dict[str, Callable] = {
    "where_query": lambda df, query: O.where_query(df, query),
    "select_query": lambda df, query: O.select_query(df, query),
    "drop_nulls": lambda df, subset=None: O.drop_nulls(df, subset),
    "get_array_item": lambda df, column, position, output=None: O.get_array_item(
        df, column, position, output),
    "select_features": lambda df, features, drop_nil=True: O.select_features(df, features, drop_nil),
    "explode_capability": lambda df, capability: R.explode_capability(df, capability),
    "first_reading": lambda df, capability: R.first_reading(df, capability),
    "normalize_segments": lambda df: R.normalize_segments(df),
    "normalize_pings": lambda df: R.normalize_pings(df),
    "mad_anomalies": lambda df, k=3.0: mad_anomalies(df, k),
    "sigma_anomalies": lambda df, k=3.0: sigma_anomalies(df, k),
    "anomaly_records": lambda df: anomaly_records(df),
}


def _write_documents(df, location, format="json", options=None):
    K.write_documents(df, location, format, options)


def _store(df, path):
    """Store the table and go on with what was stored, so earlier steps run once."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _count_by_flag(df, path, flag="is_anomaly"):
    count_by_flag(df, flag).write.parquet(path)


def _publish_channel(df, send, features, topic="analytics", event="update",
                     result_feature="data", batch_key=None, drop_nil=True):
    kept = O.select_features(df, features, drop_nil)
    if batch_key:  # one frame per key
        payloads = O.feature_payloads(kept, features, F.col(batch_key), result_feature)
        P.publish_channel(payloads, send, topic=topic, event=event)
    else:
        P.publish_entries(kept.select(P.json_payload(*features, name="entry")), send, topic, event, result_feature)


def _publish_bulk(df, send, collection="anomaly", batch_size=51, record=None):
    """Publish a column of JSON texts, or without ``record`` every whole row."""
    records = df.select(record) if record else df.select(P.json_payload(*df.columns, name="record"))
    P.publish_bulk(records, send, collection, batch_size, records.columns[0])


SINKS: dict[str, Callable] = {
    "write_documents": _write_documents,
    "export_json": lambda df, path: K.export_json(df, path),
    "publish_channel": _publish_channel,
    "publish_bulk": _publish_bulk,
    "store": _store,
    "count_by_flag": _count_by_flag,
}


def run_pipeline(spark: SparkSession, steps: list) -> DataFrame | None:
    """Run ``steps`` in order and return the final table.

    Each step is ``(name, options)`` with ``name`` a key of ``SOURCES``,
    ``TRANSFORMS`` or ``SINKS``, or a callable ``DataFrame -> DataFrame``.
    An unknown step name raises ``KeyError`` before anything runs.
    """
    resolved = []
    for step in steps:
        name, options = (step, {}) if callable(step) else (step[0], dict(step[1] or {}))
        if callable(name):
            resolved.append(("transform", name, options))
        elif name in SOURCES:
            resolved.append(("source", SOURCES[name], options))
        elif name in TRANSFORMS:
            resolved.append(("transform", TRANSFORMS[name], options))
        elif name in SINKS:
            resolved.append(("sink", SINKS[name], options))
        else:
            raise KeyError(f"unknown step {name!r}")
    current: DataFrame | None = None
    for kind, fn, options in resolved:
        if kind == "source":
            current = fn(spark, **options)
        elif current is None:
            raise ValueError("a job must start with a source")
        elif kind == "transform":
            current = fn(current, **options)
        else:
            stored = fn(current, **options)
            current = current if stored is None else stored
    return current
