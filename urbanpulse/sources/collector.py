"""The data collector's HTTP API as a Spark source.

Each request answers ``{"resources": [...]}`` for one capability.  The
``collector`` data source issues one request per partition on the
executors (POST with ``{"capabilities": [<name>]}`` if a capability is asked
for, else GET; a plain read for ``file://`` URLs of landed answers) and yields one
row per resource with its JSON text.  Spark then types it, either with the
declared capability schema or with one inferred from the stored answers, so
nothing passes through the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..runtime import run_folder
from .resources import resource_schema

RAW_RESOURCE = "uuid string, resource string"


def _fetch(url: str, capability: str | None, timeout: float) -> bytes:
    import urllib.request

    if capability and url.startswith(("http://", "https://")):
        body = json.dumps({"capabilities": [capability]}).encode("utf-8")
        req = urllib.request.Request(url, data=body, method="POST",
                                     headers={"Content-Type": "application/json"})
    else:
        req = urllib.request.Request(url)
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.read()


class CollectorReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = [u for u in options.get("urls", "").split(",") if u]
        self.capability = options.get("capability")
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self):
        return [InputPartition(u) for u in self.urls]

    def read(self, partition):
        envelope = json.loads(_fetch(partition.value, self.capability, self.timeout))
        for res in envelope.get("resources") or []:
            yield (res.get("uuid"), json.dumps(res))


class CollectorDataSource(DataSource):
    """``spark.read.format("collector").option("urls", "u1,u2")
    .option("capability", name).load()`` -> ``uuid, resource`` (JSON text)."""

    @classmethod
    def name(cls) -> str:
        return "collector"

    def schema(self):
        return RAW_RESOURCE

    def reader(self, schema: T.StructType):
        return CollectorReader(self.options)


def read_collector(spark: SparkSession, urls: list[str], capability: str,
                   reading: T.StructType | None = None, timeout: float = 60.0) -> DataFrame:
    """Resources answering for ``capability`` from every URL, typed under the
    capability's declared schema: ``uuid, capabilities``."""
    spark.dataSource.register(CollectorDataSource)
    raw = (spark.read.format("collector").option("urls", ",".join(urls))
           .option("capability", capability).option("timeout", str(timeout)).load())
    typed = F.from_json("resource", resource_schema(capability, reading))
    return raw.select(F.col("uuid"), typed["capabilities"].alias("capabilities"))


def fetch_resources(spark: SparkSession, urls: list[str], capability: str | None = None,
                    timeout: float = 60.0, sampling_ratio: float = 1.0) -> DataFrame:
    """Resources answered by every URL, one row each, with an inferred schema.

    The answers are stored as JSON Lines below the shared folder before their schema
    is inferred: each URL is asked once, and what is read is what was
    inferred from, even if the collector would answer differently by then.
    ``sampling_ratio`` below 1 infers from a sample.  Answers without any resource
    give an empty table of ``uuid``.
    """
    spark.dataSource.register(CollectorDataSource)
    request = spark.read.format("collector").option("urls", ",".join(urls)).option("timeout", str(timeout))
    folder = run_folder(spark, "collector-answers")
    (request.option("capability", capability) if capability else request).load().select("resource").write.text(folder)
    resources = spark.read.option("samplingRatio", sampling_ratio).json(folder)
    return resources if resources.columns else spark.createDataFrame([], "uuid string")
