"""Hops from live pings that arrive out of order.

Pings wait until no earlier one is expected: until the latest tick is ``delay``
ticks ahead.  Then they take their places, and their hops are written once and for
all.  What a trigger reads is therefore the new pings, the waiting ones and one
last ping per vehicle, never the whole history, and a vehicle with very many
pings is split over tasks like in a batch run.

Pings that come later than that are either set aside in a table of their own, or
(``exact``) put in their place by deriving all hops anew from the stored pings.
Longer delays make that rare.

Every trigger writes its tables to folders of its own, and its line in ``versions``
last.  Readers follow the newest line, so they always find whole tables, also after a
crash between two writes; a trigger that runs again writes the same folders again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators.links import consecutive_hops
from ..operators.readings import complete_pings, parse_ping_messages

PING = "uuid string, tick long, node_id long"
VERSION = "boundary long, since long"
#: Live pings arrive up to six hours after their tick.
DEFAULT_DELAY = 6 * 3600


def _versions(spark: SparkSession, output: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"{VERSION}, epoch long").parquet(f"{output}/versions")
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_version(spark: SparkSession, output: str, before: int | None = None):
    """``boundary, since, epoch`` of the newest whole trigger, or None.

    Hops that arrive before tick ``boundary`` are final; those of epochs from
    ``since`` on count.
    """
    versions = _versions(spark, output)
    if versions is None:
        return None
    known = versions if before is None else versions.where(F.col("epoch") < before)
    return known.orderBy(F.col("epoch").desc()).first()


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def ordered_hops_handler(output: str, delay: int = DEFAULT_DELAY, exact: bool = False,
                         transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that keeps the hops of all pings so far below ``output``.

    ``transform`` maps hops to what is stored, for instance to scored hops; it must
    treat every hop on its own.  Read the result with :func:`read_hops`.
    """
    transform = transform or (lambda hops: hops)
    # Waiting pings and the like of triggers that this handler ran: only the last two are of use.
    passing: list[str] = []

    def handler(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        folder = lambda name, at=epoch: f"{output}/{name}/epoch={at}"

        def store(df: DataFrame, name: str, schema: str = PING) -> DataFrame:
            df.write.mode("overwrite").parquet(folder(name))
            return spark.read.schema(schema).parquet(folder(name))

        version = latest_version(spark, output, epoch)
        # Noted while the pings are written, so they are not read again for it.
        ticks = Observation()
        new = store(complete_pings(batch).select("uuid", "tick", "node_id")
                    .observe(ticks, F.min("tick").alias("first"), F.max("tick").alias("last")), "pings")
        first, top = ticks.get.get("first"), ticks.get.get("last")
        old = version.boundary if version else None
        if top is None and version is None:
            return
        boundary = max(b for b in (old, None if top is None else top - delay) if b is not None)
        since, waiting, last = (version.since if version else epoch), new, None
        if version:
            if exact and first is not None and first < old:
                since = epoch
                waiting = spark.read.schema(f"{PING}, epoch long").parquet(f"{output}/pings").where(F.col("epoch") <= epoch).drop("epoch")
            else:
                if not exact:
                    store(new.where(F.col("tick") < old), "late")
                waiting = new.where(F.col("tick") >= old).unionByName(spark.read.schema(PING).parquet(folder("waiting", version.epoch)))
                last = spark.read.schema(PING).parquet(folder("last", version.epoch))
        settled = waiting.where(F.col("tick") < boundary)
        settled = settled if last is None else settled.unionByName(last)
        transform(consecutive_hops(settled)).write.mode("overwrite").parquet(folder("hops"))
        newest = F.max(F.struct("tick", "node_id")).alias("p")
        last = store(settled.groupBy("uuid").agg(newest).select("uuid", "p.tick", "p.node_id"), "last")
        waiting = store(waiting.where(F.col("tick") >= boundary), "waiting")
        transform(consecutive_hops(waiting.unionByName(last))).write.mode("overwrite").parquet(folder("open"))
        spark.createDataFrame([(boundary, since)], VERSION).coalesce(1).write.mode("overwrite").parquet(folder("versions"))
        passing.extend(folder(name) for name in ("last", "waiting", "open"))
        while len(passing) > 6:
            _remove(spark, passing.pop(0))

    return handler


def read_hops(spark: SparkSession, output: str, final_only: bool = False) -> DataFrame:
    """The hops of the newest whole trigger.

    With ``final_only``, without those that pings still on their way may change:
    these hops are never taken back while pings come within the delay.
    """
    version = latest_version(spark, output)
    if version is None:
        raise ValueError(f"no trigger has finished below {output}")
    hops = spark.read.parquet(f"{output}/hops").where(F.col("epoch").between(version.since, version.epoch)).drop("epoch")
    return hops if final_only else hops.unionByName(spark.read.parquet(f"{output}/open/epoch={version.epoch}"))


def late_pings(spark: SparkSession, output: str) -> DataFrame:
    """Pings that came after their hops were final, with the ``epoch`` they came in."""
    try:
        return spark.read.schema(f"{PING}, epoch long").parquet(f"{output}/late")
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], f"{PING}, epoch long")
        raise


def overwrite_version(output: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that replaces a whole table on each trigger without ever
    taking it from its readers; read it with :func:`read_version`."""
    passing: list[str] = []

    def handler(batch: DataFrame, epoch: int) -> None:
        spark, folder = batch.sparkSession, f"{output}/table/epoch={epoch}"
        (transform(batch) if transform else batch).write.mode("overwrite").parquet(folder)
        spark.createDataFrame([(None, epoch)], VERSION).coalesce(1).write.mode("overwrite").parquet(f"{output}/versions/epoch={epoch}")
        passing.append(folder)
        while len(passing) > 2:
            _remove(spark, passing.pop(0))

    return handler


def read_version(spark: SparkSession, output: str) -> DataFrame:
    """The newest whole table that :func:`overwrite_version` wrote."""
    version = latest_version(spark, output)
    if version is None:
        raise ValueError(f"no trigger has finished below {output}")
    return spark.read.parquet(f"{output}/table/epoch={version.epoch}")


def append_version(output: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that adds each trigger's rows to a table; read it with :func:`read_appended`.

    Readers see a trigger's rows all at once or not at all, and a trigger that runs again replaces its own.
    """

    def handler(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/table/epoch={epoch}")
        before = latest_version(batch.sparkSession, output, epoch)
        batch.sparkSession.createDataFrame([(None, before.since if before else epoch)], VERSION) \
            .coalesce(1).write.mode("overwrite").parquet(f"{output}/versions/epoch={epoch}")

    return handler


def read_appended(spark: SparkSession, output: str) -> DataFrame:
    """All rows of the finished triggers of :func:`append_version`."""
    version = latest_version(spark, output)
    if version is None:
        raise ValueError(f"no trigger has finished below {output}")
    return spark.read.parquet(f"{output}/table").where(F.col("epoch").between(version.since, version.epoch)).drop("epoch")


def pings_of(messages: DataFrame) -> DataFrame:
    """Typed pings of live messages; typed pings pass as they are."""
    return parse_ping_messages(messages) if "value" in messages.columns else messages
