"""Starting streaming queries with a writer-side checkpoint.

Every query keeps its offsets and state in ``checkpoint`` (a folder on
shared storage), so a stopped query restarts where it left off.  The file
sink and the per-epoch overwrite below are idempotent per micro-batch, so
a restart neither loses nor repeats output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = "10 seconds"


def _with_trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)


def write_stream(df: DataFrame, checkpoint: str, format: str = "console", mode: str = "append",
                 path: str | None = None, trigger: str | None = DEFAULT_TRIGGER,
                 available_now: bool = False, options: dict | None = None,
                 query_name: str | None = None) -> StreamingQuery:
    """Start ``df`` into a sink on a processing-time trigger (or drain what
    is available and stop, with ``available_now``).  The console sink shows
    rows untruncated."""
    writer = df.writeStream.outputMode(mode).format(format).option("checkpointLocation", checkpoint)
    if format == "console":
        writer = writer.option("truncate", "false")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if query_name:
        writer = writer.queryName(query_name)
    writer = _with_trigger(writer, trigger, available_now)
    return writer.start(path) if path else writer.start()


def for_each_batch(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   mode: str = "append", trigger: str | None = DEFAULT_TRIGGER,
                   available_now: bool = False) -> StreamingQuery:
    """Start ``df`` with a batch ``handler(batch_df, epoch_id)`` per trigger."""
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    return _with_trigger(writer, trigger, available_now).start()


def overwrite_parquet(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` handler that replaces the table at ``path`` with
    each trigger's (complete) result, optionally transformed first.  A
    replayed epoch writes the same table again."""

    def handler(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(path)

    return handler
