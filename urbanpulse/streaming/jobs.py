"""Streaming jobs wired end to end: source -> transform -> sink.

Each returns the started ``StreamingQuery``.  Every job checkpoints on the
writer, in a folder that must live on shared storage; restarting a job
with the same checkpoint resumes after the last committed micro-batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.links import unique_links
from ..runtime import store
from ..sinks.publish import Target
from .feeds import channel_feed_handler, snap_fleet_handler
from .ordered import DEFAULT_DELAY, ordered_hops_handler, overwrite_version, pings_of
from .pings import (ingest_pings, score_hops, score_trajectories, stream_hops, stream_link_anomalies_append,
                    stream_trajectories)
from .sinks import DEFAULT_TRIGGER, for_each_batch, overwrite_parquet, write_stream


def _check_timeout(idle_timeout_ms: int | None, available_now: bool) -> None:
    if idle_timeout_ms and available_now:
        raise ValueError("idle_timeout_ms needs a processing-time trigger, not available_now")


def start_ping_ingest(messages: DataFrame, output: str, checkpoint: str,
                      trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Append every live message as a typed row to the Parquet table at
    ``output``; the file sink commits each micro-batch exactly once."""
    return write_stream(ingest_pings(messages), checkpoint, format="parquet", mode="append",
                        path=output, trigger=trigger, available_now=available_now)


def start_trajectories(messages: DataFrame, output: str, checkpoint: str,
                       trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Keep every vehicle's trajectory and replace the table at ``output``
    with all of them on each trigger (complete mode)."""
    return for_each_batch(stream_trajectories(messages), overwrite_parquet(output), checkpoint,
                          mode="complete", trigger=trigger, available_now=available_now)


def start_link_anomalies(messages: DataFrame, links: DataFrame, thresholds: DataFrame, output: str,
                         checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                         available_now: bool = False) -> StreamingQuery:
    """Score every live hop against the stored link bands; each trigger
    re-derives the hops from the complete trajectories, so the table at
    ``output`` is exact whatever the arrival order."""
    return for_each_batch(stream_trajectories(messages),
                          overwrite_parquet(output, score_trajectories(links, thresholds)),
                          checkpoint, mode="complete", trigger=trigger, available_now=available_now)


def start_hops(messages_or_pings: DataFrame, output: str, checkpoint: str,
               trigger: str = DEFAULT_TRIGGER, available_now: bool = False,
               idle_timeout_ms: int | None = None) -> StreamingQuery:
    """Append each hop once, keeping one ping of state per vehicle.

    ``idle_timeout_ms`` expires idle vehicles by processing time; it is
    meant for processing-time triggers and is refused with
    ``available_now`` (a drain-and-stop run would keep waiting for timeouts).
    """
    from ..operators.readings import parse_ping_messages
    _check_timeout(idle_timeout_ms, available_now)
    pings = messages_or_pings
    if "value" in pings.columns:
        pings = parse_ping_messages(pings)
    return write_stream(stream_hops(pings, idle_timeout_ms), checkpoint, format="parquet",
                        mode="append", path=output, trigger=trigger, available_now=available_now)


def start_link_anomalies_append(messages: DataFrame, links: DataFrame, thresholds: DataFrame,
                                output: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                                available_now: bool = False,
                                idle_timeout_ms: int | None = None) -> StreamingQuery:
    """Append each scored hop once, with bounded per-vehicle state (see
    :func:`start_hops` for ``idle_timeout_ms``)."""
    _check_timeout(idle_timeout_ms, available_now)
    scored = stream_link_anomalies_append(messages, links, thresholds, idle_timeout_ms)
    return write_stream(scored, checkpoint, format="parquet", mode="append", path=output,
                        trigger=trigger, available_now=available_now)


def start_ordered_hops(messages_or_pings: DataFrame, output: str, checkpoint: str, delay: int = DEFAULT_DELAY,
                       trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Hops in the order of ticks, whatever order pings arrive in within ``delay`` ticks;
    later ones are set aside (see :mod:`urbanpulse.streaming.ordered`)."""
    return for_each_batch(pings_of(messages_or_pings), ordered_hops_handler(output, delay), checkpoint,
                          trigger=trigger, available_now=available_now)


def start_ordered_link_anomalies(messages: DataFrame, links: DataFrame, thresholds: DataFrame, output: str, checkpoint: str,
                                 delay: int = DEFAULT_DELAY, exact: bool = False, trigger: str = DEFAULT_TRIGGER,
                                 available_now: bool = False) -> StreamingQuery:
    """Score live hops against the stored link bands, each trigger working on recent pings only.

    With ``exact``, pings later than ``delay`` correct the hops that were final
    before, so the result equals a batch run over all pings whatever their order.
    The links are reduced to one per node pair at the start, not on every trigger.
    """
    roads = store(unique_links(links), f"{output}/links/{uuid.uuid4().hex[:12]}")
    handler = ordered_hops_handler(output, delay, exact, lambda hops: score_hops(hops, roads, thresholds, unique=True))
    return for_each_batch(pings_of(messages), handler, checkpoint, trigger=trigger, available_now=available_now)


def start_versioned_trajectories(messages: DataFrame, output: str, checkpoint: str,
                                 trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Like :func:`start_trajectories`, but readers never miss the table while it is replaced."""
    return for_each_batch(stream_trajectories(messages), overwrite_version(output), checkpoint,
                          mode="complete", trigger=trigger, available_now=available_now)


def start_snap_fleet(snapshots: DataFrame, nodes: DataFrame, output: str, checkpoint: str,
                     trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Append the snapped documents of each landed snapshot to the vehicle
    position collection (JSON Lines at ``output``)."""
    return for_each_batch(snapshots, snap_fleet_handler(nodes, output), checkpoint,
                          trigger=trigger, available_now=available_now)


def start_sensor_channel_feed(documents: DataFrame, send: Target, checkpoint: str,
                              topic: str = "analytics", event: str = "update",
                              trigger: str = DEFAULT_TRIGGER,
                              available_now: bool = False) -> StreamingQuery:
    """Publish each micro-batch's complete sensor readings as update frames."""
    return for_each_batch(documents, channel_feed_handler(send, topic, event), checkpoint,
                          trigger=trigger, available_now=available_now)


def await_all(spark: SparkSession, query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``available_now`` query to drain its input and stop."""
    query.awaitTermination(timeout_s)
    if query.exception():
        raise query.exception()
