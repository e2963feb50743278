"""Live vehicle pings: landing, trajectories, hops and link anomalies.

Two ways to turn a stream of pings into hops:

* From full trajectories (``complete`` mode).  Every vehicle's whole
  history is kept as state and each trigger re-derives all hops, so the
  result is exact whatever the arrival order; the state grows without
  bound.
* With one ping of state per vehicle (``append`` mode).  Each new ping
  pairs with the vehicle's last one and every hop is emitted once; a ping
  before the stored one arrives too late and is dropped.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators.links import HOP_COLUMNS, hop_speeds, match_links, score_speeds, unique_links
from ..operators.readings import complete_pings, parse_ping_messages

INGEST_COLUMNS = ["msg_offset", "received_at", "key", "uuid", "tick", "node_id", "lat", "lon"]
SCORED_COLUMNS = HOP_COLUMNS + ["link_id", "length", "tick_diff", "speed", "lower_threshold",
                                "upper_threshold", "is_anomaly"]


def ingest_pings(messages: DataFrame) -> DataFrame:
    """One typed row per message, every message kept (malformed values give
    null fields)."""
    return parse_ping_messages(messages).select(*INGEST_COLUMNS)


def stream_trajectories(messages: DataFrame) -> DataFrame:
    """Every vehicle's full trajectory, sorted by (tick, node_id); meant for
    ``complete`` output mode."""
    pings = complete_pings(parse_ping_messages(messages))
    return (pings.groupBy("uuid")
            .agg(F.collect_list(F.struct("tick", "node_id")).alias("__pings"))
            .select("uuid", F.array_sort("__pings").alias("trajectory")))


def trajectory_hops(trajectories: DataFrame) -> DataFrame:
    """Hops from sorted trajectories: element i paired with element i + 1,
    computed inside each row with array functions (no shuffle)."""
    t = F.col("trajectory")
    n = F.size(t)
    pairs = F.arrays_zip(F.slice(t, 1, n - 1).alias("a"), F.slice(t, 2, n - 1).alias("b"))
    return (trajectories.where(n > 1)
            .select("uuid", F.inline(pairs))
            .select("uuid", F.col("a.tick").alias("from_tick"), F.col("a.node_id").alias("from_node"),
                    F.col("b.tick").alias("to_tick"), F.col("b.node_id").alias("to_node")))


def score_hops(hops: DataFrame, links: DataFrame, thresholds: DataFrame, unique: bool = False) -> DataFrame:
    """Hops -> unique links -> speeds -> link bands and flags.  With ``unique``,
    ``links`` are one per (from_node, to_node) already."""
    speeds = hop_speeds(match_links(hops, links if unique else unique_links(links)))
    return score_speeds(speeds, thresholds).select(*SCORED_COLUMNS)


def score_trajectories(links: DataFrame, thresholds: DataFrame):
    """A transform for each trigger's complete trajectories."""
    return lambda trajectories: score_hops(trajectory_hops(trajectories), links, thresholds)


# ------------------------------------------------- bounded state, append mode

HOP_SCHEMA = "uuid string, from_tick long, from_node long, to_tick long, to_node long"
LAST_PING_SCHEMA = "tick long, node_id long"


def _hops_with_state(key, batches, state):
    if state.hasTimedOut:
        state.remove()
        return
    frames = list(batches)
    if not frames:
        return
    pdf = pd.concat(frames, ignore_index=True)
    pdf = pdf.sort_values(["tick", "node_id"], kind="stable")
    if state.exists:
        last_tick, last_node = state.get
        later = (pdf["tick"] > last_tick) | ((pdf["tick"] == last_tick) & (pdf["node_id"] >= last_node))
        pdf = pdf[later]
        ticks = [last_tick] + pdf["tick"].tolist()
        nodes = [last_node] + pdf["node_id"].tolist()
    else:
        ticks = pdf["tick"].tolist()
        nodes = pdf["node_id"].tolist()
    if len(ticks) > 0:
        state.update((int(ticks[-1]), int(nodes[-1])))
    if len(ticks) > 1:
        yield pd.DataFrame({"uuid": key[0], "from_tick": ticks[:-1], "from_node": nodes[:-1],
                            "to_tick": ticks[1:], "to_node": nodes[1:]})


def _hops_with_idle_timeout(timeout_ms: int):
    def fn(key, batches, state):
        yield from _hops_with_state(key, batches, state)
        if state.exists:
            state.setTimeoutDuration(timeout_ms)
    return fn


def stream_hops(pings: DataFrame, idle_timeout_ms: int | None = None) -> DataFrame:
    """Hops across micro-batches with one ping of state per vehicle, each
    hop emitted once (``append`` mode).

    Within a micro-batch a vehicle's pings are sorted by (tick, node_id);
    pings before the stored last ping are late and dropped, so the result
    equals the batch hops when each vehicle's pings arrive in order,
    wherever micro-batches begin.  A repeated ping makes a hop to itself.  Ticks are logical time, so idle vehicles can only expire by
    processing time (``idle_timeout_ms``); off by default.
    """
    pings = complete_pings(pings).select("uuid", "tick", "node_id")
    if idle_timeout_ms:
        return pings.groupBy("uuid").applyInPandasWithState(
            _hops_with_idle_timeout(idle_timeout_ms), HOP_SCHEMA, LAST_PING_SCHEMA, "append",
            GroupStateTimeout.ProcessingTimeTimeout)
    return pings.groupBy("uuid").applyInPandasWithState(
        _hops_with_state, HOP_SCHEMA, LAST_PING_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def stream_link_anomalies_append(messages: DataFrame, links: DataFrame, thresholds: DataFrame,
                                 idle_timeout_ms: int | None = None) -> DataFrame:
    """Live hops with bounded state, scored against link bands; each scored
    hop is emitted once (``append`` mode).  Links and bands are static
    tables joined to the stream."""
    hops = stream_hops(parse_ping_messages(messages), idle_timeout_ms)
    return score_hops(hops, links, thresholds)
