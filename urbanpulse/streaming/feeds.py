"""Streaming jobs over landed feeds: bus snapshots and sensor documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.nearest import build_node_tree
from ..operators.relational import JSON_OPTIONS, select_features
from ..plans.fleet import snap_snapshots
from ..sinks.publish import Target, json_payload, publish_entries

CHANNEL_FEATURES = ["temperature", "created_at", "humidity"]


def snap_fleet_handler(nodes: DataFrame, output: str):
    """A ``foreachBatch`` handler that stores every micro-batch's snapped
    sightings as JSON Lines in a folder of their own, ``epoch=<n>`` below
    ``output``; a replayed micro-batch writes the same folder again.  The
    road map's search tree is built once, when the stream starts."""
    tree = build_node_tree(nodes)

    def handler(batch: DataFrame, epoch_id: int) -> None:
        snap_snapshots(batch, tree).write.mode("overwrite").options(**JSON_OPTIONS).json(f"{output}/epoch={epoch_id}")

    return handler


def channel_updates(docs: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Complete documents' features, one JSON entry per kept document."""
    features = features or CHANNEL_FEATURES
    kept = select_features(docs, features, drop_nil=True)
    return kept.select(json_payload(*features, name="entry"))


def channel_feed_handler(send: Target, topic: str = "analytics", event: str = "update",
                         features: list[str] | None = None):
    """A ``foreachBatch`` handler publishing each micro-batch's complete
    documents; the epoch id names the units, so a replayed micro-batch
    resends the same units."""

    def handler(batch: DataFrame, epoch_id: int) -> None:
        publish_entries(channel_updates(batch, features), send, topic, event, epoch=epoch_id)

    return handler
