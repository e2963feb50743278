"""Publishers that run on the executors.

Rows are never collected to the driver: each partition formats and sends its
own share.  The target is either a folder, in which Spark writes one message
per line, or a sender: any picklable callable ``send(messages: list[str],
unit: str)`` where ``unit`` names the (micro-batch, partition, request) being
sent.  Retried tasks send the same unit again, so a sender that upserts by unit
makes the delivery effectively exactly-once, and any other at-least-once.  In a
folder every micro-batch has a folder of its own, which a replay writes again.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import JSON_OPTIONS

Sender = Callable[[list, str], None]
Target = Sender | str

# Entries that one channel frame carries at most.
FRAME_ENTRIES = 1000


class HttpJsonSender:
    """POSTs each message as a JSON body to ``url`` (one request per message).

    Uses only the standard library; it cannot be exercised without a live
    endpoint.
    """

    def __init__(self, url: str, timeout: float = 30.0):
        self.url = url
        self.timeout = timeout

    def __call__(self, messages: list, unit: str) -> None:
        import urllib.request
        for m in messages:
            req = urllib.request.Request(self.url, data=m.encode("utf-8"), method="POST",
                                         headers={"Content-Type": "application/json"})
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                resp.read()


def _partition_unit(epoch: int | None) -> str:
    ctx = TaskContext.get()
    pid = ctx.partitionId() if ctx is not None else 0
    stage = ctx.stageId() if ctx is not None else 0
    prefix = f"e{epoch:08d}" if epoch is not None else f"s{stage:06d}"
    return f"{prefix}-p{pid:05d}"


def _chunks(items: Iterable, size: int):
    batch = []
    for it in items:
        batch.append(it)
        if len(batch) == size:
            yield batch
            batch = []
    if batch:
        yield batch


def _deliver(texts: DataFrame, requests: Callable[[Iterator[str]], Iterator[list[str]]], to: Target,
             epoch: int | None) -> None:
    """Turn each partition's texts (one column) into requests, lists of messages, and write or send them."""
    if callable(to):
        def send_partition(rows):
            unit = _partition_unit(epoch)
            for i, messages in enumerate(requests(r[0] for r in rows)):
                to(messages, f"{unit}-b{i:06d}")

        texts.foreachPartition(send_partition)
        return

    def lines(batches):
        for messages in requests(t for batch in batches for t in batch.column(0).to_pylist()):
            yield pa.RecordBatch.from_pydict({"value": pa.array(messages, pa.string())})

    folder, mode = (to, "append") if epoch is None else (f"{to}/epoch={epoch}", "overwrite")
    texts.mapInArrow(lines, "value string").write.mode(mode).text(folder)


def publish_bulk(records: DataFrame, to: Target, collection: str = "anomaly",
                 batch_size: int = 51, record: str = "record",
                 epoch: int | None = None) -> None:
    """Publish ``records`` in bulk requests ``{"collection": ..., "data": [...]}``
    of at most ``batch_size`` records each; the last partial batch is sent
    too.  ``record`` is a column holding each record as JSON text."""
    head = json.dumps({"collection": collection})[:-1]

    def requests(texts):
        for batch in _chunks(texts, batch_size):
            yield [f'{head}, "data": [{", ".join(batch)}]}}']

    _deliver(records.select(record), requests, to, epoch)


def channel_frame(topic: str, event: str, payload_json: str) -> str:
    """One channel frame ``{topic, event, payload, ref: ""}``; ``payload`` is
    itself JSON text."""
    return json.dumps({"topic": topic, "event": event, "payload": payload_json, "ref": ""})


def join_frame(topic: str) -> str:
    """The frame that joins ``topic`` before any update is sent on it."""
    return json.dumps({"topic": topic, "event": "phx_join", "payload": {}, "ref": ""})


def publish_channel(payloads: DataFrame, to: Target, topic: str = "analytics",
                    event: str = "update", payload: str = "payload",
                    epoch: int | None = None) -> None:
    """Publish one frame per row of ``payloads`` (a JSON text column) on
    ``topic``.  Every request joins the topic and then sends one frame;
    empty inputs send nothing."""
    _deliver(payloads.select(payload),
             lambda texts: ([join_frame(topic), channel_frame(topic, event, t)] for t in texts), to, epoch)


def publish_entries(entries: DataFrame, to: Target, topic: str = "analytics", event: str = "update",
                    result_feature: str = "data", frame_entries: int = FRAME_ENTRIES,
                    entry: str = "entry", epoch: int | None = None) -> None:
    """Publish JSON entries, one per row, in frames whose payload is
    ``{<result_feature>: [...]}`` with at most ``frame_entries`` of them.
    Rows stay in their partitions, so no key gathers a whole table."""
    head = json.dumps(result_feature)

    def requests(texts):
        for batch in _chunks(texts, frame_entries):
            yield [join_frame(topic), channel_frame(topic, event, f'{{{head}: [{", ".join(batch)}]}}')]

    _deliver(entries.select(entry), requests, to, epoch)


def json_payload(*cols, name: str = "payload") -> F.Column:
    """A struct of ``cols`` as JSON text, nulls written out."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS).alias(name)
