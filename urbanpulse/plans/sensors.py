"""Jobs over the sensor reading collection and other configured jobs.

Sensor documents carry temperature, humidity and pressure readings of a
device with the time they were stored (``created_at``).  These jobs filter
and project them, publish complete readings on a channel, and dump the
collection as Extended JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import utc_date
from ..operators.relational import drop_nulls as _drop_nulls
from ..operators.relational import feature_payloads, get_array_item as _get_array_item
from ..operators.relational import select_features
from ..runtime import run_folder, table
from ..sinks.files import export_json
from ..sources.documents import read_documents
from ..sinks.publish import Target, publish_channel
from .pipeline import run_pipeline

CHANNEL_FEATURES = ["temperature", "created_at", "humidity"]


def sensor_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "sensor_documents")


def drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor documents with no null and no NaN in any top-level field."""
    return _drop_nulls(sensor_documents(spark, tables_dir))


def get_array_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bus-feed snapshot's first line (null when the list is empty)."""
    snaps = table(spark, tables_dir, "fleet_snapshots").select("snapshot_id", "fetched_at", "l")
    return _get_array_item(snaps, "l", 0, "first_line")


def filtered_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured job: humid environment readings projected to three fields."""
    return run_pipeline(spark, [
        ("table", {"path": f"{tables_dir}/sensor_documents.parquet"}),
        ("where_query", {"query": "humidity >= 90 AND capability = 'environment_monitoring'"}),
        ("select_query", {"query": ["uuid", "created_at", "temperature"]}),
    ])


def channel_entries(docs: DataFrame, topic: str = "analytics", event: str = "update",
                    features: list[str] | None = None) -> DataFrame:
    """Complete documents' features grouped per UTC day of ``created_at``,
    sorted by created_at, then the other features; one frame per day."""
    features = features or CHANNEL_FEATURES
    kept = select_features(docs, features, drop_nil=True)
    per_day = feature_payloads(kept, features, utc_date(F.col("created_at")), "data",
                               sort_by=["created_at"] + [f for f in features if f != "created_at"],
                               key_name="day")
    return per_day.select(F.lit(topic).alias("topic"), F.lit(event).alias("event"),
                          "day", "entries", "payload")


def publish_sensor_feed(docs: DataFrame, send: Target, topic: str = "analytics",
                        event: str = "update", store: str | None = None) -> DataFrame:
    """Publish each day's complete readings as one update frame (after a join
    frame); nothing is sent when no document is kept.  With ``store`` the
    frames are computed once into that Parquet folder and published from it."""
    frames = channel_entries(docs, topic, event)
    if store:
        frames.write.mode("overwrite").parquet(store)
        frames = docs.sparkSession.read.parquet(store)
    publish_channel(frames, send, topic=topic, event=event)
    return frames.drop("payload")


def sensor_channel_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured job: read the collection, keep complete readings and
    publish them on channel ``analytics`` (written to a folder below the
    shared one).  Returns the published rows."""
    docs = read_documents(spark, f"{tables_dir}/sensor_documents.parquet", format="parquet")
    out = run_folder(spark, "sensor_channel_feed")
    return publish_sensor_feed(docs, f"{out}/frames", store=f"{out}/entries")


def export_sensor_documents(spark: SparkSession, tables_dir: str,
                            output: str | None = None) -> DataFrame:
    """Dump the whole collection as Extended JSON Lines into a fresh folder
    and return it as read back by the document reader."""
    output = output or f"{run_folder(spark, 'sensor_export')}/documents"
    docs = sensor_documents(spark, tables_dir)
    export_json(docs, output)
    return read_documents(spark, output, schema=docs.schema)


def configured_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A job as a user would configure it: store the complete sensor
    documents; then read the segment collector's answers (a new source
    replaces the table), type the readings, drop those without a speed,
    flag them with the robust detector, store the flagged documents and
    return them."""
    out = run_folder(spark, "configured_job")
    return run_pipeline(spark, [
        ("table", {"path": f"{tables_dir}/sensor_documents.parquet"}),
        ("drop_nulls", {}),
        ("write_documents", {"location": f"{out}/complete_sensor_documents"}),
        ("read_capability", {"location": f"{tables_dir}/segment_resources.parquet",
                             "capability": "edge_monitoring"}),
        ("explode_capability", {"capability": "edge_monitoring"}),
        ("normalize_segments", {}),
        ("where_query", {"query": "avg_speed IS NOT NULL"}),
        ("mad_anomalies", {}),
        ("where_query", {"query": "is_anomaly"}),
        ("write_documents", {"location": f"{out}/anomalies"}),
    ])


MEASURES = ["temperature", "humidity", "pressure"]
# The sensors' own mark for a missing value.
PLACEHOLDER = -999


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every document with a ``reason`` to reject it: ``empty``, ``duplicate`` or null.

    A document is empty if all its measures are null, NaN or the placeholder.
    Documents with the same sensor, capability, device time and measures are copies;
    the first one stored stays, by ``created_at`` (nulls last) and then ``_id``.
    Copies are found from small rows, pre-aggregated before they are shuffled.
    """
    known = [_known_value(c).alias(c) for c in MEASURES]
    alone = F.when(F.col("uuid").isNull() | F.col("date").isNull(), F.col("_id")).alias("alone")
    full = F.coalesce(*[_known_value(c) for c in MEASURES]).isNotNull()
    first = docs.where(full).groupBy("uuid", "capability", "date", *known, alone) \
        .agg(F.min(F.struct(F.col("created_at").isNull(), "created_at", "_id"))["_id"].alias("first")).select("first")
    reason = F.when(~full, "empty").when(F.col("first").isNull(), "duplicate")
    return docs.join(first, docs["_id"] == first["first"], "left").withColumn("reason", reason).drop("first")


def _known_value(measure: str):
    c = F.col(measure)
    return F.when(~F.isnan(c) & (c != PLACEHOLDER), c)


def curated_sensor_documents(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The sensor collection without copies, empty documents and placeholder values.

    Stores the clean table as ``documents`` and the rejected ones, unaltered and with
    their reason, as ``quarantine`` below ``output``.  Each document is judged once, so it is in
    exactly one of them.
    """
    output, docs = output or run_folder(spark, "curated_sensors"), sensor_documents(spark, tables_dir)
    judge_documents(docs).write.parquet(f"{output}/judged")
    judged = spark.read.parquet(f"{output}/judged")
    judged.where("reason is not null").write.parquet(f"{output}/quarantine")
    judged.where("reason is null").withColumns({c: _known_value(c) for c in MEASURES}).select(*docs.columns).write.parquet(f"{output}/documents")
    return spark.read.parquet(f"{output}/documents")


def publish_speed_anomalies(spark: SparkSession, answers: str, output: str, k: float = 3.0) -> DataFrame:
    """Configured job: collector answers in, abnormal segment speeds out on channel ``analytics``.

    ``answers`` holds landed collector answers.  Counts per flag go to ``flag_counts`` and
    the channel's frames to ``frames`` below ``output``; returns the records.
    """
    features = ["locations", "hour", "date", "avg_speed"]
    return run_pipeline(spark, [
        ("read_resources", {"location": answers}),
        ("sigma_anomalies", {"k": k}),
        ("store", {"path": f"{output}/scored"}),
        ("count_by_flag", {"path": f"{output}/flag_counts"}),
        ("where_query", {"query": "is_anomaly"}),
        ("anomaly_records", {}),
        ("publish_channel", {"send": f"{output}/frames", "features": features, "drop_nil": True,
                             "result_feature": "data", "topic": "analytics", "event": "update"}),
    ])
