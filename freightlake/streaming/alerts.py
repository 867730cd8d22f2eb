"""Risk alerts from the topic stream: one for each episode of risky readings of a shipment.

Each micro-batch appends its valid copies to an event table, finds the episodes of
the shipments it touched anew, and merges them into the alert table. So a late or
corrected event may split, join or remove alerts, and the alerts don't depend on how
the stream is cut into batches. Both writes carry the batch id: a batch that runs
again after a crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlake.operators.clean import pick_latest
from freightlake.operators.messages import decode_messages, stamp_ingestion
from freightlake.operators.sequence import runs
from freightlake.sources.tables import append_batch, latest_snapshot, merge_table, read_table
from freightlake.streaming.merge import WIN_ORDER, batch_winners

RISKS = ["fuel_risk", "speed_risk", "temperature_risk"]
ALERT_KEY = ["risk", "first_event_id"]
_STORED = ["event_id", "shipment_id", "event_timestamp", *RISKS, *WIN_ORDER]


def risk_episodes(events: DataFrame) -> DataFrame:
    """Longest runs of a shipment's events with the same risk label, each kind of risk apart.

    Events without a time are passed over. ``cleared_at`` is the time of the next
    event after the episode, NULL while there is none.
    """
    labels = F.explode(F.array(*[F.struct(F.lit(r).alias("kind"), F.col(r).alias("risk")) for r in RISKS]))
    rows = events.where(F.col("event_timestamp").isNotNull()).select("shipment_id", "event_timestamp", "event_id", labels.alias("l"))
    tracks = rows.select(F.struct("shipment_id", "l.kind").alias("track"), "event_timestamp", "event_id", "l.risk")
    found = runs(tracks, "track", "event_timestamp", ["event_timestamp", "event_id"], "risk").where("risk <> 'NORMAL'")
    return found.select("track.shipment_id", "risk", "first_event_id", F.col("first_event_timestamp").alias("started_at"),
                        F.col("last_ts").alias("last_seen_at"), F.col("rows").alias("events"), F.col("next_ts").alias("cleared_at"))


def _current_events(spark: SparkSession, path: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The shipments that a batch touched, and the newest copies of their events.

    A corrected copy can move an event to another shipment, so those that its
    earlier copies named are touched too.
    """
    copies = spark.read.parquet(path).where(F.col("batch_id").cast("long") <= batch_id)
    changed = copies.where(F.col("batch_id").cast("long") == batch_id).select("event_id")
    touched = copies.join(changed, "event_id", "left_semi").select("shipment_id").distinct()
    ids = copies.join(touched, "shipment_id", "left_semi").select("event_id").distinct()
    newest = pick_latest(copies.join(ids, "event_id", "left_semi").select(*_STORED), ["event_id"], WIN_ORDER)
    return touched, newest.join(touched, "shipment_id", "left_semi")


def merge_alerts(batch: DataFrame, batch_id: int, root: str, format: str = "parquet") -> None:
    """Take a micro-batch of parsed records into the events and alerts under ``root``."""
    spark = batch.sparkSession
    append_batch(batch_winners(batch).select(*_STORED), f"{root}/events", batch_id)
    path = f"{root}/alerts"
    applied = latest_snapshot(spark, path)
    if applied is not None and applied >= batch_id:
        return
    touched, events = _current_events(spark, f"{root}/events", batch_id)
    fresh = risk_episodes(events).withColumn("gone", F.lit(False))
    if applied is not None or format != "parquet" and batch_id:
        earlier = read_table(spark, path, format).join(touched, "shipment_id", "left_semi")
        over = earlier.join(fresh.select(*ALERT_KEY), ALERT_KEY, "left_anti").withColumn("gone", F.lit(True))
        fresh = fresh.unionByName(over)
    merge_table(spark, fresh, path, ALERT_KEY, format, version=batch_id, deleted="gone")


def start_risk_alerts(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, format: str = "parquet") -> StreamingQuery:
    """Keep the alerts under ``root`` current from a stream of topic records."""
    return (
        stamp_ingestion(decode_messages(records)).writeStream.foreachBatch(lambda batch, batch_id: merge_alerts(batch, batch_id, root, format))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def alerts(spark: SparkSession, root: str, format: str = "parquet") -> DataFrame:
    """The current alerts."""
    return read_table(spark, f"{root}/alerts", format)
