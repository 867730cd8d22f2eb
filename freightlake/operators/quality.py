"""Data-quality views over the raw table: rejects, copies, lateness, parse results.

A topic record is identified by (topic, partition, offset); the raw table
may hold a record more than once when a landing batch was replayed, so
record-level counts first collapse those replays with
:func:`freightlake.operators.clean.distinct_records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.functions import columns as C
from freightlake.operators.clean import LATEST_COPY_ORDER, dedupe_events, distinct_records, pick_latest
from freightlake.operators.messages import payload_tuple
from freightlake.schema import COORDINATES, PAYLOAD_FIELDS

LATE_MINUTES = 60.0


def event_time_parse(bronze: DataFrame) -> DataFrame:
    """Each distinct record's event time text and its parsed UTC timestamp."""
    return distinct_records(bronze, ["event_time"]).select(
        *COORDINATES, "event_time", C.event_timestamp("event_time").alias("event_timestamp")
    )


def status_progress(bronze: DataFrame) -> DataFrame:
    """Each distinct non-NULL status with its flow step and its number of raw rows."""
    return (
        bronze.where(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("status", C.delivery_progress("status").alias("delivery_progress"), "rows")
    )


def _broker_delay_minutes() -> F.Column:
    return C.minutes_between(C.event_timestamp("event_time"), F.col("kafka_timestamp"))


def late_arrivals_daily(bronze: DataFrame, late_minutes: float = LATE_MINUTES) -> DataFrame:
    """Per UTC event date: records, records late by over an hour, worst delay, early records."""
    recs = distinct_records(bronze, ["event_time", "kafka_timestamp"]).select(
        C.event_timestamp("event_time").alias("_ts"), _broker_delay_minutes().alias("_delay")
    ).where(F.col("_ts").isNotNull())
    return recs.groupBy(C.utc_date("_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_delay") > late_minutes).alias("late_records"),
        F.max("_delay").alias("max_delay_minutes"),
        F.count_if(F.col("_delay") < 0).alias("early_records"),
    )


def conflicting_event_copies(bronze: DataFrame) -> DataFrame:
    """Event ids whose records carry two or more distinct payloads."""
    recs = distinct_records(bronze, [*PAYLOAD_FIELDS, "kafka_timestamp"]).where(F.col("event_id").isNotNull())
    tup = payload_tuple()
    per_event = recs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(tup).alias("versions"),
        F.count_distinct(F.when(C.is_valid_event(), tup)).alias("valid_versions"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    return per_event.where(F.col("versions") >= 2)


def data_quality_summary(bronze: DataFrame, late_minutes: float = LATE_MINUTES) -> DataFrame:
    """Daily counts by UTC broker date: landed rows, records, replays, rejects, unparseable, resent, late.

    ``resent`` counts records whose event id was already carried by an
    earlier record (by broker time, partition, offset). Per date it equals
    the records with an event id minus the event ids first seen that date,
    so it is computed from two aggregations without joining records back
    to their event ids.
    """
    broker_date = C.utc_date("kafka_timestamp").alias("broker_date")
    landed = bronze.groupBy(broker_date).agg(F.count(F.lit(1)).alias("landed_rows"))
    recs = distinct_records(bronze, [*PAYLOAD_FIELDS, "kafka_timestamp"])
    per_record = recs.groupBy(broker_date).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(C.rejection_reason().isNotNull()).alias("rejected"),
        F.count_if(C.is_unparseable()).alias("unparseable"),
        F.count_if(F.col("event_id").isNotNull()).alias("_with_id"),
        F.count_if(_broker_delay_minutes() > late_minutes).alias("late"),
    )
    first_of_event = (
        recs.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min(F.struct(*["kafka_timestamp", "kafka_partition", "kafka_offset"])).alias("_first"))
        .groupBy(C.utc_date(F.col("_first.kafka_timestamp")).alias("broker_date"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    out = landed.join(per_record, "broker_date", "left").join(first_of_event, "broker_date", "left")
    return out.select(
        "broker_date",
        "landed_rows",
        "records",
        (F.col("landed_rows") - F.col("records")).alias("replayed_rows"),
        "rejected",
        "unparseable",
        (F.col("_with_id") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("resent"),
        "late",
    )


def layer_reconciliation(bronze: DataFrame, clean: DataFrame) -> DataFrame:
    """Where each event stands between the raw and the clean table, as they are.

    ``state`` compares the raw copy that would be chosen today with the clean row:
    ``pending`` (valid, not in the clean table), ``rejected`` (invalid, not there
    either), ``kept`` (invalid, but an earlier copy is there), ``current`` (the same
    payload), ``outdated`` (another payload) or ``clean_only`` (no raw copy left).
    ``landed_rows`` counts raw rows, repeated landings included.
    """
    landed = dedupe_events(bronze, with_copies=True, columns=PAYLOAD_FIELDS).select(
        "event_id", F.col("copies").alias("landed_rows"), C.is_valid_event().alias("valid"), payload_tuple().alias("landed"))
    rows = pick_latest(clean.select("event_id", *LATEST_COPY_ORDER, payload_tuple().alias("cleaned")), ["event_id"], LATEST_COPY_ORDER)
    both = landed.join(rows.select("event_id", "cleaned"), "event_id", "full")
    missing = F.col("cleaned").isNull()
    state = (F.when(F.col("landed").isNull(), "clean_only").when(F.col("valid") & missing, "pending").when(missing, "rejected").when(~F.col("valid"), "kept")
             .when(F.col("landed").eqNullSafe(F.col("cleaned")), "current").otherwise("outdated"))
    return both.select("event_id", state.alias("state"), F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"))
