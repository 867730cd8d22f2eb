"""Topic records <-> raw event rows.

Decoding turns the record envelope (binary key and value plus coordinates)
into the raw-table layout and parses the JSON payload against the fixed
14-field schema with ``from_json``: a wrong-typed field becomes NULL while
the others survive, and a payload that is not a JSON object, or has anything
behind it, leaves all 14 fields NULL but keeps the row. Encoding is the inverse. The same code runs
on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from freightlake.schema import BRONZE_COLUMNS, ENVELOPE_COLUMNS, PAYLOAD_FIELDS, PAYLOAD_SCHEMA


def decode_envelope(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text; topic coordinates renamed with a ``kafka_`` prefix."""
    return records.select(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("raw_json"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
    )


_END = "end of payload"


def _whole_object(text: Column, type: DataType) -> Column:
    """Parse text that is one JSON object and nothing else; NULL otherwise.

    ``from_json`` alone passes over what follows the first value. So the text is
    read as the first of two array elements, and the second must still be there.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"event_id":"{_END}"}}]')), ArrayType(type), {"allowSingleQuotes": "false"})
    return F.when((F.size(both) == 2) & (F.get(both, 1)["event_id"] == _END), F.get(both, 0))


def parse_payload(text) -> Column:
    """Parse of a JSON payload into the 14-field event struct, where a field of the wrong type is NULL."""
    return _whole_object(F.col(text) if isinstance(text, str) else text, PAYLOAD_SCHEMA)


def payload_texts(text) -> Column:
    """All top-level fields of a JSON payload as a map of texts; JSON null is NULL."""
    return _whole_object(F.col(text) if isinstance(text, str) else text, MapType(StringType(), StringType()))


def flatten_payload(decoded: DataFrame) -> DataFrame:
    """Lift the parsed payload fields beside the envelope columns."""
    return decoded.select(*ENVELOPE_COLUMNS, parse_payload("raw_json").alias("_payload")).select(
        *ENVELOPE_COLUMNS, *[F.col("_payload")[f].alias(f) for f in PAYLOAD_FIELDS]
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Topic records to raw-table rows without the landing time (20 columns)."""
    return flatten_payload(decode_envelope(records))


def stamp_ingestion(rows: DataFrame, at=None) -> DataFrame:
    """Add ``ingestion_timestamp``: processing time, one value per micro-batch.

    ``at`` fixes the value (a timestamp literal or column) for reproducible runs.
    """
    stamp = F.current_timestamp() if at is None else (at if isinstance(at, Column) else F.lit(at))
    return rows.withColumn("ingestion_timestamp", stamp.cast("timestamp")).select(*BRONZE_COLUMNS)


def encode_events(events: DataFrame) -> DataFrame:
    """Events to keyed records: key is the shipment id, value the 14-field JSON.

    NULL fields are left out of the JSON; NaN temperatures are written as the
    ``NaN`` token, which the decoder reads back as NaN.
    """
    payload = F.to_json(F.struct(*[F.col(f) for f in PAYLOAD_FIELDS]), {"ignoreNullFields": "true"})
    return events.select(
        F.col("event_id"),
        F.col("shipment_id").cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
    )


def offset_ranges(records: DataFrame, topic: str = "topic", partition: str = "partition",
                  offset: str = "offset", value: str = "value") -> DataFrame:
    """First and last offset, record count and NULL-value count per topic partition."""
    return records.groupBy(F.col(topic).alias("topic"), F.col(partition).alias("partition")).agg(
        F.min(offset).alias("min_offset"),
        F.max(offset).alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(value).isNull()).alias("null_values"),
    )


def schema_drift_fields(decoded: DataFrame) -> DataFrame:
    """Top-level payload field names outside the declared schema, with counts.

    Names compare exactly, so a mis-cased ``Status`` is reported. Each record
    counts once per name; values that are not JSON objects are ignored.
    """
    keys = F.array_distinct(F.map_keys(payload_texts("raw_json")))
    known = F.array(*[F.lit(f) for f in PAYLOAD_FIELDS])
    return (
        decoded.select(F.explode(F.array_except(keys, known)).alias("field_name"), "kafka_timestamp")
        .groupBy("field_name")
        .agg(F.count(F.lit(1)).alias("records"), F.min("kafka_timestamp").alias("first_seen"))
    )


def payload_tuple() -> Column:
    """The 14 parsed fields as one struct; grouping treats NULL = NULL and NaN = NaN."""
    return F.struct(*[F.col(f) for f in PAYLOAD_FIELDS])


def duplicate_messages(decoded: DataFrame) -> DataFrame:
    """Event ids carried by two or more records, with payload variants and time spread."""
    return (
        decoded.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(payload_tuple()).alias("variants"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
            F.count_distinct("kafka_partition").alias("partitions"),
        )
        .where(F.col("copies") >= 2)
    )
