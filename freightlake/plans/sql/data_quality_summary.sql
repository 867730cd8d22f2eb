WITH rec AS (
  SELECT DISTINCT ON (kafka_topic, kafka_partition, kafka_offset) *
  FROM bronze_shipments
  ORDER BY kafka_topic, kafka_partition, kafka_offset, ingestion_timestamp
), judged AS (
  SELECT *,
         CAST(timezone('UTC', kafka_timestamp) AS DATE) AS broker_date,
         (event_id IS NULL AND shipment_id IS NULL AND driver_id IS NULL AND vehicle_id IS NULL
          AND warehouse IS NULL AND destination IS NULL AND status IS NULL AND temperature_c IS NULL
          AND vehicle_speed_kmh IS NULL AND fuel_level_pct IS NULL AND is_fragile IS NULL
          AND estimated_delivery_minutes IS NULL AND elapsed_minutes IS NULL AND event_time IS NULL) AS unparseable,
         NOT coalesce(event_id IS NOT NULL AND shipment_id IS NOT NULL AND status IS NOT NULL
                      AND fuel_level_pct BETWEEN 0 AND 100 AND vehicle_speed_kmh >= 0, false) AS rejected,
         event_id IS NOT NULL
           AND row_number() OVER (PARTITION BY event_id
                                  ORDER BY kafka_timestamp, kafka_partition, kafka_offset) > 1 AS resent,
         coalesce((epoch_us(kafka_timestamp) - epoch_us(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
            THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time
                               ELSE event_time || '+00:00' END AS TIMESTAMPTZ)
       END)) / 60000000.0 > 60, false) AS late
  FROM rec
), landed AS (
  SELECT CAST(timezone('UTC', kafka_timestamp) AS DATE) AS broker_date, count(*) AS landed_rows
  FROM bronze_shipments GROUP BY 1
), per AS (
  SELECT broker_date,
         count(*) AS records,
         count(*) FILTER (WHERE rejected) AS rejected,
         count(*) FILTER (WHERE unparseable) AS unparseable,
         count(*) FILTER (WHERE resent) AS resent,
         count(*) FILTER (WHERE late) AS late
  FROM judged GROUP BY 1
)
SELECT landed.broker_date, landed_rows, records, landed_rows - records AS replayed_rows,
       rejected, unparseable, resent, late
FROM landed JOIN per USING (broker_date)
