WITH rec AS (
  SELECT DISTINCT ON (kafka_topic, kafka_partition, kafka_offset) *
  FROM bronze_shipments
  WHERE event_id IS NOT NULL
  ORDER BY kafka_topic, kafka_partition, kafka_offset, ingestion_timestamp
), t AS (
  SELECT event_id, kafka_timestamp,
         (event_id, shipment_id, driver_id, vehicle_id, warehouse, destination, status, temperature_c,
          vehicle_speed_kmh, fuel_level_pct, is_fragile, estimated_delivery_minutes, elapsed_minutes,
          event_time) AS payload,
         coalesce(shipment_id IS NOT NULL AND status IS NOT NULL
                  AND fuel_level_pct BETWEEN 0 AND 100 AND vehicle_speed_kmh >= 0, false) AS valid
  FROM rec
), g AS (
  SELECT event_id,
         count(*) AS records,
         count(DISTINCT payload) AS versions,
         count(DISTINCT payload) FILTER (WHERE valid) AS valid_versions,
         min(kafka_timestamp) AS first_seen,
         max(kafka_timestamp) AS last_seen
  FROM t GROUP BY event_id
)
SELECT * FROM g WHERE versions >= 2
