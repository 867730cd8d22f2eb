WITH chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC,
                                          ingestion_timestamp DESC) AS rn
    FROM bronze_shipments
    WHERE event_id IS NOT NULL)
  WHERE rn = 1
), clean AS (
  SELECT * FROM chosen
  WHERE shipment_id IS NOT NULL AND status IS NOT NULL
    AND coalesce(fuel_level_pct BETWEEN 0 AND 100, false) AND coalesce(vehicle_speed_kmh >= 0, false)
)
SELECT event_id, elapsed_minutes, estimated_delivery_minutes,
       elapsed_minutes > estimated_delivery_minutes AS is_delayed
FROM clean
