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
SELECT kafka_key, raw_json, kafka_topic, kafka_partition, kafka_offset, kafka_timestamp,
       event_id, shipment_id, driver_id, vehicle_id, warehouse, destination, status, temperature_c,
       vehicle_speed_kmh, fuel_level_pct, is_fragile, estimated_delivery_minutes, elapsed_minutes, event_time,
       ingestion_timestamp,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
            THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time
                               ELSE event_time || '+00:00' END AS TIMESTAMPTZ)
       END AS event_timestamp,
       CAST(CASE status WHEN 'CREATED' THEN 1 WHEN 'PICKED_UP' THEN 2 WHEN 'IN_TRANSIT' THEN 3
                        WHEN 'ARRIVED_AT_HUB' THEN 4 WHEN 'OUT_FOR_DELIVERY' THEN 5 WHEN 'DELIVERED' THEN 6
                        ELSE 0 END AS INTEGER) AS delivery_progress,
       elapsed_minutes > estimated_delivery_minutes AS is_delayed,
       CASE WHEN fuel_level_pct < 15 THEN 'LOW_FUEL' ELSE 'NORMAL' END AS fuel_risk,
       CASE WHEN vehicle_speed_kmh > 100 THEN 'HIGH_SPEED' ELSE 'NORMAL' END AS speed_risk,
       CASE WHEN temperature_c < 0 THEN 'COLD_RISK'
            WHEN isnan(temperature_c) OR temperature_c > 22 THEN 'HEAT_RISK'
            ELSE 'NORMAL' END AS temperature_risk
FROM clean
