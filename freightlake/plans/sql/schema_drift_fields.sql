WITH obj AS (
  SELECT "timestamp", decode(value) AS j
  FROM shipment_messages
  WHERE value IS NOT NULL
), keys AS (
  SELECT "timestamp", unnest(list_distinct(json_keys(j))) AS field_name
  FROM obj
  WHERE json_valid(j) AND json_type(j) = 'OBJECT'
)
SELECT field_name, count(*) AS records, min("timestamp") AS first_seen
FROM keys
WHERE field_name NOT IN ('event_id', 'shipment_id', 'driver_id', 'vehicle_id', 'warehouse', 'destination',
                         'status', 'temperature_c', 'vehicle_speed_kmh', 'fuel_level_pct', 'is_fragile',
                         'estimated_delivery_minutes', 'elapsed_minutes', 'event_time')
GROUP BY field_name
