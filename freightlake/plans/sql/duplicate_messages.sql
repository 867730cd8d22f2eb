WITH decoded_text AS (
  SELECT decode(key) AS kafka_key, decode(value) AS raw_json, topic AS kafka_topic,
         "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS kafka_timestamp
  FROM shipment_messages
), valid_json AS (
  SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS j FROM decoded_text
), objects AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM valid_json
), decoded AS (
  SELECT kafka_key, raw_json, kafka_topic, kafka_partition, kafka_offset, kafka_timestamp,
         CASE WHEN json_type(o, '$.event_id') = 'VARCHAR' THEN json_extract_string(o, '$.event_id')
              WHEN json_type(o, '$.event_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
                THEN CAST(json_extract(o, '$.event_id') AS VARCHAR) END AS event_id,
         CASE WHEN json_type(o, '$.shipment_id') = 'VARCHAR' THEN json_extract_string(o, '$.shipment_id')
              WHEN json_type(o, '$.shipment_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
                THEN CAST(json_extract(o, '$.shipment_id') AS VARCHAR) END AS shipment_id,
         CASE WHEN json_type(o, '$.driver_id') = 'VARCHAR' THEN json_extract_string(o, '$.driver_id')
              WHEN json_type(o, '$.driver_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
                THEN CAST(json_extract(o, '$.driver_id') AS VARCHAR) END AS driver_id,
         CASE WHEN json_type(o, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(o, '$.vehicle_id')
              WHEN json_type(o, '$.vehicle_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
                THEN CAST(json_extract(o, '$.vehicle_id') AS VARCHAR) END AS vehicle_id,
         CASE WHEN json_type(o, '$.warehouse') = 'VARCHAR' THEN json_extract_string(o, '$.warehouse')
              WHEN json_type(o, '$.warehouse') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
                THEN CAST(json_extract(o, '$.warehouse') AS VARCHAR) END AS warehouse,
         CASE WHEN json_type(o, '$.destination') = 'VARCHAR' THEN json_extract_string(o, '$.destination')
              WHEN json_type(o, '$.destination') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
                THEN CAST(json_extract(o, '$.destination') AS VARCHAR) END AS destination,
         CASE WHEN json_type(o, '$.status') = 'VARCHAR' THEN json_extract_string(o, '$.status')
              WHEN json_type(o, '$.status') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
                THEN CAST(json_extract(o, '$.status') AS VARCHAR) END AS status,
         CASE WHEN json_type(o, '$.temperature_c') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(o, '$.temperature_c') AS DOUBLE) END AS temperature_c,
         CASE WHEN json_type(o, '$.vehicle_speed_kmh') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(o, '$.vehicle_speed_kmh') AS INTEGER) END AS vehicle_speed_kmh,
         CASE WHEN json_type(o, '$.fuel_level_pct') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(o, '$.fuel_level_pct') AS INTEGER) END AS fuel_level_pct,
         CASE WHEN json_type(o, '$.is_fragile') = 'BOOLEAN'
              THEN CAST(json_extract_string(o, '$.is_fragile') AS BOOLEAN) END AS is_fragile,
         CASE WHEN json_type(o, '$.estimated_delivery_minutes') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(o, '$.estimated_delivery_minutes') AS INTEGER) END AS estimated_delivery_minutes,
         CASE WHEN json_type(o, '$.elapsed_minutes') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(o, '$.elapsed_minutes') AS INTEGER) END AS elapsed_minutes,
         CASE WHEN json_type(o, '$.event_time') = 'VARCHAR' THEN json_extract_string(o, '$.event_time')
              WHEN json_type(o, '$.event_time') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
                THEN CAST(json_extract(o, '$.event_time') AS VARCHAR) END AS event_time
  FROM objects
)
SELECT event_id,
       count(*) AS copies,
       count(DISTINCT (event_id, shipment_id, driver_id, vehicle_id, warehouse, destination, status, temperature_c,
                       vehicle_speed_kmh, fuel_level_pct, is_fragile, estimated_delivery_minutes, elapsed_minutes,
                       event_time)) AS variants,
       min(kafka_timestamp) AS first_seen,
       max(kafka_timestamp) AS last_seen,
       count(DISTINCT kafka_partition) AS partitions
FROM decoded
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) >= 2
