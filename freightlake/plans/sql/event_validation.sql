SELECT kafka_topic, kafka_partition, kafka_offset, ingestion_timestamp, event_id,
       coalesce(event_id IS NOT NULL AND shipment_id IS NOT NULL AND status IS NOT NULL
                AND fuel_level_pct BETWEEN 0 AND 100 AND vehicle_speed_kmh >= 0, false) AS is_valid
FROM bronze_shipments
