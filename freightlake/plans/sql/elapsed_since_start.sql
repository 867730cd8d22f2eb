SELECT event_id, shipment_id, elapsed_minutes,
       CAST(floor((epoch_us(event_timestamp)
                   - epoch_us(min(event_timestamp) OVER (PARTITION BY shipment_id))) / 60000000.0) AS BIGINT)
         AS minutes_since_start
FROM silver_shipments
WHERE event_timestamp IS NOT NULL
