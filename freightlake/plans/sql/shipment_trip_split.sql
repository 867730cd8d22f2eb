WITH t AS (
  SELECT event_id, shipment_id,
         sum(CASE WHEN status = 'CREATED' THEN 1 ELSE 0 END) OVER (
           PARTITION BY shipment_id ORDER BY event_timestamp, delivery_progress, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS created_so_far,
         sum(CASE WHEN status = 'CREATED' THEN 1 ELSE 0 END) OVER (PARTITION BY shipment_id) AS created
  FROM silver_shipments
  WHERE event_timestamp IS NOT NULL
)
SELECT event_id, shipment_id,
       CAST(greatest(created_so_far, 1) AS BIGINT) AS trip_no,
       CAST(greatest(created, 1) AS BIGINT) AS trips
FROM t
