WITH r AS (
  SELECT *, row_number() OVER (
           PARTITION BY shipment_id
           ORDER BY event_timestamp DESC NULLS LAST, delivery_progress DESC, event_id DESC) AS rn
  FROM silver_shipments
)
SELECT shipment_id, event_id, status, delivery_progress, event_timestamp, driver_id, vehicle_id,
       coalesce(status <> 'DELIVERED', true) AS in_flight
FROM r
WHERE rn = 1
