WITH r AS (
  SELECT *, row_number() OVER (
           PARTITION BY shipment_id
           ORDER BY event_timestamp DESC NULLS LAST, delivery_progress DESC, event_id DESC) AS rn
  FROM silver_shipments
), s AS (
  SELECT shipment_id, status, delivery_progress, event_timestamp AS last_event_at,
         (epoch_us((SELECT max(event_timestamp) FROM silver_shipments)) - epoch_us(event_timestamp)) / 3600000000.0
           AS hours_silent
  FROM r
  WHERE rn = 1 AND coalesce(status <> 'DELIVERED', true) AND event_timestamp IS NOT NULL
)
SELECT *, hours_silent >= 24 AS stuck FROM s
