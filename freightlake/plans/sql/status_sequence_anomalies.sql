WITH seq AS (
  SELECT shipment_id, delivery_progress,
         lag(delivery_progress) OVER (
           PARTITION BY shipment_id ORDER BY event_timestamp, delivery_progress, event_id) AS prev
  FROM silver_shipments
  WHERE event_timestamp IS NOT NULL
), back AS (
  SELECT shipment_id,
         count(*) FILTER (WHERE prev > 0 AND delivery_progress > 0 AND prev > delivery_progress) AS backward_steps
  FROM seq
  GROUP BY shipment_id
), per AS (
  SELECT shipment_id,
         count(*) AS events,
         count(*) FILTER (WHERE delivery_progress = 0) AS unknown_status_events
  FROM silver_shipments
  GROUP BY shipment_id
)
SELECT per.shipment_id, per.events, coalesce(back.backward_steps, 0) AS backward_steps, per.unknown_status_events
FROM per LEFT JOIN back USING (shipment_id)
WHERE coalesce(back.backward_steps, 0) > 0 OR per.unknown_status_events > 0
