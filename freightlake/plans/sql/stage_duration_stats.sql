WITH reached AS (
  SELECT shipment_id, delivery_progress AS k, min(event_timestamp) AS at,
         arg_min_null(warehouse, (event_timestamp, event_id)) AS warehouse
  FROM silver_shipments
  WHERE event_timestamp IS NOT NULL AND delivery_progress BETWEEN 1 AND 6
  GROUP BY 1, 2
), names AS (
  SELECT * FROM (VALUES (1, 'CREATED'), (2, 'PICKED_UP'), (3, 'IN_TRANSIT'), (4, 'ARRIVED_AT_HUB'),
                        (5, 'OUT_FOR_DELIVERY'), (6, 'DELIVERED')) AS t(k, name)
), d AS (
  SELECT a.warehouse, fa.name AS from_status, fb.name AS to_status,
         (epoch_us(b.at) - epoch_us(a.at)) / 60000000.0 AS minutes
  FROM reached a
  JOIN reached b ON a.shipment_id = b.shipment_id AND b.k = a.k + 1
  JOIN names fa ON fa.k = a.k
  JOIN names fb ON fb.k = b.k
  WHERE a.warehouse IS NOT NULL
)
SELECT warehouse, from_status, to_status,
       count(*) AS shipments,
       avg(minutes) AS avg_minutes,
       quantile_cont(minutes, 0.5) AS median_minutes,
       max(minutes) AS max_minutes
FROM d
GROUP BY 1, 2, 3
