WITH lead AS (
  SELECT shipment_id,
         arg_min(elapsed_minutes, (-elapsed_minutes, event_id)) AS lead_minutes,
         arg_min_null(warehouse, (-elapsed_minutes, event_id)) AS warehouse,
         arg_min_null(destination, (-elapsed_minutes, event_id)) AS destination
  FROM silver_shipments
  WHERE status = 'DELIVERED' AND elapsed_minutes IS NOT NULL
  GROUP BY shipment_id
)
SELECT warehouse, destination,
       count(*) AS shipments,
       avg(lead_minutes) AS avg_minutes,
       quantile_cont(lead_minutes, 0.5) AS p50,
       quantile_cont(lead_minutes, 0.9) AS p90,
       quantile_cont(lead_minutes, 0.99) AS p99
FROM lead
WHERE warehouse IS NOT NULL AND destination IS NOT NULL
GROUP BY 1, 2
