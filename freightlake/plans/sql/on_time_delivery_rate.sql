WITH c AS (
  SELECT warehouse,
         count(*) AS delivered_events,
         count(*) FILTER (WHERE NOT is_delayed) AS on_time_events,
         count(*) FILTER (WHERE is_delayed) AS late_events,
         count(*) FILTER (WHERE is_delayed IS NULL) AS unknown_events
  FROM silver_shipments
  WHERE status = 'DELIVERED' AND warehouse IS NOT NULL
  GROUP BY warehouse
)
SELECT *,
       CASE WHEN on_time_events + late_events > 0
            THEN CAST(on_time_events AS DOUBLE) / (on_time_events + late_events) END AS on_time_rate
FROM c
