SELECT warehouse, destination,
       count(DISTINCT shipment_id) AS total_shipments,
       count(*) AS events,
       count(*) FILTER (WHERE status = 'DELIVERED') AS delivered_events,
       count(*) FILTER (WHERE is_delayed) AS delayed_events,
       avg(elapsed_minutes) AS avg_elapsed_minutes
FROM silver_shipments
WHERE warehouse IS NOT NULL AND destination IS NOT NULL
GROUP BY warehouse, destination
