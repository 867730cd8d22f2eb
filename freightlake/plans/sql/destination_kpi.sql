SELECT destination,
       count(DISTINCT shipment_id) AS total_shipments,
       count(*) FILTER (WHERE status = 'DELIVERED') AS delivered_shipments,
       count(*) FILTER (WHERE is_delayed) AS delayed_events,
       avg(elapsed_minutes) AS avg_elapsed_minutes
FROM silver_shipments
WHERE destination IS NOT NULL
GROUP BY destination
