SELECT driver_id,
       CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date,
       count(*) AS events,
       count(DISTINCT shipment_id) AS shipments,
       count(*) FILTER (WHERE status = 'DELIVERED') AS delivered_events,
       count(*) FILTER (WHERE is_delayed) AS delayed_events,
       avg(vehicle_speed_kmh) AS avg_speed
FROM silver_shipments
WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2
