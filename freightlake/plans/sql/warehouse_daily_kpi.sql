SELECT warehouse,
       CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date,
       count(*) AS events,
       count(DISTINCT shipment_id) AS shipments,
       count(*) FILTER (WHERE is_delayed) AS delayed_events,
       count(*) FILTER (WHERE fuel_risk = 'LOW_FUEL') AS low_fuel_events,
       avg(elapsed_minutes) AS avg_elapsed_minutes
FROM silver_shipments
WHERE warehouse IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2
