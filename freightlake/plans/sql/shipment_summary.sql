SELECT shipment_id,
       count(*) AS events,
       min(event_timestamp) AS first_event_at,
       max(event_timestamp) AS last_event_at,
       max(delivery_progress) AS max_progress,
       coalesce(bool_or(status = 'DELIVERED'), false) AS delivered,
       count(*) FILTER (WHERE is_delayed) AS delayed_events,
       count(DISTINCT driver_id) AS drivers,
       count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER (WHERE fuel_risk = 'LOW_FUEL') AS low_fuel_events
FROM silver_shipments
GROUP BY shipment_id
