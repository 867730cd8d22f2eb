WITH n AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE driver_id IS NULL) AS driver,
         count(*) FILTER (WHERE vehicle_id IS NULL) AS vehicle,
         count(*) FILTER (WHERE warehouse IS NULL) AS warehouse,
         count(*) FILTER (WHERE destination IS NULL) AS destination,
         count(*) FILTER (WHERE status IS NULL) AS status,
         count(*) FILTER (WHERE event_timestamp IS NULL) AS date
  FROM silver_shipments
)
SELECT dimension, events_without_key, CAST(events_without_key AS DOUBLE) / total AS share
FROM n, (VALUES ('driver'), ('vehicle'), ('warehouse'), ('destination'), ('status'), ('date')) AS d(dimension),
LATERAL (SELECT CASE dimension WHEN 'driver' THEN n.driver WHEN 'vehicle' THEN n.vehicle
                               WHEN 'warehouse' THEN n.warehouse WHEN 'destination' THEN n.destination
                               WHEN 'status' THEN n.status ELSE n.date END AS events_without_key)
