WITH timed AS (
  SELECT shipment_id, warehouse, destination, elapsed_minutes, status = 'DELIVERED' AS done,
         bool_or(status = 'DELIVERED') OVER (PARTITION BY shipment_id) AS ever_done,
         event_id
  FROM silver_shipments
),
observed AS (
  SELECT warehouse, destination, elapsed_minutes AS minutes, done
  FROM timed
  WHERE elapsed_minutes IS NOT NULL AND done = ever_done
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY elapsed_minutes DESC, event_id) = 1
),
routes AS (
  SELECT * FROM observed WHERE warehouse IS NOT NULL AND destination IS NOT NULL
),
steps AS (
  SELECT warehouse, destination, minutes, count(*) FILTER (WHERE done) AS delivered,
         sum(count(*)) OVER (PARTITION BY warehouse, destination ORDER BY minutes DESC) AS at_risk
  FROM routes
  GROUP BY 1, 2, 3
)
SELECT warehouse, destination, minutes, at_risk::BIGINT AS at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY warehouse, destination ORDER BY minutes) AS undelivered_share
FROM steps
WHERE delivered > 0
