WITH e AS (
  SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS d,
         hour(timezone('UTC', event_timestamp)) AS h,
         shipment_id, is_delayed
  FROM silver_shipments
  WHERE event_timestamp IS NOT NULL
)
SELECT d AS event_date,
       CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day,
       count(*) * count(DISTINCT h) AS total_events,
       count(DISTINCT shipment_id) AS total_shipments,
       count(*) FILTER (WHERE is_delayed) * count(DISTINCT h) AS delayed_events
FROM e
GROUP BY d
