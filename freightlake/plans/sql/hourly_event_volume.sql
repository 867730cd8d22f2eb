SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_timestamp))) AS hour_start,
       status,
       count(*) AS events,
       count(DISTINCT shipment_id) AS shipments
FROM silver_shipments
WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2
