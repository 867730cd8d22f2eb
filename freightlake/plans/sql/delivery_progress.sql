SELECT status,
       CAST(CASE status WHEN 'CREATED' THEN 1 WHEN 'PICKED_UP' THEN 2 WHEN 'IN_TRANSIT' THEN 3
                        WHEN 'ARRIVED_AT_HUB' THEN 4 WHEN 'OUT_FOR_DELIVERY' THEN 5 WHEN 'DELIVERED' THEN 6
                        ELSE 0 END AS INTEGER) AS delivery_progress,
       count(*) AS rows
FROM bronze_shipments
WHERE status IS NOT NULL
GROUP BY status
