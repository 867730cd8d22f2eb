WITH c AS (
  SELECT shipment_id, count(*) AS events FROM silver_shipments GROUP BY shipment_id
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY events DESC, shipment_id ASC) AS INTEGER) AS rank,
         shipment_id, events
  FROM c
)
SELECT rank, shipment_id, events,
       CAST(events AS DOUBLE) / (SELECT count(*) FROM silver_shipments) AS share
FROM r
WHERE rank <= 20
