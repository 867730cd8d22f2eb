WITH c AS (
  SELECT shipment_id,
         count(*) AS events,
         count(DISTINCT driver_id) AS drivers,
         count(DISTINCT vehicle_id) AS vehicles,
         count(DISTINCT warehouse) AS warehouses
  FROM silver_shipments
  GROUP BY shipment_id
)
SELECT * FROM c WHERE drivers > 1 OR vehicles > 1 OR warehouses > 1
