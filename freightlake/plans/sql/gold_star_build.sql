SELECT 'dim_driver' AS table_name, count(DISTINCT driver_id) AS rows FROM silver_shipments
UNION ALL SELECT 'dim_vehicle', count(DISTINCT vehicle_id) FROM silver_shipments
UNION ALL SELECT 'dim_warehouse', count(DISTINCT warehouse) FROM silver_shipments
UNION ALL SELECT 'dim_destination', count(DISTINCT destination) FROM silver_shipments
UNION ALL SELECT 'dim_status', count(DISTINCT status) FROM silver_shipments
UNION ALL SELECT 'dim_date', count(DISTINCT date_trunc('hour', timezone('UTC', event_timestamp))) FROM silver_shipments
UNION ALL SELECT 'fact_shipment_events', count(*) FROM silver_shipments
