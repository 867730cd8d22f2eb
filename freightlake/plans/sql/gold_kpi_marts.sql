SELECT 'warehouse_kpi' AS table_name, count(DISTINCT warehouse) AS rows FROM silver_shipments
UNION ALL SELECT 'driver_kpi', count(DISTINCT driver_id) FROM silver_shipments
UNION ALL SELECT 'vehicle_kpi', count(DISTINCT vehicle_id) FROM silver_shipments
UNION ALL SELECT 'status_kpi', count(DISTINCT status) FROM silver_shipments
UNION ALL SELECT 'daily_kpi', count(DISTINCT CAST(timezone('UTC', event_timestamp) AS DATE)) FROM silver_shipments
