WITH f AS (
  SELECT shipment_id,
         count(*) AS events,
         count(*) FILTER (WHERE temperature_risk = 'COLD_RISK') AS cold_events,
         count(*) FILTER (WHERE temperature_risk = 'HEAT_RISK') AS heat_events,
         min(temperature_c) FILTER (WHERE NOT isnan(temperature_c)) AS min_temp,
         max(temperature_c) FILTER (WHERE NOT isnan(temperature_c)) AS max_temp
  FROM silver_shipments
  WHERE is_fragile
  GROUP BY shipment_id
)
SELECT * FROM f WHERE cold_events + heat_events > 0
