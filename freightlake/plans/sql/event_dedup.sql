WITH r AS (
  SELECT event_id, kafka_partition, kafka_offset, ingestion_timestamp,
         count(*) OVER (PARTITION BY event_id) AS copies,
         row_number() OVER (PARTITION BY event_id
                            ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC,
                                     ingestion_timestamp DESC) AS rn
  FROM bronze_shipments
  WHERE event_id IS NOT NULL
)
SELECT event_id, kafka_partition, kafka_offset, ingestion_timestamp, copies FROM r WHERE rn = 1
