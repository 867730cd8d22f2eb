WITH rec AS (
  SELECT DISTINCT ON (kafka_topic, kafka_partition, kafka_offset) kafka_timestamp, event_time
  FROM bronze_shipments
  ORDER BY kafka_topic, kafka_partition, kafka_offset, ingestion_timestamp
), t AS (
  SELECT kafka_timestamp,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
            THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time
                               ELSE event_time || '+00:00' END AS TIMESTAMPTZ)
       END AS ts
  FROM rec
), d AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date,
         (epoch_us(kafka_timestamp) - epoch_us(ts)) / 60000000.0 AS delay
  FROM t
  WHERE ts IS NOT NULL
)
SELECT event_date,
       count(*) AS records,
       count(*) FILTER (WHERE delay > 60) AS late_records,
       max(delay) AS max_delay_minutes,
       count(*) FILTER (WHERE delay < 0) AS early_records
FROM d
GROUP BY event_date
