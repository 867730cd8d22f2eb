SELECT DISTINCT ON (kafka_topic, kafka_partition, kafka_offset) kafka_topic, kafka_partition, kafka_offset, event_time,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
            THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time
                               ELSE event_time || '+00:00' END AS TIMESTAMPTZ)
       END AS event_timestamp
FROM bronze_shipments
ORDER BY kafka_topic, kafka_partition, kafka_offset, ingestion_timestamp
