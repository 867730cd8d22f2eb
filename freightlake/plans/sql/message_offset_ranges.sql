SELECT topic, "partition",
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM shipment_messages
GROUP BY topic, "partition"
