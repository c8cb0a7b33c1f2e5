-- Next offset to read per subscribed topic partition: one past the largest offset.
SELECT topic, partition, max("offset") + 1 AS next_offset
FROM messages
WHERE topic IN (SELECT name FROM crawl_sources)
GROUP BY topic, partition
