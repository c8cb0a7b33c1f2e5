-- Every record of a topic named in the source list, once per (topic, partition, offset).
SELECT DISTINCT topic, partition, "offset", "timestamp", value
FROM messages
WHERE topic IN (SELECT name FROM crawl_sources)
