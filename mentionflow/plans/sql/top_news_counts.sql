-- Assets with the most articles fetched in the last 7 days, top 3.
SELECT c.crypto_id, c.name AS crypto_name, c.symbol, count(n.id)::BIGINT AS news_count
FROM cryptocurrencies c
JOIN news_mentions n ON n.crypto_id = c.crypto_id
WHERE n.fetch_date >= {as_of} - INTERVAL 7 DAY
GROUP BY c.crypto_id, c.name, c.symbol
ORDER BY news_count DESC, c.crypto_id
LIMIT 3
