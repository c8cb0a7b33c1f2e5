-- Zero-filled post counts by creation day over the 7 days ending on date(as_of),
-- for the 3 lowest asset ids, oldest day first.
WITH days AS (
  SELECT CAST(({as_of}) AT TIME ZONE 'UTC' AS DATE) - i::INTEGER AS day FROM range(0, 7) t(i)
), assets AS (
  SELECT crypto_id, name, symbol FROM cryptocurrencies ORDER BY crypto_id LIMIT 3
), counts AS (
  SELECT crypto_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
  FROM social_mentions
  GROUP BY 1, 2
)
SELECT a.crypto_id, a.name AS crypto_name, a.symbol,
       list(coalesce(c.n, 0)::BIGINT ORDER BY d.day) AS mentions
FROM assets a
CROSS JOIN days d
LEFT JOIN counts c ON c.crypto_id = a.crypto_id AND c.day = d.day
GROUP BY a.crypto_id, a.name, a.symbol
