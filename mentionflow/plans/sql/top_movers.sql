-- Day-over-day change of summed post scores, top 3, ties to the lowest id.
WITH last_day AS (
  SELECT crypto_id, sum(score)::BIGINT AS total
  FROM social_mentions
  WHERE fetch_date >= {as_of} - INTERVAL 1 DAY
  GROUP BY crypto_id
), prev_day AS (
  SELECT crypto_id, sum(score)::BIGINT AS total
  FROM social_mentions
  WHERE fetch_date BETWEEN {as_of} - INTERVAL 2 DAY AND {as_of} - INTERVAL 1 DAY
  GROUP BY crypto_id
)
SELECT c.crypto_id, c.name AS crypto_name, c.symbol,
       coalesce((l.total - p.total)::DOUBLE * 100.0 / nullif(p.total, 0)::DOUBLE, 0)::DOUBLE AS change
FROM cryptocurrencies c
LEFT JOIN last_day l ON l.crypto_id = c.crypto_id
LEFT JOIN prev_day p ON p.crypto_id = c.crypto_id
ORDER BY change DESC, c.crypto_id
LIMIT 3
