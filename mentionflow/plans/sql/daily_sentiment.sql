-- Mention counts and mean sentiment per asset and UTC fetch day, for the 7 days ending on
-- date(as_of); only rows fetched up to as_of count; empty days have count 0 and NULL means.
WITH days AS (
  SELECT CAST(({as_of}) AT TIME ZONE 'UTC' AS DATE) - i::INTEGER AS day FROM range(0, 7) t(i)
), news AS (
  SELECT crypto_id, CAST(fetch_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
         sum(sentiment_score)::DOUBLE / nullif(count(sentiment_score), 0) AS a
  FROM news_mentions
  WHERE crypto_id IS NOT NULL AND fetch_date <= {as_of}
  GROUP BY 1, 2
), social AS (
  SELECT crypto_id, CAST(fetch_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
         sum(sentiment_score)::DOUBLE / nullif(count(sentiment_score), 0) AS a
  FROM social_mentions
  WHERE crypto_id IS NOT NULL AND fetch_date <= {as_of}
  GROUP BY 1, 2
)
SELECT d.day, c.crypto_id,
       coalesce(n.n, 0)::BIGINT AS news_count, n.a AS avg_news_sentiment,
       coalesce(s.n, 0)::BIGINT AS social_count, s.a AS avg_social_sentiment
FROM cryptocurrencies c
CROSS JOIN days d
LEFT JOIN news n ON n.crypto_id = c.crypto_id AND n.day = d.day
LEFT JOIN social s ON s.crypto_id = c.crypto_id AND s.day = d.day
