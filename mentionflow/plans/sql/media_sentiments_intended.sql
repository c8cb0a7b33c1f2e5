-- Sentiment split of the 3 assets with most mentions fetched in the last 24 hours,
-- with plain per-channel counts.
WITH news AS (
  SELECT crypto_id,
         count_if(fetch_date >= {as_of} - INTERVAL 24 HOUR) AS recent,
         count_if(sentiment_score >= 0) AS pos, count_if(sentiment_score < 0) AS neg
  FROM news_mentions GROUP BY crypto_id
), social AS (
  SELECT crypto_id,
         count_if(fetch_date >= {as_of} - INTERVAL 24 HOUR) AS recent,
         count_if(sentiment_score >= 0) AS pos, count_if(sentiment_score < 0) AS neg
  FROM social_mentions GROUP BY crypto_id
)
SELECT c.crypto_id, c.name AS crypto_name, c.symbol,
       coalesce(n.pos, 0)::BIGINT AS positive_news_sentiment_count,
       coalesce(n.neg, 0)::BIGINT AS negative_news_sentiment_count,
       coalesce(s.pos, 0)::BIGINT AS positive_social_sentiment_count,
       coalesce(s.neg, 0)::BIGINT AS negative_social_sentiment_count
FROM cryptocurrencies c
LEFT JOIN news n ON n.crypto_id = c.crypto_id
LEFT JOIN social s ON s.crypto_id = c.crypto_id
ORDER BY coalesce(n.recent, 0) + coalesce(s.recent, 0) DESC, c.crypto_id
LIMIT 3
