-- Trailing-window rollup with plain sums: each mention table aggregated alone.
WITH news AS (
  SELECT crypto_id, count(*) AS total, avg(sentiment_score) AS mean
  FROM news_mentions
  WHERE fetch_date BETWEEN {as_of} - INTERVAL 24 HOUR AND {as_of}
  GROUP BY crypto_id
), social AS (
  SELECT crypto_id, count(*) AS total, avg(sentiment_score) AS mean,
         sum(comment_count) AS comments, sum(score) AS score_sum
  FROM social_mentions
  WHERE fetch_date BETWEEN {as_of} - INTERVAL 24 HOUR AND {as_of}
  GROUP BY crypto_id
)
SELECT c.crypto_id,
       coalesce(n.total, 0)::BIGINT AS news_count,
       coalesce(s.total, 0)::BIGINT AS social_count,
       n.mean::DOUBLE AS avg_news_sentiment,
       s.mean::DOUBLE AS avg_social_sentiment,
       s.comments::BIGINT AS total_comments,
       s.score_sum::BIGINT AS total_score
FROM cryptocurrencies c
LEFT JOIN news n ON n.crypto_id = c.crypto_id
LEFT JOIN social s ON s.crypto_id = c.crypto_id
