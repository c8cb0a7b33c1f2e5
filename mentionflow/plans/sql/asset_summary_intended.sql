-- Per-asset summary with plain volumes: each mention table aggregated alone.
WITH social AS (
  SELECT crypto_id,
         count(*) AS total,
         count_if(fetch_date >= {as_of} - INTERVAL 1 DAY) AS last_day,
         count_if(fetch_date BETWEEN {as_of} - INTERVAL 2 DAY AND {as_of} - INTERVAL 1 DAY) AS prev_day,
         sum(sentiment_score) AS score_sum, count(sentiment_score) AS score_cnt
  FROM social_mentions GROUP BY crypto_id
), news AS (
  SELECT crypto_id, count(*) AS total,
         sum(sentiment_score) AS score_sum, count(sentiment_score) AS score_cnt
  FROM news_mentions GROUP BY crypto_id
)
SELECT c.crypto_id, c.name AS crypto_name, c.symbol,
       coalesce((coalesce(s.last_day, 0) - coalesce(s.prev_day, 0))::DOUBLE * 100.0
                / nullif(coalesce(s.prev_day, 0), 0)::DOUBLE, 0)::DOUBLE AS change,
       coalesce(s.total, 0)::BIGINT AS social_count,
       coalesce(n.total, 0)::BIGINT AS news_count,
       (CASE WHEN coalesce(s.score_cnt, 0) = 0 THEN NULL WHEN s.score_sum >= 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS social_sentiment_score,
       (CASE WHEN coalesce(n.score_cnt, 0) = 0 THEN NULL WHEN n.score_sum >= 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS news_sentiment_score
FROM cryptocurrencies c
LEFT JOIN social s ON s.crypto_id = c.crypto_id
LEFT JOIN news n ON n.crypto_id = c.crypto_id
ORDER BY c.name, c.crypto_id
