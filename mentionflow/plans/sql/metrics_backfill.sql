-- Window metrics at every 12-hour point from start to end, for every asset,
-- by joining each time point to the mentions in its closed window.
WITH points AS (
  SELECT {start} + i * INTERVAL 12 HOUR AS as_of
  FROM range(0, 100000) t(i)
  WHERE {start} + i * INTERVAL 12 HOUR <= {end}
), news AS (
  SELECT p.as_of, n.crypto_id, count(*) AS total, avg(n.sentiment_score) AS mean
  FROM points p JOIN news_mentions n
    ON n.fetch_date BETWEEN p.as_of - INTERVAL 24 HOUR AND p.as_of
  GROUP BY 1, 2
), social AS (
  SELECT p.as_of, s.crypto_id, count(*) AS total, avg(s.sentiment_score) AS mean,
         sum(s.comment_count) AS comments, sum(s.score) AS score_sum
  FROM points p JOIN social_mentions s
    ON s.fetch_date BETWEEN p.as_of - INTERVAL 24 HOUR AND p.as_of
  GROUP BY 1, 2
)
SELECT p.as_of, c.crypto_id,
       coalesce(n.total, 0)::BIGINT AS news_count,
       coalesce(s.total, 0)::BIGINT AS social_count,
       n.mean::DOUBLE AS avg_news_sentiment,
       s.mean::DOUBLE AS avg_social_sentiment,
       (greatest(coalesce(n.total, 0), 1) * s.comments)::BIGINT AS total_comments,
       (greatest(coalesce(n.total, 0), 1) * s.score_sum)::BIGINT AS total_score
FROM points p
CROSS JOIN cryptocurrencies c
LEFT JOIN news n ON n.as_of = p.as_of AND n.crypto_id = c.crypto_id
LEFT JOIN social s ON s.as_of = p.as_of AND s.crypto_id = c.crypto_id
