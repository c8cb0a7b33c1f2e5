-- News and social rows fetched since as_of - 24 hours, with no upper bound.
SELECT
  (SELECT count(*) FROM news_mentions WHERE fetch_date >= {as_of} - INTERVAL 24 HOUR)::BIGINT AS news_count,
  (SELECT count(*) FROM social_mentions WHERE fetch_date >= {as_of} - INTERVAL 24 HOUR)::BIGINT AS social_count
