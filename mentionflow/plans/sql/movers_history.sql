-- The movers change of every asset at each midnight from start_day to end_day.
WITH days AS (
  SELECT {start_day} + i::INTEGER AS day FROM range(0, 100000) t(i) WHERE {start_day} + i::INTEGER <= {end_day}
), sums AS (
  SELECT d.day, s.crypto_id,
         sum(CASE WHEN s.fetch_date >= d.day::TIMESTAMPTZ - INTERVAL 1 DAY THEN s.score END)::BIGINT AS last_total,
         sum(CASE WHEN s.fetch_date <= d.day::TIMESTAMPTZ - INTERVAL 1 DAY THEN s.score END)::BIGINT AS prev_total
  FROM days d JOIN social_mentions s
    ON s.fetch_date BETWEEN d.day::TIMESTAMPTZ - INTERVAL 2 DAY AND d.day::TIMESTAMPTZ
  GROUP BY 1, 2
)
SELECT d.day, c.crypto_id,
       coalesce((x.last_total - x.prev_total)::DOUBLE * 100.0 / nullif(x.prev_total, 0)::DOUBLE, 0)::DOUBLE AS change
FROM days d
CROSS JOIN cryptocurrencies c
LEFT JOIN sums x ON x.day = d.day AND x.crypto_id = c.crypto_id
