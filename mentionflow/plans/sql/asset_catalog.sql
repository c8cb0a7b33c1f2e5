-- One row per entry of the crawler's asset list, positions from 0, fields as listed.
SELECT (g.i - 1)::INTEGER AS pos,
       cryptocurrencies[g.i].id AS id,
       cryptocurrencies[g.i].name AS name,
       cryptocurrencies[g.i].symbol AS symbol
FROM crawl_assets, range(1, len(cryptocurrencies) + 1) g(i)
