-- One request per source and listed entry: source url, '&q=', the form-encoded name.
-- url_encode writes a space as %20 (and any literal % as %25), so %20 marks spaces only.
SELECT s.name AS topic,
       (g.i - 1)::INTEGER AS pos,
       a.cryptocurrencies[g.i].id AS crypto_id,
       s.url || '&q=' || replace(url_encode(a.cryptocurrencies[g.i].name), '%20', '+') AS request_url
FROM crawl_assets a, range(1, len(a.cryptocurrencies) + 1) g(i), crawl_sources s
