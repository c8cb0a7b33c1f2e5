-- The highest-scoring post; NULL scores sort first, ties go to the lowest id.
SELECT id::BIGINT AS id, url
FROM social_mentions
WHERE is_post
ORDER BY score DESC NULLS FIRST, id
LIMIT 1
