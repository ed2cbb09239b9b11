-- Duplication summary over each prefix of ledger batches, judged within the prefix.
WITH b AS (SELECT DISTINCT _batch_id AS upto FROM photo_ledger),
p AS (SELECT b.upto, l.* FROM b JOIN photo_ledger l ON l._batch_id <= b.upto),
n AS (SELECT upto, ThumbnailSHA256Hash AS h, count(*) AS c FROM p GROUP BY 1, 2),
r AS (SELECT p.*, n.c FROM p JOIN n ON p.upto = n.upto AND p.ThumbnailSHA256Hash = n.h)
SELECT CAST(upto AS BIGINT) AS _batch_id,
       CAST(count_if(c > 1) AS BIGINT) AS duplicate_photos,
       CAST(count(*) AS BIGINT) AS total_photos,
       CAST(count(DISTINCT CASE WHEN c > 1 THEN ThumbnailSHA256Hash END) AS BIGINT) AS duplicate_hashes,
       CAST(count(DISTINCT ThumbnailSHA256Hash) AS BIGINT) AS total_hashes,
       CAST(count(DISTINCT CASE WHEN c > 1 THEN MosquitoHabitatMapperId END) AS BIGINT) AS duplicate_observations,
       CAST(count(DISTINCT MosquitoHabitatMapperId) AS BIGINT) AS total_observations,
       CAST(count(DISTINCT CASE WHEN c > 1 THEN Userid END) AS BIGINT) AS duplicate_users,
       CAST(count(DISTINCT Userid) AS BIGINT) AS total_users
FROM r GROUP BY upto
