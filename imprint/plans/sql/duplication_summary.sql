-- Exact duplication summary of the whole ledger.
WITH n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1),
r AS (SELECT l.*, n.c FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h)
SELECT CAST(count_if(c > 1) AS BIGINT) AS duplicate_photos,
       CAST(count(*) AS BIGINT) AS total_photos,
       CAST(count(DISTINCT CASE WHEN c > 1 THEN ThumbnailSHA256Hash END) AS BIGINT) AS duplicate_hashes,
       CAST(count(DISTINCT ThumbnailSHA256Hash) AS BIGINT) AS total_hashes,
       CAST(count(DISTINCT CASE WHEN c > 1 THEN MosquitoHabitatMapperId END) AS BIGINT) AS duplicate_observations,
       CAST(count(DISTINCT MosquitoHabitatMapperId) AS BIGINT) AS total_observations,
       CAST(count(DISTINCT CASE WHEN c > 1 THEN Userid END) AS BIGINT) AS duplicate_users,
       CAST(count(DISTINCT Userid) AS BIGINT) AS total_users
FROM r
