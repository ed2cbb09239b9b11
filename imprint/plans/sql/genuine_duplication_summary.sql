-- Duplication summary over ledger rows whose hash is neither an error page's nor the empty body's.
WITH e AS (SELECT DISTINCT sha256(content) AS h FROM thumbnails WHERE status <> 200),
genuine AS (
  SELECT * FROM photo_ledger
  WHERE ThumbnailSHA256Hash <> 'e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855'
    AND ThumbnailSHA256Hash NOT IN (SELECT h FROM e)),
n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM genuine GROUP BY 1),
r AS (SELECT g.*, n.c FROM genuine g JOIN n ON g.ThumbnailSHA256Hash = n.h)
SELECT CAST(count_if(c > 1) AS BIGINT) AS duplicate_photos,
       CAST(count(*) AS BIGINT) AS total_photos,
       CAST(count(DISTINCT CASE WHEN c > 1 THEN ThumbnailSHA256Hash END) AS BIGINT) AS duplicate_hashes,
       CAST(count(DISTINCT ThumbnailSHA256Hash) AS BIGINT) AS total_hashes,
       CAST(count(DISTINCT CASE WHEN c > 1 THEN MosquitoHabitatMapperId END) AS BIGINT) AS duplicate_observations,
       CAST(count(DISTINCT MosquitoHabitatMapperId) AS BIGINT) AS total_observations,
       CAST(count(DISTINCT CASE WHEN c > 1 THEN Userid END) AS BIGINT) AS duplicate_users,
       CAST(count(DISTINCT Userid) AS BIGINT) AS total_users
FROM r
