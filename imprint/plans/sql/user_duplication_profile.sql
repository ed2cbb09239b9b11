-- Per user: photos, duplicate photos, records, affected records, images, duplicate share.
WITH n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1),
r AS (SELECT l.*, n.c FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h)
SELECT Userid,
       CAST(count(*) AS BIGINT) AS photos,
       CAST(count_if(c > 1) AS BIGINT) AS duplicate_photos,
       CAST(count(DISTINCT MosquitoHabitatMapperId) AS BIGINT) AS observations,
       CAST(count(DISTINCT CASE WHEN c > 1 THEN MosquitoHabitatMapperId END) AS BIGINT) AS affected_observations,
       CAST(count(DISTINCT ThumbnailSHA256Hash) AS BIGINT) AS images,
       CAST(count_if(c > 1) AS DOUBLE) / count(*) AS duplicate_share
FROM r GROUP BY Userid
