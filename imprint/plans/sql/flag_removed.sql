-- Records that lose at least one photo to deduplication.
WITH n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1),
r AS (SELECT l.*, n.c FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h)
SELECT MosquitoHabitatMapperId, bool_or(c > 1) AS removed, CAST(count_if(c > 1) AS BIGINT) AS removed_photos,
       CAST(count(*) AS BIGINT) AS photos
FROM r GROUP BY MosquitoHabitatMapperId
