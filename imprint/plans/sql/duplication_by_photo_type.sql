-- Per photo type: photos, duplicate photos, images, repeated images.
WITH n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1),
r AS (SELECT l.*, n.c FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h)
SELECT PhotoType, CAST(count(*) AS BIGINT) AS photos, CAST(count_if(c > 1) AS BIGINT) AS duplicate_photos,
       CAST(count(DISTINCT ThumbnailSHA256Hash) AS BIGINT) AS images,
       CAST(count(DISTINCT CASE WHEN c > 1 THEN ThumbnailSHA256Hash END) AS BIGINT) AS duplicate_images
FROM r GROUP BY PhotoType
