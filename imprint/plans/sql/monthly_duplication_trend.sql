-- Per month of measurement: photos, duplicate photos, users, images first seen that month.
WITH n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1),
r AS (SELECT l.*, n.c FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h),
s AS (SELECT CASE WHEN MeasuredAt = 'null' THEN NULL ELSE substr(MeasuredAt, 1, 7) END AS month, count(*) AS photos, count_if(c > 1) AS duplicate_photos,
             count(DISTINCT Userid) AS users
      FROM r GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ThumbnailSHA256Hash ORDER BY MeasuredAt, MosquitoHabitatMapperId, CASE PhotoType WHEN 'LarvaFullBodyPhoto' THEN 0 WHEN 'WaterSourcePhoto' THEN 1 WHEN 'AbdomenCloseupPhoto' THEN 2 ELSE 3 END, _batch_id, _pos) AS rn FROM photo_ledger),
f AS (SELECT CASE WHEN MeasuredAt = 'null' THEN NULL ELSE substr(MeasuredAt, 1, 7) END AS month, count(*) AS k FROM ranked WHERE rn = 1 GROUP BY 1)
SELECT s.month, CAST(photos AS BIGINT) AS photos, CAST(duplicate_photos AS BIGINT) AS duplicate_photos,
       CAST(users AS BIGINT) AS users, CAST(coalesce(f.k, 0) AS BIGINT) AS first_seen_images
FROM s LEFT JOIN f ON s.month IS NOT DISTINCT FROM f.month
