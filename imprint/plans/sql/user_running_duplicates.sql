-- Per record: its user's running total of duplicate photos, by (time, id) as text.
WITH n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1),
r AS (SELECT l.*, n.c FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h),
o AS (SELECT MosquitoHabitatMapperId, min(Userid) AS Userid, min(MeasuredAt) AS MeasuredAt,
             count_if(c > 1) AS duplicate_photos
      FROM r GROUP BY MosquitoHabitatMapperId)
SELECT Userid, MosquitoHabitatMapperId, MeasuredAt, CAST(duplicate_photos AS BIGINT) AS duplicate_photos,
       CAST(sum(duplicate_photos) OVER (PARTITION BY Userid ORDER BY MeasuredAt, MosquitoHabitatMapperId
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_duplicates
FROM o
