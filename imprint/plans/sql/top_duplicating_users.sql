-- The 25 users with the most duplicate photos, ties by user id as text.
WITH n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1),
r AS (SELECT l.*, n.c FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h),
u AS (SELECT Userid, count_if(c > 1) AS d, count(*) AS p FROM r GROUP BY Userid HAVING count_if(c > 1) > 0)
SELECT CAST(row_number() OVER (ORDER BY d DESC, Userid ASC) AS INTEGER) AS rank, Userid,
       CAST(d AS BIGINT) AS duplicate_photos, CAST(p AS BIGINT) AS photos
FROM u ORDER BY rank LIMIT 25
