-- The 20 most repeated images, ties by hash.
WITH n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1),
r AS (SELECT l.*, n.c FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h),
g AS (SELECT ThumbnailSHA256Hash, count(*) AS rows, count(DISTINCT MosquitoHabitatMapperId) AS observations,
             count(DISTINCT Userid) AS users
      FROM r WHERE c > 1 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, ThumbnailSHA256Hash ASC) AS INTEGER) AS rank,
       ThumbnailSHA256Hash, CAST(rows AS BIGINT) AS rows, CAST(observations AS BIGINT) AS observations,
       CAST(users AS BIGINT) AS users
FROM g ORDER BY rank LIMIT 20
