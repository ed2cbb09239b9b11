-- Per repeated image: rows, records, users, photo types, span of measurement times.
WITH n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1),
r AS (SELECT l.*, n.c FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h)
SELECT ThumbnailSHA256Hash, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT MosquitoHabitatMapperId) AS BIGINT) AS observations,
       CAST(count(DISTINCT Userid) AS BIGINT) AS users,
       CAST(count(DISTINCT PhotoType) AS BIGINT) AS photo_types,
       min(CASE WHEN MeasuredAt <> 'null' THEN MeasuredAt END) AS first_measured_at,
       max(CASE WHEN MeasuredAt <> 'null' THEN MeasuredAt END) AS last_measured_at
FROM r WHERE c > 1 GROUP BY ThumbnailSHA256Hash
