-- Per repeated image: its first copy's record, user, time and type; rows; other records.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ThumbnailSHA256Hash ORDER BY MeasuredAt, MosquitoHabitatMapperId, CASE PhotoType WHEN 'LarvaFullBodyPhoto' THEN 0 WHEN 'WaterSourcePhoto' THEN 1 WHEN 'AbdomenCloseupPhoto' THEN 2 ELSE 3 END, _batch_id, _pos) AS rn,
         count(*) OVER (PARTITION BY ThumbnailSHA256Hash) AS c
  FROM photo_ledger),
spread AS (SELECT ThumbnailSHA256Hash, count(DISTINCT MosquitoHabitatMapperId) AS k FROM photo_ledger GROUP BY 1)
SELECT ranked.ThumbnailSHA256Hash, MosquitoHabitatMapperId AS first_observation, Userid AS first_user,
       MeasuredAt AS first_measured_at, PhotoType AS first_type, CAST(c AS BIGINT) AS rows,
       CAST(k - 1 AS BIGINT) AS later_observations
FROM ranked JOIN spread USING (ThumbnailSHA256Hash)
WHERE rn = 1 AND c > 1
