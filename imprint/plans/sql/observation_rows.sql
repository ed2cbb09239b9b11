-- All ledger rows regrouped into one row per record.
WITH lists AS (
  SELECT MosquitoHabitatMapperId,
         coalesce(string_agg(PhotoUrl, '; ' ORDER BY _batch_id, _pos) FILTER (WHERE PhotoType = 'LarvaFullBodyPhoto'), '') AS LarvaFullBodyPhotoUrls,
         coalesce(string_agg(PhotoUrl, '; ' ORDER BY _batch_id, _pos) FILTER (WHERE PhotoType = 'WaterSourcePhoto'), '') AS WaterSourcePhotoUrls,
         coalesce(string_agg(PhotoUrl, '; ' ORDER BY _batch_id, _pos) FILTER (WHERE PhotoType = 'AbdomenCloseupPhoto'), '') AS AbdomenCloseupPhotoUrls,
         count(*) AS photos
  FROM photo_ledger GROUP BY 1),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY MosquitoHabitatMapperId ORDER BY CASE PhotoType WHEN 'LarvaFullBodyPhoto' THEN 0 WHEN 'WaterSourcePhoto' THEN 1 WHEN 'AbdomenCloseupPhoto' THEN 2 ELSE 3 END, _batch_id, _pos) AS rn
                          FROM photo_ledger) WHERE rn = 1)
SELECT lists.MosquitoHabitatMapperId, LarvaFullBodyPhotoUrls, WaterSourcePhotoUrls, AbdomenCloseupPhotoUrls,
       firsts.Userid, firsts.MeasuredAt, firsts.Genus, firsts.Comments, CAST(photos AS BIGINT) AS photos
FROM lists JOIN firsts USING (MosquitoHabitatMapperId)
