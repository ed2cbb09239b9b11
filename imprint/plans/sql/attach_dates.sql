-- Records regrouped from unique photos, joined to the date feed.
WITH n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1),
u AS (SELECT l.* FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h WHERE n.c = 1),
lists AS (SELECT MosquitoHabitatMapperId,
         coalesce(string_agg(PhotoUrl, '; ' ORDER BY _batch_id, _pos) FILTER (WHERE PhotoType = 'LarvaFullBodyPhoto'), '') AS LarvaFullBodyPhotoUrls,
         coalesce(string_agg(PhotoUrl, '; ' ORDER BY _batch_id, _pos) FILTER (WHERE PhotoType = 'WaterSourcePhoto'), '') AS WaterSourcePhotoUrls,
         coalesce(string_agg(PhotoUrl, '; ' ORDER BY _batch_id, _pos) FILTER (WHERE PhotoType = 'AbdomenCloseupPhoto'), '') AS AbdomenCloseupPhotoUrls
  FROM u GROUP BY 1),
d AS (SELECT data.mosquitohabitatmapperMosquitoHabitatMapperId AS MosquitoHabitatMapperId,
                  coalesce(measuredDate, 'None') AS measuredDate, coalesce(createDate, 'None') AS createDate,
                  coalesce(updateDate, 'None') AS updateDate, coalesce(publishDate, 'None') AS publishDate
           FROM habitat_results)
SELECT lists.MosquitoHabitatMapperId, LarvaFullBodyPhotoUrls, WaterSourcePhotoUrls, AbdomenCloseupPhotoUrls,
       measuredDate, createDate, updateDate, publishDate
FROM lists JOIN d ON lists.MosquitoHabitatMapperId = d.MosquitoHabitatMapperId
