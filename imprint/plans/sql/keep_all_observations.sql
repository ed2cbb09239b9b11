-- Every current app record with the URL lists of its unique photos.
WITH latest AS (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS lid, max(landed_at) AS z FROM habitat_features GROUP BY 1),
cur AS (SELECT f.* FROM habitat_features f JOIN latest ON f.properties.mosquitohabitatmapperMosquitoHabitatMapperId IS NOT DISTINCT FROM latest.lid AND f.landed_at = latest.z
        WHERE f.properties.mosquitohabitatmapperDataSource = 'GLOBE Observer App'),
n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1),
u AS (SELECT l.* FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h WHERE n.c = 1),
lists AS (SELECT MosquitoHabitatMapperId,
         coalesce(string_agg(PhotoUrl, '; ' ORDER BY _batch_id, _pos) FILTER (WHERE PhotoType = 'LarvaFullBodyPhoto'), '') AS LarvaFullBodyPhotoUrls,
         coalesce(string_agg(PhotoUrl, '; ' ORDER BY _batch_id, _pos) FILTER (WHERE PhotoType = 'WaterSourcePhoto'), '') AS WaterSourcePhotoUrls,
         coalesce(string_agg(PhotoUrl, '; ' ORDER BY _batch_id, _pos) FILTER (WHERE PhotoType = 'AbdomenCloseupPhoto'), '') AS AbdomenCloseupPhotoUrls,
         count(*) AS k
  FROM u GROUP BY 1),
ids AS (SELECT DISTINCT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS id FROM cur)
SELECT ids.id AS MosquitoHabitatMapperId,
       coalesce(LarvaFullBodyPhotoUrls, '') AS LarvaFullBodyPhotoUrls,
       coalesce(WaterSourcePhotoUrls, '') AS WaterSourcePhotoUrls,
       coalesce(AbdomenCloseupPhotoUrls, '') AS AbdomenCloseupPhotoUrls,
       CAST(coalesce(k, 0) AS BIGINT) AS unique_photos
FROM ids LEFT JOIN lists ON ids.id = lists.MosquitoHabitatMapperId
