-- The export built only from photos whose image occurs exactly once.
WITH n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1),
u AS (SELECT l.* FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h WHERE n.c = 1),
lists AS (SELECT MosquitoHabitatMapperId,
         coalesce(string_agg(PhotoUrl, '; ' ORDER BY _batch_id, _pos) FILTER (WHERE PhotoType = 'LarvaFullBodyPhoto'), '') AS LarvaFullBodyPhotoUrls,
         coalesce(string_agg(PhotoUrl, '; ' ORDER BY _batch_id, _pos) FILTER (WHERE PhotoType = 'WaterSourcePhoto'), '') AS WaterSourcePhotoUrls,
         coalesce(string_agg(PhotoUrl, '; ' ORDER BY _batch_id, _pos) FILTER (WHERE PhotoType = 'AbdomenCloseupPhoto'), '') AS AbdomenCloseupPhotoUrls
  FROM u GROUP BY 1),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY MosquitoHabitatMapperId ORDER BY CASE PhotoType WHEN 'LarvaFullBodyPhoto' THEN 0 WHEN 'WaterSourcePhoto' THEN 1 WHEN 'AbdomenCloseupPhoto' THEN 2 ELSE 3 END, _batch_id, _pos) AS rn
                          FROM u) WHERE rn = 1),
d AS (SELECT data.mosquitohabitatmapperMosquitoHabitatMapperId AS MosquitoHabitatMapperId,
                  coalesce(measuredDate, 'None') AS measuredDate, coalesce(createDate, 'None') AS createDate,
                  coalesce(updateDate, 'None') AS updateDate, coalesce(publishDate, 'None') AS publishDate
           FROM habitat_results),
j AS (SELECT firsts.*, lists.LarvaFullBodyPhotoUrls, lists.WaterSourcePhotoUrls, lists.AbdomenCloseupPhotoUrls,
             d.measuredDate, d.createDate, d.updateDate, d.publishDate
      FROM firsts JOIN lists USING (MosquitoHabitatMapperId) JOIN d ON firsts.MosquitoHabitatMapperId = d.MosquitoHabitatMapperId)
SELECT CASE WHEN j.protocol IS NULL OR j.protocol = 'null' THEN '' ELSE j.protocol END AS mhm_protocol,
       CASE WHEN j.measuredDate IS NULL OR j.measuredDate = 'null' THEN '' ELSE j.measuredDate END AS mhm_measuredDate,
       CASE WHEN j.createDate IS NULL OR j.createDate = 'null' THEN '' ELSE j.createDate END AS mhm_createDate,
       CASE WHEN j.updateDate IS NULL OR j.updateDate = 'null' THEN '' ELSE j.updateDate END AS mhm_updateDate,
       CASE WHEN j.publishDate IS NULL OR j.publishDate = 'null' THEN '' ELSE j.publishDate END AS mhm_publishDate,
       CASE WHEN j.organizationId IS NULL OR j.organizationId = 'null' THEN '' ELSE j.organizationId END AS mhm_organizationId,
       CASE WHEN j.organizationName IS NULL OR j.organizationName = 'null' THEN '' ELSE j.organizationName END AS mhm_organizationName,
       CASE WHEN j.siteId IS NULL OR j.siteId = 'null' THEN '' ELSE j.siteId END AS mhm_siteId,
       CASE WHEN j.siteName IS NULL OR j.siteName = 'null' THEN '' ELSE j.siteName END AS mhm_siteName,
       CASE WHEN j.ExtraData IS NULL OR j.ExtraData = 'null' THEN '' ELSE j.ExtraData END AS mhm_ExtraData,
       CASE WHEN j.AbdomenCloseupPhotoUrls IS NULL OR j.AbdomenCloseupPhotoUrls = 'null' THEN '' ELSE j.AbdomenCloseupPhotoUrls END AS mhm_AbdomenCloseupPhotoUrls,
       CASE WHEN j.LarvaeCount IS NULL OR j.LarvaeCount = 'null' THEN '' ELSE j.LarvaeCount END AS mhm_LarvaeCount,
       CASE WHEN j.MosquitoEggs IS NULL OR j.MosquitoEggs = 'null' THEN '' ELSE j.MosquitoEggs END AS mhm_MosquitoEggs,
       CASE WHEN j.LocationAccuracyM IS NULL OR j.LocationAccuracyM = 'null' THEN '' ELSE j.LocationAccuracyM END AS mhm_LocationAccuracyM,
       CASE WHEN j.MosquitoEggCount IS NULL OR j.MosquitoEggCount = 'null' THEN '' ELSE j.MosquitoEggCount END AS mhm_MosquitoEggCount,
       CASE WHEN j.Comments IS NULL OR j.Comments = 'null' THEN '' ELSE j.Comments END AS mhm_Comments,
       CASE WHEN j.WaterSourcePhotoUrls IS NULL OR j.WaterSourcePhotoUrls = 'null' THEN '' ELSE j.WaterSourcePhotoUrls END AS mhm_WaterSourcePhotoUrls,
       CASE WHEN j.MeasurementLatitude IS NULL OR j.MeasurementLatitude = 'null' THEN '' ELSE j.MeasurementLatitude END AS mhm_Latitude,
       CASE WHEN j.MeasurementLongitude IS NULL OR j.MeasurementLongitude = 'null' THEN '' ELSE j.MeasurementLongitude END AS mhm_Longitude,
       CASE WHEN j.MosquitoHabitatMapperId IS NULL OR j.MosquitoHabitatMapperId = 'null' THEN '' ELSE j.MosquitoHabitatMapperId END AS mhm_MosquitoHabitatMapperId,
       CASE WHEN j.BreedingGroundEliminated IS NULL OR j.BreedingGroundEliminated = 'null' THEN '' ELSE j.BreedingGroundEliminated END AS mhm_BreedingGroundEliminated,
       CASE WHEN j.MeasuredAt IS NULL OR j.MeasuredAt = 'null' THEN '' ELSE j.MeasuredAt END AS mhm_MeasuredAt,
       CASE WHEN j.MeasurementElevation IS NULL OR j.MeasurementElevation = 'null' THEN '' ELSE j.MeasurementElevation END AS mhm_MeasurementElevation,
       CASE WHEN j.Userid IS NULL OR j.Userid = 'null' THEN '' ELSE j.Userid END AS mhm_Userid,
       CASE WHEN j.Genus IS NULL OR j.Genus = 'null' THEN '' ELSE j.Genus END AS mhm_Genus,
       CASE WHEN j.LocationMethod IS NULL OR j.LocationMethod = 'null' THEN '' ELSE j.LocationMethod END AS mhm_LocationMethod,
       CASE WHEN j.WaterSource IS NULL OR j.WaterSource = 'null' THEN '' ELSE j.WaterSource END AS mhm_WaterSource,
       CASE WHEN j.MosquitoAdults IS NULL OR j.MosquitoAdults = 'null' THEN '' ELSE j.MosquitoAdults END AS mhm_MosquitoAdults,
       CASE WHEN j.Species IS NULL OR j.Species = 'null' THEN '' ELSE j.Species END AS mhm_Species,
       CASE WHEN j.MosquitoPupae IS NULL OR j.MosquitoPupae = 'null' THEN '' ELSE j.MosquitoPupae END AS mhm_MosquitoPupae,
       CASE WHEN j.DataSource IS NULL OR j.DataSource = 'null' THEN '' ELSE j.DataSource END AS mhm_DataSource,
       CASE WHEN j.LarvaFullBodyPhotoUrls IS NULL OR j.LarvaFullBodyPhotoUrls = 'null' THEN '' ELSE j.LarvaFullBodyPhotoUrls END AS mhm_LarvaFullBodyPhotoUrls,
       CASE WHEN j.LastIdentifyStage IS NULL OR j.LastIdentifyStage = 'null' THEN '' ELSE j.LastIdentifyStage END AS mhm_LastIdentifyStage,
       CASE WHEN j.WaterSourceType IS NULL OR j.WaterSourceType = 'null' THEN '' ELSE j.WaterSourceType END AS mhm_WaterSourceType,
       CASE WHEN j.GlobeTeams IS NULL OR j.GlobeTeams = 'null' THEN '' ELSE j.GlobeTeams END AS mhm_GlobeTeams
FROM j
WHERE CASE WHEN j.MeasurementLatitude IS NULL OR j.MeasurementLatitude = 'null' THEN '' ELSE j.MeasurementLatitude END <> '' AND CASE WHEN j.MeasurementLongitude IS NULL OR j.MeasurementLongitude = 'null' THEN '' ELSE j.MeasurementLongitude END <> ''
