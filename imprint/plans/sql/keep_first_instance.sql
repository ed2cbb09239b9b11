-- The first copy of every image.
SELECT ThumbnailSHA256Hash, ThumbnailUrl, protocol, DataSource, MeasuredAt, PhotoUrl, PhotoType, WaterSourceType, WaterSource, MeasurementLatitude, MeasurementLongitude, LocationMethod, LocationAccuracyM, MosquitoHabitatMapperId, Userid, LastIdentifyStage, Genus, Species, MosquitoAdults, MosquitoPupae, LarvaeCount, MosquitoEggs, MosquitoEggCount, Comments, BreedingGroundEliminated, GlobeTeams, organizationId, organizationName, siteId, siteName, ExtraData, MeasurementElevation, _batch_id, _pos FROM (
  SELECT *, row_number() OVER (PARTITION BY ThumbnailSHA256Hash ORDER BY MeasuredAt, MosquitoHabitatMapperId, CASE PhotoType WHEN 'LarvaFullBodyPhoto' THEN 0 WHEN 'WaterSourcePhoto' THEN 1 WHEN 'AbdomenCloseupPhoto' THEN 2 ELSE 3 END, _batch_id, _pos) AS rn FROM photo_ledger)
WHERE rn = 1
