-- Every ledger row whose image occurs more than once, with its number of copies.
WITH n AS (SELECT ThumbnailSHA256Hash AS h, count(*) AS c FROM photo_ledger GROUP BY 1)
SELECT l.ThumbnailSHA256Hash, l.ThumbnailUrl, l.protocol, l.DataSource, l.MeasuredAt, l.PhotoUrl, l.PhotoType, l.WaterSourceType, l.WaterSource, l.MeasurementLatitude, l.MeasurementLongitude, l.LocationMethod, l.LocationAccuracyM, l.MosquitoHabitatMapperId, l.Userid, l.LastIdentifyStage, l.Genus, l.Species, l.MosquitoAdults, l.MosquitoPupae, l.LarvaeCount, l.MosquitoEggs, l.MosquitoEggCount, l.Comments, l.BreedingGroundEliminated, l.GlobeTeams, l.organizationId, l.organizationName, l.siteId, l.siteName, l.ExtraData, l.MeasurementElevation, l._batch_id, l._pos, CAST(n.c AS BIGINT) AS copies
FROM photo_ledger l JOIN n ON l.ThumbnailSHA256Hash = n.h WHERE n.c > 1
