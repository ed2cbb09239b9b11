-- Record attributes that changed in the current app feed after the ledger stored them.
WITH latest AS (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS lid, max(landed_at) AS z FROM habitat_features GROUP BY 1),
cur AS (SELECT f.* FROM habitat_features f JOIN latest ON f.properties.mosquitohabitatmapperMosquitoHabitatMapperId IS NOT DISTINCT FROM latest.lid AND f.landed_at = latest.z
        WHERE f.properties.mosquitohabitatmapperDataSource = 'GLOBE Observer App'),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY MosquitoHabitatMapperId ORDER BY CASE PhotoType WHEN 'LarvaFullBodyPhoto' THEN 0 WHEN 'WaterSourcePhoto' THEN 1 WHEN 'AbdomenCloseupPhoto' THEN 2 ELSE 3 END, _batch_id, _pos) AS rn
                          FROM photo_ledger) WHERE rn = 1),
feed AS (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS id, coalesce(properties.mosquitohabitatmapperGenus, 'null') AS Genus, coalesce(properties.mosquitohabitatmapperSpecies, 'null') AS Species, coalesce(properties.mosquitohabitatmapperComments, 'null') AS Comments, coalesce(properties.mosquitohabitatmapperLarvaeCount, 'null') AS LarvaeCount, coalesce(properties.mosquitohabitatmapperMeasuredAt, 'null') AS MeasuredAt, coalesce(properties.mosquitohabitatmapperMeasurementLatitude, 'null') AS MeasurementLatitude, coalesce(properties.mosquitohabitatmapperMeasurementLongitude, 'null') AS MeasurementLongitude FROM cur),
pairs AS (
  SELECT f.MosquitoHabitatMapperId, 'Genus' AS "column", f.Genus AS ledger_value, feed.Genus AS feed_value FROM firsts f JOIN feed ON f.MosquitoHabitatMapperId = feed.id
  UNION ALL SELECT f.MosquitoHabitatMapperId, 'Species' AS "column", f.Species AS ledger_value, feed.Species AS feed_value FROM firsts f JOIN feed ON f.MosquitoHabitatMapperId = feed.id
  UNION ALL SELECT f.MosquitoHabitatMapperId, 'Comments' AS "column", f.Comments AS ledger_value, feed.Comments AS feed_value FROM firsts f JOIN feed ON f.MosquitoHabitatMapperId = feed.id
  UNION ALL SELECT f.MosquitoHabitatMapperId, 'LarvaeCount' AS "column", f.LarvaeCount AS ledger_value, feed.LarvaeCount AS feed_value FROM firsts f JOIN feed ON f.MosquitoHabitatMapperId = feed.id
  UNION ALL SELECT f.MosquitoHabitatMapperId, 'MeasuredAt' AS "column", f.MeasuredAt AS ledger_value, feed.MeasuredAt AS feed_value FROM firsts f JOIN feed ON f.MosquitoHabitatMapperId = feed.id
  UNION ALL SELECT f.MosquitoHabitatMapperId, 'MeasurementLatitude' AS "column", f.MeasurementLatitude AS ledger_value, feed.MeasurementLatitude AS feed_value FROM firsts f JOIN feed ON f.MosquitoHabitatMapperId = feed.id
  UNION ALL SELECT f.MosquitoHabitatMapperId, 'MeasurementLongitude' AS "column", f.MeasurementLongitude AS ledger_value, feed.MeasurementLongitude AS feed_value FROM firsts f JOIN feed ON f.MosquitoHabitatMapperId = feed.id)
SELECT DISTINCT MosquitoHabitatMapperId, "column", ledger_value, feed_value FROM pairs WHERE ledger_value <> feed_value
