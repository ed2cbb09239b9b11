-- One row per photo URL of the current app feed.
WITH latest AS (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS lid, max(landed_at) AS z FROM habitat_features GROUP BY 1),
cur AS (SELECT f.* FROM habitat_features f JOIN latest ON f.properties.mosquitohabitatmapperMosquitoHabitatMapperId IS NOT DISTINCT FROM latest.lid AND f.landed_at = latest.z
        WHERE f.properties.mosquitohabitatmapperDataSource = 'GLOBE Observer App'),
tok AS (
SELECT MosquitoHabitatMapperId, Userid, MeasuredAt, 'LarvaFullBodyPhoto' AS PhotoType, 0 AS rk,
       unnest(generate_series(0, len(s) - 1)) AS position, unnest(s) AS token
FROM (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS MosquitoHabitatMapperId, coalesce(properties.mosquitohabitatmapperUserid, 'null') AS Userid, coalesce(properties.mosquitohabitatmapperMeasuredAt, 'null') AS MeasuredAt, string_split(properties.mosquitohabitatmapperLarvaFullBodyPhotoUrls, '; ') AS s FROM cur)
UNION ALL
SELECT MosquitoHabitatMapperId, Userid, MeasuredAt, 'WaterSourcePhoto' AS PhotoType, 1 AS rk,
       unnest(generate_series(0, len(s) - 1)) AS position, unnest(s) AS token
FROM (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS MosquitoHabitatMapperId, coalesce(properties.mosquitohabitatmapperUserid, 'null') AS Userid, coalesce(properties.mosquitohabitatmapperMeasuredAt, 'null') AS MeasuredAt, string_split(properties.mosquitohabitatmapperWaterSourcePhotoUrls, '; ') AS s FROM cur)
UNION ALL
SELECT MosquitoHabitatMapperId, Userid, MeasuredAt, 'AbdomenCloseupPhoto' AS PhotoType, 2 AS rk,
       unnest(generate_series(0, len(s) - 1)) AS position, unnest(s) AS token
FROM (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS MosquitoHabitatMapperId, coalesce(properties.mosquitohabitatmapperUserid, 'null') AS Userid, coalesce(properties.mosquitohabitatmapperMeasuredAt, 'null') AS MeasuredAt, string_split(properties.mosquitohabitatmapperAbdomenCloseupPhotoUrls, '; ') AS s FROM cur))
SELECT MosquitoHabitatMapperId, Userid, MeasuredAt, PhotoType, CAST(position AS BIGINT) AS position,
       token AS PhotoUrl, CASE WHEN strpos(token, '/') = 0 THEN token || '/thumb.jpg' ELSE left(token, length(token) - strpos(reverse(token), '/')) || '/thumb.jpg' END AS ThumbnailUrl
FROM tok WHERE NOT (contains(token, 'null') OR contains(token, 'rejected') OR contains(token, 'pending approval'))
