-- Tokens of the current app feed that are not photos, with the rule that drops each.
WITH latest AS (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS lid, max(landed_at) AS z FROM habitat_features GROUP BY 1),
cur AS (SELECT f.* FROM habitat_features f JOIN latest ON f.properties.mosquitohabitatmapperMosquitoHabitatMapperId IS NOT DISTINCT FROM latest.lid AND f.landed_at = latest.z
        WHERE f.properties.mosquitohabitatmapperDataSource = 'GLOBE Observer App'),
tok AS (
SELECT MosquitoHabitatMapperId, 'LarvaFullBodyPhoto' AS PhotoType, 0 AS rk,
       unnest(generate_series(0, len(s) - 1)) AS position, unnest(s) AS token
FROM (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS MosquitoHabitatMapperId, string_split(properties.mosquitohabitatmapperLarvaFullBodyPhotoUrls, '; ') AS s FROM cur)
UNION ALL
SELECT MosquitoHabitatMapperId, 'WaterSourcePhoto' AS PhotoType, 1 AS rk,
       unnest(generate_series(0, len(s) - 1)) AS position, unnest(s) AS token
FROM (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS MosquitoHabitatMapperId, string_split(properties.mosquitohabitatmapperWaterSourcePhotoUrls, '; ') AS s FROM cur)
UNION ALL
SELECT MosquitoHabitatMapperId, 'AbdomenCloseupPhoto' AS PhotoType, 2 AS rk,
       unnest(generate_series(0, len(s) - 1)) AS position, unnest(s) AS token
FROM (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS MosquitoHabitatMapperId, string_split(properties.mosquitohabitatmapperAbdomenCloseupPhotoUrls, '; ') AS s FROM cur))
SELECT MosquitoHabitatMapperId, PhotoType, CAST(position AS BIGINT) AS position, token,
       CASE WHEN contains(token, 'null') THEN 'contains_null' ELSE 'moderation' END AS reason
FROM tok WHERE NOT (NOT (contains(token, 'null') OR contains(token, 'rejected') OR contains(token, 'pending approval')))
