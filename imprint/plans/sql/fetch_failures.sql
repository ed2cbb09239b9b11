-- Needed thumbnails that could not be hashed, with why.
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
FROM (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS MosquitoHabitatMapperId, string_split(properties.mosquitohabitatmapperAbdomenCloseupPhotoUrls, '; ') AS s FROM cur)),
kept AS (SELECT *, CASE WHEN strpos(token, '/') = 0 THEN token || '/thumb.jpg' ELSE left(token, length(token) - strpos(reverse(token), '/')) || '/thumb.jpg' END AS ThumbnailUrl FROM tok WHERE NOT (contains(token, 'null') OR contains(token, 'rejected') OR contains(token, 'pending approval'))),
new AS (SELECT * FROM kept WHERE token NOT IN (SELECT PhotoUrl FROM photo_ledger)),
needed AS (SELECT ThumbnailUrl, count(*) AS uses, count(DISTINCT MosquitoHabitatMapperId) AS observations FROM new GROUP BY 1),
host AS (SELECT url, any_value(status) AS status, any_value(content) AS content FROM thumbnails GROUP BY url)
SELECT needed.ThumbnailUrl,
       CASE WHEN host.status IS NULL THEN 'missing' ELSE 'http_' || CAST(host.status AS VARCHAR) END AS reason,
       CAST(uses AS BIGINT) AS photo_rows, CAST(observations AS BIGINT) AS observations
FROM needed LEFT JOIN host ON needed.ThumbnailUrl = host.url
WHERE host.status IS NULL OR host.status <> 200
