-- Per landing with app rows: distinct new thumbnails a daily run would fetch.
WITH app AS (SELECT * FROM habitat_features WHERE properties.mosquitohabitatmapperDataSource = 'GLOBE Observer App'),
tok AS (
SELECT landed_at, 'LarvaFullBodyPhoto' AS PhotoType, 0 AS rk,
       unnest(generate_series(0, len(s) - 1)) AS position, unnest(s) AS token
FROM (SELECT landed_at, string_split(properties.mosquitohabitatmapperLarvaFullBodyPhotoUrls, '; ') AS s FROM app)
UNION ALL
SELECT landed_at, 'WaterSourcePhoto' AS PhotoType, 1 AS rk,
       unnest(generate_series(0, len(s) - 1)) AS position, unnest(s) AS token
FROM (SELECT landed_at, string_split(properties.mosquitohabitatmapperWaterSourcePhotoUrls, '; ') AS s FROM app)
UNION ALL
SELECT landed_at, 'AbdomenCloseupPhoto' AS PhotoType, 2 AS rk,
       unnest(generate_series(0, len(s) - 1)) AS position, unnest(s) AS token
FROM (SELECT landed_at, string_split(properties.mosquitohabitatmapperAbdomenCloseupPhotoUrls, '; ') AS s FROM app)),
kept AS (SELECT landed_at, token, CASE WHEN strpos(token, '/') = 0 THEN token || '/thumb.jpg' ELSE left(token, length(token) - strpos(reverse(token), '/')) || '/thumb.jpg' END AS ThumbnailUrl FROM tok WHERE NOT (contains(token, 'null') OR contains(token, 'rejected') OR contains(token, 'pending approval'))),
first AS (SELECT token, min(landed_at) AS f FROM kept GROUP BY token),
new AS (SELECT kept.* FROM kept JOIN first ON kept.token = first.token AND kept.landed_at = first.f
        WHERE kept.token NOT IN (SELECT PhotoUrl FROM photo_ledger)),
per AS (SELECT landed_at, count(DISTINCT ThumbnailUrl) AS k FROM new GROUP BY 1)
SELECT l.landed_at, CAST(coalesce(per.k, 0) AS BIGINT) AS new_thumbnails
FROM (SELECT DISTINCT landed_at FROM app) l LEFT JOIN per ON l.landed_at = per.landed_at
