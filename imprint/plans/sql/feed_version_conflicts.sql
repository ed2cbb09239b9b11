-- Records landed more than once in one landing, and how many distinct versions.
SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS MosquitoHabitatMapperId, landed_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT {'g': geometry, 'p': properties}) AS BIGINT) AS distinct_rows
FROM habitat_features GROUP BY 1, 2 HAVING count(*) >= 2
