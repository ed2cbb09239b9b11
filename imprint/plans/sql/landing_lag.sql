-- Hours from measurement to first landing, per record with a readable time.
WITH firsts AS (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS id, min(landed_at) AS first_landed_at FROM habitat_features GROUP BY 1),
t AS (SELECT firsts.id, firsts.first_landed_at,
             min(CASE WHEN regexp_full_match(f.properties.mosquitohabitatmapperMeasuredAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(f.properties.mosquitohabitatmapperMeasuredAt, '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC' END) AS measured_at
      FROM habitat_features f JOIN firsts ON f.properties.mosquitohabitatmapperMosquitoHabitatMapperId IS NOT DISTINCT FROM firsts.id AND f.landed_at = firsts.first_landed_at
      GROUP BY 1, 2)
SELECT id AS MosquitoHabitatMapperId, measured_at, first_landed_at,
       (epoch_us(first_landed_at) - epoch_us(measured_at)) / 3600000000.0 AS lag_hours
FROM t WHERE measured_at IS NOT NULL
