-- Places per repeated image and the greatest distance between any two, over all pairs.
WITH errors AS (SELECT sha256(content) AS h FROM thumbnails WHERE status <> 200 UNION SELECT sha256(''::BLOB)),
parsed AS (SELECT ThumbnailSHA256Hash AS h, MosquitoHabitatMapperId AS o, Userid AS u,
                  CASE WHEN regexp_full_match(MeasurementLatitude, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(MeasurementLatitude AS DOUBLE) END AS lat,
                  CASE WHEN regexp_full_match(MeasurementLongitude, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(MeasurementLongitude AS DOUBLE) END AS lon
           FROM photo_ledger WHERE ThumbnailSHA256Hash NOT IN (SELECT h FROM errors)),
placed AS (SELECT * FROM parsed WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
places AS (SELECT DISTINCT h, lat, lon, cos(radians(lat)) * cos(radians(lon)) AS x, cos(radians(lat)) * sin(radians(lon)) AS y, sin(radians(lat)) AS z FROM placed),
far AS (SELECT a.h, max(2 * asin(least(1, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) / 2))) * 6371 AS max_km
        FROM places a JOIN places b ON a.h = b.h AND (a.lat, a.lon) < (b.lat, b.lon) GROUP BY 1)
SELECT p.h AS ThumbnailSHA256Hash, count(DISTINCT (lat, lon)) AS places, count(DISTINCT o) AS observations, count(DISTINCT u) AS users, any_value(max_km) AS max_km
FROM placed p JOIN far ON p.h = far.h GROUP BY 1
