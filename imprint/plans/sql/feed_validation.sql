-- Landed rows breaking the feed's rules, one row per rule.
SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS MosquitoHabitatMapperId, landed_at, 'no_geometry' AS rule, CAST(NULL AS VARCHAR) AS value
  FROM habitat_features WHERE geometry IS NULL
UNION ALL
SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId, landed_at, 'bad_type', type FROM habitat_features WHERE type IS DISTINCT FROM 'Feature'
UNION ALL
SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId, landed_at, 'bad_measured_at', properties.mosquitohabitatmapperMeasuredAt FROM habitat_features
  WHERE properties.mosquitohabitatmapperMeasuredAt IS NULL OR NOT regexp_full_match(properties.mosquitohabitatmapperMeasuredAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
UNION ALL
SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId, landed_at, 'bad_latitude', properties.mosquitohabitatmapperMeasurementLatitude FROM habitat_features
  WHERE (properties.mosquitohabitatmapperMeasurementLatitude IS NULL OR NOT regexp_full_match(properties.mosquitohabitatmapperMeasurementLatitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR try_cast(properties.mosquitohabitatmapperMeasurementLatitude AS DOUBLE) IS NULL OR abs(try_cast(properties.mosquitohabitatmapperMeasurementLatitude AS DOUBLE)) > 90)
UNION ALL
SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId, landed_at, 'bad_longitude', properties.mosquitohabitatmapperMeasurementLongitude FROM habitat_features
  WHERE (properties.mosquitohabitatmapperMeasurementLongitude IS NULL OR NOT regexp_full_match(properties.mosquitohabitatmapperMeasurementLongitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR try_cast(properties.mosquitohabitatmapperMeasurementLongitude AS DOUBLE) IS NULL OR abs(try_cast(properties.mosquitohabitatmapperMeasurementLongitude AS DOUBLE)) > 180)
UNION ALL
SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId, landed_at, 'no_user', CAST(NULL AS VARCHAR) FROM habitat_features WHERE properties.mosquitohabitatmapperUserid IS NULL
UNION ALL
SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId, landed_at, 'source_variant', properties.mosquitohabitatmapperDataSource FROM habitat_features
  WHERE properties.mosquitohabitatmapperDataSource <> 'GLOBE Observer App'
    AND lower(regexp_replace(properties.mosquitohabitatmapperDataSource, '^\s+|\s+$', '', 'g')) = lower('GLOBE Observer App')
UNION ALL
SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId, landed_at, 'bad_list', CASE WHEN (properties.mosquitohabitatmapperLarvaFullBodyPhotoUrls IS NOT NULL AND len(list_filter(string_split(properties.mosquitohabitatmapperLarvaFullBodyPhotoUrls, '; '), lambda x: x = '' OR contains(x, ';'))) > 0) THEN properties.mosquitohabitatmapperLarvaFullBodyPhotoUrls WHEN (properties.mosquitohabitatmapperWaterSourcePhotoUrls IS NOT NULL AND len(list_filter(string_split(properties.mosquitohabitatmapperWaterSourcePhotoUrls, '; '), lambda x: x = '' OR contains(x, ';'))) > 0) THEN properties.mosquitohabitatmapperWaterSourcePhotoUrls WHEN (properties.mosquitohabitatmapperAbdomenCloseupPhotoUrls IS NOT NULL AND len(list_filter(string_split(properties.mosquitohabitatmapperAbdomenCloseupPhotoUrls, '; '), lambda x: x = '' OR contains(x, ';'))) > 0) THEN properties.mosquitohabitatmapperAbdomenCloseupPhotoUrls END FROM habitat_features
  WHERE (properties.mosquitohabitatmapperLarvaFullBodyPhotoUrls IS NOT NULL AND len(list_filter(string_split(properties.mosquitohabitatmapperLarvaFullBodyPhotoUrls, '; '), lambda x: x = '' OR contains(x, ';'))) > 0) OR (properties.mosquitohabitatmapperWaterSourcePhotoUrls IS NOT NULL AND len(list_filter(string_split(properties.mosquitohabitatmapperWaterSourcePhotoUrls, '; '), lambda x: x = '' OR contains(x, ';'))) > 0) OR (properties.mosquitohabitatmapperAbdomenCloseupPhotoUrls IS NOT NULL AND len(list_filter(string_split(properties.mosquitohabitatmapperAbdomenCloseupPhotoUrls, '; '), lambda x: x = '' OR contains(x, ';'))) > 0)
