-- Current app records with no photo token at all.
WITH latest AS (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS lid, max(landed_at) AS z FROM habitat_features GROUP BY 1),
cur AS (SELECT f.* FROM habitat_features f JOIN latest ON f.properties.mosquitohabitatmapperMosquitoHabitatMapperId IS NOT DISTINCT FROM latest.lid AND f.landed_at = latest.z
        WHERE f.properties.mosquitohabitatmapperDataSource = 'GLOBE Observer App'),
per AS (
  SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS MosquitoHabitatMapperId,
         coalesce(len(list_filter(string_split(properties.mosquitohabitatmapperLarvaFullBodyPhotoUrls, '; '), lambda x: NOT (contains(x, 'null') OR contains(x, 'rejected') OR contains(x, 'pending approval')))), 0) + coalesce(len(list_filter(string_split(properties.mosquitohabitatmapperWaterSourcePhotoUrls, '; '), lambda x: NOT (contains(x, 'null') OR contains(x, 'rejected') OR contains(x, 'pending approval')))), 0) + coalesce(len(list_filter(string_split(properties.mosquitohabitatmapperAbdomenCloseupPhotoUrls, '; '), lambda x: NOT (contains(x, 'null') OR contains(x, 'rejected') OR contains(x, 'pending approval')))), 0) AS kept,
         coalesce(len(list_filter(string_split(properties.mosquitohabitatmapperLarvaFullBodyPhotoUrls, '; '), lambda x: x = 'pending approval')), 0) + coalesce(len(list_filter(string_split(properties.mosquitohabitatmapperWaterSourcePhotoUrls, '; '), lambda x: x = 'pending approval')), 0) + coalesce(len(list_filter(string_split(properties.mosquitohabitatmapperAbdomenCloseupPhotoUrls, '; '), lambda x: x = 'pending approval')), 0) AS pending,
         coalesce(len(list_filter(string_split(properties.mosquitohabitatmapperLarvaFullBodyPhotoUrls, '; '), lambda x: x = 'rejected')), 0) + coalesce(len(list_filter(string_split(properties.mosquitohabitatmapperWaterSourcePhotoUrls, '; '), lambda x: x = 'rejected')), 0) + coalesce(len(list_filter(string_split(properties.mosquitohabitatmapperAbdomenCloseupPhotoUrls, '; '), lambda x: x = 'rejected')), 0) AS rejected
  FROM cur)
SELECT MosquitoHabitatMapperId, CAST(sum(pending) AS BIGINT) AS pending, CAST(sum(rejected) AS BIGINT) AS rejected
FROM per GROUP BY MosquitoHabitatMapperId HAVING sum(kept) = 0
