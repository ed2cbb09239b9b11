-- The current feed's app rows, flattened, missing values as 'null'.
WITH latest AS (SELECT properties.mosquitohabitatmapperMosquitoHabitatMapperId AS lid, max(landed_at) AS z FROM habitat_features GROUP BY 1),
cur AS (SELECT f.* FROM habitat_features f JOIN latest ON f.properties.mosquitohabitatmapperMosquitoHabitatMapperId IS NOT DISTINCT FROM latest.lid AND f.landed_at = latest.z
        WHERE f.properties.mosquitohabitatmapperDataSource = 'GLOBE Observer App')
SELECT coalesce(properties.protocol, 'null') AS protocol,
       coalesce(properties.organizationId, 'null') AS organizationId,
       coalesce(properties.organizationName, 'null') AS organizationName,
       coalesce(properties.siteId, 'null') AS siteId,
       coalesce(properties.siteName, 'null') AS siteName,
       coalesce(properties.mosquitohabitatmapperDataSource, 'null') AS DataSource,
       coalesce(properties.mosquitohabitatmapperMeasuredAt, 'null') AS MeasuredAt,
       coalesce(properties.mosquitohabitatmapperLarvaFullBodyPhotoUrls, 'null') AS LarvaFullBodyPhotoUrls,
       coalesce(properties.mosquitohabitatmapperWaterSourcePhotoUrls, 'null') AS WaterSourcePhotoUrls,
       coalesce(properties.mosquitohabitatmapperAbdomenCloseupPhotoUrls, 'null') AS AbdomenCloseupPhotoUrls,
       coalesce(properties.mosquitohabitatmapperWaterSourceType, 'null') AS WaterSourceType,
       coalesce(properties.mosquitohabitatmapperWaterSource, 'null') AS WaterSource,
       coalesce(properties.mosquitohabitatmapperMeasurementLatitude, 'null') AS MeasurementLatitude,
       coalesce(properties.mosquitohabitatmapperMeasurementLongitude, 'null') AS MeasurementLongitude,
       coalesce(properties.mosquitohabitatmapperLocationMethod, 'null') AS LocationMethod,
       coalesce(properties.mosquitohabitatmapperLocationAccuracyM, 'null') AS LocationAccuracyM,
       coalesce(properties.mosquitohabitatmapperMosquitoHabitatMapperId, 'null') AS MosquitoHabitatMapperId,
       coalesce(properties.mosquitohabitatmapperUserid, 'null') AS Userid,
       coalesce(properties.mosquitohabitatmapperLastIdentifyStage, 'null') AS LastIdentifyStage,
       coalesce(properties.mosquitohabitatmapperGenus, 'null') AS Genus,
       coalesce(properties.mosquitohabitatmapperSpecies, 'null') AS Species,
       coalesce(properties.mosquitohabitatmapperMosquitoAdults, 'null') AS MosquitoAdults,
       coalesce(properties.mosquitohabitatmapperMosquitoPupae, 'null') AS MosquitoPupae,
       coalesce(properties.mosquitohabitatmapperLarvaeCount, 'null') AS LarvaeCount,
       coalesce(properties.mosquitohabitatmapperMosquitoEggs, 'null') AS MosquitoEggs,
       coalesce(properties.mosquitohabitatmapperMosquitoEggCount, 'null') AS MosquitoEggCount,
       coalesce(properties.mosquitohabitatmapperComments, 'null') AS Comments,
       coalesce(properties.mosquitohabitatmapperBreedingGroundEliminated, 'null') AS BreedingGroundEliminated,
       coalesce(properties.mosquitohabitatmapperGlobeTeams, 'null') AS GlobeTeams,
       coalesce(properties.mosquitohabitatmapperExtraData, 'null') AS ExtraData,
       coalesce(properties.mosquitohabitatmapperMeasurementElevation, 'null') AS MeasurementElevation
FROM cur
