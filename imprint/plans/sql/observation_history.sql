-- Versions of each observation over unbroken runs of its landings.
WITH seen AS (
SELECT DISTINCT p.mosquitohabitatmapperMosquitoHabitatMapperId AS id, landed_at, struct_pack(
       protocol := p.protocol, organizationId := p.organizationId, organizationName := p.organizationName,
       siteId := p.siteId, siteName := p.siteName, DataSource := p.mosquitohabitatmapperDataSource,
       MeasuredAt := p.mosquitohabitatmapperMeasuredAt, LarvaFullBodyPhotoUrls := p.mosquitohabitatmapperLarvaFullBodyPhotoUrls, WaterSourcePhotoUrls := p.mosquitohabitatmapperWaterSourcePhotoUrls,
       AbdomenCloseupPhotoUrls := p.mosquitohabitatmapperAbdomenCloseupPhotoUrls, WaterSourceType := p.mosquitohabitatmapperWaterSourceType, WaterSource := p.mosquitohabitatmapperWaterSource,
       MeasurementLatitude := p.mosquitohabitatmapperMeasurementLatitude, MeasurementLongitude := p.mosquitohabitatmapperMeasurementLongitude, LocationMethod := p.mosquitohabitatmapperLocationMethod,
       LocationAccuracyM := p.mosquitohabitatmapperLocationAccuracyM, Userid := p.mosquitohabitatmapperUserid, LastIdentifyStage := p.mosquitohabitatmapperLastIdentifyStage,
       Genus := p.mosquitohabitatmapperGenus, Species := p.mosquitohabitatmapperSpecies, MosquitoAdults := p.mosquitohabitatmapperMosquitoAdults,
       MosquitoPupae := p.mosquitohabitatmapperMosquitoPupae, LarvaeCount := p.mosquitohabitatmapperLarvaeCount, MosquitoEggs := p.mosquitohabitatmapperMosquitoEggs,
       MosquitoEggCount := p.mosquitohabitatmapperMosquitoEggCount, Comments := p.mosquitohabitatmapperComments, BreedingGroundEliminated := p.mosquitohabitatmapperBreedingGroundEliminated,
       GlobeTeams := p.mosquitohabitatmapperGlobeTeams, ExtraData := p.mosquitohabitatmapperExtraData, MeasurementElevation := p.mosquitohabitatmapperMeasurementElevation) AS version
FROM (SELECT landed_at, properties AS p FROM habitat_features)
WHERE p.mosquitohabitatmapperMosquitoHabitatMapperId IS NOT NULL),
landings AS (
SELECT id, landed_at, row_number() OVER w AS n, lead(landed_at) OVER w AS next_at
FROM (SELECT DISTINCT id, landed_at FROM seen)
WINDOW w AS (PARTITION BY id ORDER BY landed_at)),
runs AS (
SELECT *, n - row_number() OVER (PARTITION BY id, version ORDER BY n) AS run FROM seen JOIN landings USING (id, landed_at)),
ends AS (
SELECT *, min(landed_at) OVER v AS valid_from, max(n) OVER v AS last_n FROM runs
WINDOW v AS (PARTITION BY id, version, run))
SELECT id AS MosquitoHabitatMapperId, valid_from, next_at AS valid_to, unnest(version)
FROM ends WHERE n = last_n
